-- uses: sound_versions
WITH versions AS (
    SELECT *, coalesce(data_actual_end_date, DATE 'infinity') AS last_day,
           dense_rank() OVER (ORDER BY account_rk, account_number, char_type, currency_rk, currency_code) AS alike
    FROM sound_versions
), openers AS (
    SELECT alike, data_actual_date AS opened FROM versions v
    WHERE NOT EXISTS (
        FROM versions e
        WHERE e.alike = v.alike AND e.data_actual_date < v.data_actual_date AND e.last_day >= v.data_actual_date - 1
    )
)
SELECT opened AS data_actual_date, nullif(max(last_day), DATE 'infinity') AS data_actual_end_date,
       account_rk, account_number, char_type, currency_rk, currency_code, count(*) AS versions
FROM versions v ASOF JOIN openers o ON o.alike = v.alike AND v.data_actual_date >= o.opened
GROUP BY opened, account_rk, account_number, char_type, currency_rk, currency_code
