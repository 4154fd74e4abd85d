-- uses: posting_legs, newest_accounts
WITH items AS (
    SELECT account_rk, oper_date AS on_date, CASE side WHEN 'debit' THEN amount ELSE -amount END AS amount
    FROM posting_legs WHERE oper_date BETWEEN '2018-01-01' AND '2018-03-31' AND amount IS NOT NULL
    UNION ALL
    SELECT account_rk, on_date, balance_out FROM ft_balance_f WHERE on_date = '2017-12-31' AND balance_out IS NOT NULL
), settled AS (
    SELECT *, DATE '2018-03-31' - on_date AS age, least(
        amount,
        sum(greatest(amount, 0)) OVER (PARTITION BY account_rk ORDER BY on_date ROWS UNBOUNDED PRECEDING)
            + sum(least(amount, 0)) OVER (PARTITION BY account_rk)
    ) AS unsettled
    FROM items
)
SELECT account_rk, CAST(sum(unsettled) AS DECIMAL(23,8)) AS outstanding,
       CAST(coalesce(sum(unsettled) FILTER (age <= 30), 0) AS DECIMAL(23,8)) AS age_0_30,
       CAST(coalesce(sum(unsettled) FILTER (age BETWEEN 31 AND 60), 0) AS DECIMAL(23,8)) AS age_31_60,
       CAST(coalesce(sum(unsettled) FILTER (age > 60), 0) AS DECIMAL(23,8)) AS age_over_60,
       min(on_date) AS oldest_open_date
FROM settled JOIN newest_accounts USING (account_rk)
WHERE unsettled > 0 AND char_type = 'А'
GROUP BY account_rk
