-- uses: balance_backfill
SELECT account_rk, min(on_date) AS from_date, max(on_date) AS to_date, balance_out, balance_out_rub
FROM (
    SELECT *, on_date - CAST(row_number() OVER (
        PARTITION BY account_rk, balance_out, balance_out_rub ORDER BY on_date
    ) AS INTEGER) AS run
    FROM balance_backfill
)
GROUP BY account_rk, balance_out, balance_out_rub, run
