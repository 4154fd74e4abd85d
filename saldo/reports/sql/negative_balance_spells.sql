-- uses: balance_backfill
SELECT account_rk, min(on_date) AS from_date, max(on_date) AS to_date, CAST(count(*) AS INTEGER) AS days,
       min(balance_out) AS lowest_balance, first(on_date ORDER BY balance_out, on_date) AS lowest_date,
       max(on_date) = '2018-01-31' AS still_negative
FROM (
    SELECT *, on_date - CAST(row_number() OVER (PARTITION BY account_rk ORDER BY on_date) AS INTEGER) AS run
    FROM balance_backfill WHERE balance_out < 0
)
GROUP BY account_rk, run
