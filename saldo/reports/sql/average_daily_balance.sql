-- uses: balance_backfill
SELECT account_rk, CAST(count(*) AS INTEGER) AS days_open, sum(balance_out) / 31 AS avg_balance,
       sum(balance_out_rub) / 31 AS avg_balance_rub, min(balance_out) AS min_balance,
       max(balance_out) AS max_balance, first(on_date ORDER BY balance_out DESC, on_date) AS peak_date
FROM balance_backfill
GROUP BY account_rk
