-- uses: opening_balance, account_month_turnover, reported_accounts
SELECT account_rk, coalesce(times, 0) AS times_counted, coalesce(balance_out_rub, 0) AS opening_rub,
       coalesce(debits, 0) AS debet_rub, coalesce(credits, 0) AS credit_rub
FROM opening_balance
FULL JOIN account_month_turnover USING (account_rk)
LEFT JOIN (
    SELECT account_rk, count(*) AS times FROM reported_accounts WHERE from_date = '2018-01-01' GROUP BY ALL
) USING (account_rk)
WHERE times IS DISTINCT FROM 1
