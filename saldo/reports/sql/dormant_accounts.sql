-- uses: account_days, posting_legs
SELECT account_rk, account_number, last_posting_date, CAST(on_date - last_posting_date AS INTEGER) AS idle_days,
       snapshot_balance
FROM account_days
LEFT JOIN (
    SELECT account_rk, max(oper_date) AS last_posting_date
    FROM posting_legs WHERE oper_date <= '2018-03-31' GROUP BY ALL
) USING (account_rk)
LEFT JOIN (
    SELECT account_rk, balance_out AS snapshot_balance FROM ft_balance_f WHERE on_date <= '2018-03-31'
    QUALIFY row_number() OVER (PARTITION BY account_rk ORDER BY on_date DESC) = 1
) USING (account_rk)
WHERE on_date = '2018-03-31' AND (last_posting_date >= '2018-01-31') IS NOT TRUE
