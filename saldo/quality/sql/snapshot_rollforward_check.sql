-- uses: quarter_balances
WITH compared AS (
    SELECT on_date, account_rk, CAST(c.balance_out AS DECIMAL(23,8)) AS computed_balance,
           r.balance_out AS reported_balance, CAST(c.balance_out - r.balance_out AS DECIMAL(38,8)) AS difference,
           CASE WHEN c.account_rk IS NULL THEN 'not_computed' WHEN r.account_rk IS NULL THEN 'not_reported'
                WHEN r.balance_out IS NULL THEN 'null_balance' WHEN c.balance_out = r.balance_out THEN 'matched'
                ELSE 'different' END AS status
    FROM quarter_balances c FULL JOIN ft_reported_balance_f r USING (on_date, account_rk)
    WHERE on_date IN ('2018-01-31', '2018-02-28', '2018-03-31')
)
SELECT own.* EXCLUDE (status),
       CASE WHEN own.on_date = '2018-01-31' THEN own.difference ELSE own.difference - earlier.difference END
           AS new_difference,
       own.status
FROM compared own
LEFT JOIN compared earlier ON earlier.account_rk = own.account_rk AND month(earlier.on_date) = month(own.on_date) - 1
