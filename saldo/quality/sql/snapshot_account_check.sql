-- uses: account_days
SELECT on_date, account_rk, 'no_account' AS issue, balance_out
FROM ft_balance_f ANTI JOIN account_days USING (on_date, account_rk)
UNION ALL
SELECT on_date, account_rk, 'currency_mismatch', balance_out
FROM ft_balance_f b JOIN account_days a USING (on_date, account_rk) WHERE a.currency_rk <> b.currency_rk
UNION ALL
SELECT on_date, account_rk, 'null_balance', balance_out FROM ft_balance_f WHERE balance_out IS NULL
UNION ALL
SELECT on_date, account_rk, 'no_snapshot', NULL
FROM account_days ANTI JOIN ft_balance_f USING (on_date, account_rk)
WHERE on_date IN (SELECT on_date FROM ft_balance_f)
