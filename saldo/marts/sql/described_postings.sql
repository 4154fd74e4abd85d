-- Every dated posting with the ledger number and the unrounded rouble value of both legs.
-- uses: account_days, rate_days
SELECT p.oper_date, d.ledger_account AS debet_ledger, c.ledger_account AS credit_ledger,
       coalesce(debet_amount, 0) * CAST(coalesce(dr.rate, 1) AS DECIMAL(14,8)) AS debet_value,
       coalesce(credit_amount, 0) * CAST(coalesce(cr.rate, 1) AS DECIMAL(14,8)) AS credit_value
FROM ft_posting_f p
LEFT JOIN account_days d ON d.on_date = p.oper_date AND d.account_rk = p.debet_account_rk
LEFT JOIN account_days c ON c.on_date = p.oper_date AND c.account_rk = p.credit_account_rk
LEFT JOIN rate_days dr ON dr.on_date = p.oper_date AND dr.currency_rk = d.currency_rk
LEFT JOIN rate_days cr ON cr.on_date = p.oper_date AND cr.currency_rk = c.currency_rk
WHERE p.oper_date IS NOT NULL
