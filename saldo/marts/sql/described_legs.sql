-- Every leg with its account version in force, its true rate and the rate that the turnover mart uses.
-- uses: posting_legs, account_days, rate_days
SELECT l.*, a.account_rk IS NOT NULL AS is_valid, a.char_type, a.currency_code, a.ledger_account,
       r.rate IS NULL AS lacks_rate,
       CAST(coalesce(r.rate, 1) AS DECIMAL(14,8)) AS rate,
       CAST(coalesce(m.rate, 1) AS DECIMAL(14,8)) AS mart_rate
FROM posting_legs l
LEFT JOIN account_days a ON a.on_date = l.oper_date AND a.account_rk = l.account_rk
LEFT JOIN rate_days r ON r.on_date = l.oper_date AND r.currency_rk = a.currency_rk
LEFT JOIN md_account_d s ON s.data_actual_date = l.oper_date AND s.account_rk = l.account_rk
LEFT JOIN rate_days m ON m.on_date = l.oper_date AND m.currency_rk = s.currency_rk
