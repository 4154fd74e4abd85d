SELECT b.on_date, b.account_rk, a.data_actual_date AS account_start, r.data_actual_date AS rate_start,
       b.balance_out,
       CAST(b.balance_out * CAST(coalesce(r.reduced_cource, 1) AS DECIMAL(14,8)) AS DECIMAL(23,8))
           AS balance_out_rub
FROM ft_balance_f b
LEFT JOIN md_account_d a ON a.account_rk = b.account_rk AND a.data_actual_date <= b.on_date
LEFT JOIN md_exchange_rate_d r ON r.currency_rk = a.currency_rk AND r.data_actual_date <= b.on_date
WHERE b.on_date = '2017-12-31'
