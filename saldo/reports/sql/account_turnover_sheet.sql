-- uses: opening_balance, account_month_turnover, balance_backfill
SELECT account_rk, char_type, coalesce(o.balance_out_rub, 0) AS opening_rub, coalesce(debits, 0) AS debet_rub,
       coalesce(credits, 0) AS credit_rub, coalesce(closing, 0) AS closing_rub,
       CAST(closing_rub - opening_rub - CASE char_type
           WHEN 'А' THEN debet_rub - credit_rub WHEN 'П' THEN credit_rub - debet_rub
       END AS DECIMAL(23,8)) AS unexplained_rub
FROM opening_balance o
FULL JOIN account_month_turnover USING (account_rk)
FULL JOIN (
    SELECT account_rk, max(balance_out_rub) FILTER (on_date = '2018-01-31') AS closing
    FROM balance_backfill GROUP BY account_rk
) USING (account_rk)
LEFT JOIN (
    FROM md_account_d WHERE data_actual_date <= '2018-01-31'
    QUALIFY row_number() OVER (PARTITION BY account_rk ORDER BY data_actual_date DESC) = 1
) USING (account_rk)
