-- uses: account_days
SELECT oper_date,
       CASE WHEN oper_date IS NULL OR debet_account_rk IS NULL OR credit_account_rk IS NULL
                 OR debet_amount IS NULL OR credit_amount IS NULL THEN 'incomplete'
            WHEN d.account_rk IS NULL OR c.account_rk IS NULL THEN 'invalid_account'
            ELSE 'accepted' END AS status,
       count(*) AS postings, coalesce(sum(p.debet_amount), 0) AS debet_amount,
       coalesce(sum(p.credit_amount), 0) AS credit_amount
FROM ft_posting_f p
LEFT JOIN account_days d ON d.on_date = oper_date AND d.account_rk = debet_account_rk
LEFT JOIN account_days c ON c.on_date = oper_date AND c.account_rk = credit_account_rk
GROUP BY 1, 2
