WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY debet_account_rk, debet_amount, credit_account_rk, credit_amount ORDER BY oper_date, received_at
    ) AS n
    FROM ft_posting_f WHERE oper_date IS NOT NULL AND debet_account_rk <> credit_account_rk
)
SELECT o.oper_date, o.credit_account_rk, o.debet_account_rk, o.credit_amount, o.debet_amount,
       r.oper_date AS reversal_date
FROM numbered o
JOIN numbered r
  ON r.debet_account_rk = o.credit_account_rk AND r.debet_amount = o.credit_amount
 AND r.credit_account_rk = o.debet_account_rk AND r.credit_amount = o.debet_amount AND r.n = o.n
WHERE (o.oper_date, o.received_at, o.debet_account_rk) < (r.oper_date, r.received_at, r.debet_account_rk)
  AND r.oper_date - o.oper_date <= 7
