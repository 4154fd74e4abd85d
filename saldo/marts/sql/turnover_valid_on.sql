-- uses: described_legs
SELECT oper_date AS on_date, account_rk,
       CAST(coalesce(sum(amount) FILTER (side = 'credit'), 0) AS DECIMAL(23,8)) AS credit_amount,
       CAST(coalesce(sum(amount * rate) FILTER (side = 'credit'), 0) AS DECIMAL(23,8)) AS credit_amount_rub,
       CAST(coalesce(sum(amount) FILTER (side = 'debit'), 0) AS DECIMAL(23,8)) AS debet_amount,
       CAST(coalesce(sum(amount * rate) FILTER (side = 'debit'), 0) AS DECIMAL(23,8)) AS debet_amount_rub
FROM described_legs
WHERE oper_date IS NOT NULL AND account_rk IS NOT NULL
GROUP BY oper_date, account_rk
