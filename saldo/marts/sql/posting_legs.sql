-- The debit and the credit leg of every posting.
SELECT oper_date, received_at, 'debit' AS side, debet_account_rk AS account_rk,
       credit_account_rk AS other_account_rk, debet_amount AS amount
FROM ft_posting_f
UNION ALL
SELECT oper_date, received_at, 'credit', credit_account_rk, debet_account_rk, credit_amount
FROM ft_posting_f
