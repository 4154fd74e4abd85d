WITH transfers AS (
    SELECT DISTINCT oper_date, debet_amount AS amount, debet_account_rk AS payer, credit_account_rk AS payee
    FROM ft_posting_f WHERE debet_account_rk <> credit_account_rk AND debet_amount > 0
)
SELECT oper_date, amount, a.payer AS account_a, b.payer AS account_b, c.payer AS account_c
FROM transfers a JOIN transfers b USING (oper_date, amount) JOIN transfers c USING (oper_date, amount)
WHERE a.payee = b.payer AND b.payee = c.payer AND c.payee = a.payer AND a.payer < least(b.payer, c.payer)
