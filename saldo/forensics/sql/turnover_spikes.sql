WITH days AS (
    SELECT debet_account_rk AS account_rk, oper_date AS on_date, CAST(sum(debet_amount) AS DECIMAL(23,8)) AS day_amount
    FROM ft_posting_f WHERE debet_amount > 0 GROUP BY ALL
)
SELECT d.account_rk, d.on_date, d.day_amount, CAST(count(*) AS INTEGER) AS prior_days,
       CAST(sum(p.day_amount) AS DECIMAL(23,8)) AS prior_amount
FROM days d JOIN days p ON p.account_rk = d.account_rk AND p.on_date BETWEEN d.on_date - 28 AND d.on_date - 1
GROUP BY d.account_rk, d.on_date, d.day_amount
HAVING prior_days >= 5 AND d.day_amount * prior_days > 10 * prior_amount
