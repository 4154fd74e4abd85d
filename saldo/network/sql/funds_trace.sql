WITH RECURSIVE transfers AS MATERIALIZED (
    FROM ft_posting_f WHERE oper_date IS NOT NULL AND debet_account_rk <> credit_account_rk AND debet_amount > 0
), arrivals(account_rk, on_date) AS (
    (
        SELECT credit_account_rk, oper_date FROM transfers WHERE oper_date BETWEEN '2018-01-01' AND '2018-01-31'
        ORDER BY debet_amount DESC, oper_date, credit_account_rk LIMIT 1
    )
    UNION
    SELECT credit_account_rk, oper_date
    FROM arrivals JOIN transfers ON debet_account_rk = account_rk AND oper_date >= on_date
)
SELECT account_rk, min(on_date) AS reached_on FROM arrivals GROUP BY account_rk
