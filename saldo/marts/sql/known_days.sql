-- Every day of the quarter, and every other day with a posting or a snapshot.
SELECT DATE '2018-01-01' + CAST(n AS INTEGER) AS on_date FROM range(90) AS offsets(n)
UNION SELECT oper_date FROM ft_posting_f
UNION SELECT on_date FROM ft_balance_f
