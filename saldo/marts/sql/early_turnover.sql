-- January's turnover from the postings received before February.
-- uses: described_legs
SELECT oper_date AS on_date, account_rk,
       CAST(coalesce(sum(amount) FILTER (side = 'credit'), 0) AS DECIMAL(23,8)) AS credit_amount,
       CAST(coalesce(sum(amount * mart_rate) FILTER (side = 'credit'), 0) AS DECIMAL(23,8)) AS credit_amount_rub,
       CAST(coalesce(sum(amount) FILTER (side = 'debit'), 0) AS DECIMAL(23,8)) AS debet_amount,
       CAST(coalesce(sum(amount * mart_rate) FILTER (side = 'debit'), 0) AS DECIMAL(23,8)) AS debet_amount_rub
FROM described_legs
WHERE oper_date BETWEEN '2018-01-01' AND '2018-01-31' AND received_at < TIMESTAMPTZ '2018-02-01 00:00:00+00'
GROUP BY oper_date, account_rk
