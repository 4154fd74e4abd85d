-- uses: described_postings
SELECT oper_date, count(*) AS postings, CAST(sum(debet_value) AS DECIMAL(38,8)) AS debet_rub,
       CAST(sum(credit_value) AS DECIMAL(38,8)) AS credit_rub, debet_rub - credit_rub AS difference_rub,
       count(*) FILTER (abs(debet_value - credit_value) > 1) AS unbalanced_postings
FROM described_postings
GROUP BY oper_date
