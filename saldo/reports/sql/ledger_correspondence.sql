-- uses: described_postings
SELECT CAST(date_trunc('month', oper_date) AS DATE) AS month_start, debet_ledger, credit_ledger,
       count(*) AS postings, CAST(sum(debet_value) AS DECIMAL(38,8)) AS amount_rub
FROM described_postings
GROUP BY ALL
