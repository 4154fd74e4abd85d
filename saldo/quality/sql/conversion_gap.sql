-- uses: described_legs
SELECT oper_date, currency_code, count(*) AS legs, count(*) FILTER (lacks_rate) AS legs_without_rate,
       CAST(sum(amount * rate) AS DECIMAL(38,8)) AS true_rub,
       CAST(sum(amount * mart_rate) AS DECIMAL(38,8)) AS mart_rub, true_rub - mart_rub AS gap_rub
FROM described_legs
WHERE amount IS NOT NULL AND currency_code NOT IN ('810', '643')
GROUP BY oper_date, currency_code
