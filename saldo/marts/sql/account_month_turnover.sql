-- Each account's rouble turnover in January.
-- uses: turnover_backfill
SELECT account_rk, CAST(sum(debet_amount_rub) AS DECIMAL(23,8)) AS debits,
       CAST(sum(credit_amount_rub) AS DECIMAL(23,8)) AS credits
FROM turnover_backfill
WHERE account_rk IS NOT NULL
GROUP BY account_rk
