-- uses: balance_backfill, turnover_backfill, account_days
SELECT on_date, ledger_account, char_type AS characteristic, count(*) AS accounts,
       coalesce(sum(debet_amount_rub), 0) AS debet_rub, coalesce(sum(credit_amount_rub), 0) AS credit_rub,
       sum(balance_out_rub) AS closing_rub
FROM balance_backfill
JOIN account_days USING (on_date, account_rk)
LEFT JOIN turnover_backfill USING (on_date, account_rk)
GROUP BY ALL
