-- uses: turnover_valid_on, newest_accounts
SELECT month_start, ledger_account,
       CAST(row_number() OVER (peers ORDER BY turnover_rub DESC, account_rk) AS INTEGER) AS place,
       account_rk, turnover_rub, turnover_rub / sum(turnover_rub) OVER peers AS share
FROM (
    SELECT CAST(date_trunc('month', on_date) AS DATE) AS month_start, ledger_account, account_rk,
           CAST(sum(debet_amount_rub + credit_amount_rub) AS DECIMAL(23,8)) AS turnover_rub
    FROM turnover_valid_on JOIN newest_accounts USING (account_rk)
    WHERE ledger_account IS NOT NULL
    GROUP BY ALL
)
WHERE turnover_rub > 0
WINDOW peers AS (PARTITION BY month_start, ledger_account)
QUALIFY place <= 10
