-- uses: balance_backfill, account_days, rate_days
SELECT on_date, currency_rk, assets, liabilities, assets - liabilities AS net_position,
       CAST(CAST(net_position AS DECIMAL(24,8)) * CAST(coalesce(rate, 1) AS DECIMAL(14,8)) AS DECIMAL(38,8))
           AS net_position_rub
FROM (
    SELECT on_date, currency_rk, coalesce(sum(balance_out) FILTER (char_type = 'А'), 0) AS assets,
           coalesce(sum(balance_out) FILTER (char_type = 'П'), 0) AS liabilities
    FROM balance_backfill JOIN account_days USING (on_date, account_rk)
    WHERE char_type IN ('А', 'П')
    GROUP BY ALL
)
LEFT JOIN rate_days USING (on_date, currency_rk)
