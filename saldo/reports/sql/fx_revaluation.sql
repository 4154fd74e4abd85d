-- uses: balance_backfill, account_days, rate_days
WITH revalued AS (
    SELECT on_date, account_rk, balance_out, balance_out_rub, rate,
           CAST(balance_out * rate AS DECIMAL(23,8)) AS revalued_rub
    FROM balance_backfill JOIN account_days USING (on_date, account_rk) JOIN rate_days USING (on_date, currency_rk)
    WHERE currency_code NOT IN ('810', '643') AND rate IS NOT NULL
)
SELECT t.on_date, t.account_rk, t.balance_out, t.rate, t.revalued_rub,
       CAST(t.revalued_rub - t.balance_out_rub AS DECIMAL(23,8)) AS adjustment_rub,
       CAST(y.balance_out * (t.rate - y.rate) AS DECIMAL(23,8)) AS rate_effect_rub
FROM revalued t LEFT JOIN revalued y ON y.account_rk = t.account_rk AND y.on_date = t.on_date - 1
