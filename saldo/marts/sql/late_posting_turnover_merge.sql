-- uses: posting_legs, turnover_backfill, early_turnover
SELECT t.*, late_legs, CASE WHEN e.account_rk IS NULL THEN 'inserted' ELSE 'updated' END AS change
FROM turnover_backfill t
JOIN (
    SELECT oper_date AS on_date, account_rk, count(*) AS late_legs
    FROM posting_legs WHERE received_at >= TIMESTAMPTZ '2018-02-01 00:00:00+00' GROUP BY ALL
) USING (on_date, account_rk)
LEFT JOIN early_turnover e ON e.on_date = t.on_date AND e.account_rk = t.account_rk
