-- uses: described_legs
SELECT oper_date, account_rk, side, reason, count(*) AS legs,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(23,8)) AS amount
FROM (
    SELECT *, CASE
        WHEN oper_date IS NULL THEN 'null_date'
        WHEN account_rk IS NULL THEN 'null_account'
        WHEN account_rk NOT IN (SELECT account_rk FROM md_account_d) THEN 'unknown_account'
        WHEN NOT is_valid THEN 'not_valid'
        WHEN (char_type IN ('А', 'П')) IS NOT TRUE THEN 'unknown_type'
    END AS reason
    FROM described_legs
)
WHERE reason IS NOT NULL
GROUP BY ALL
