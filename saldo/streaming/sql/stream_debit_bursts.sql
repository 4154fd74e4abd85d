WITH marked AS (
    SELECT debet_account_rk AS account_rk, received_at, debet_amount,
           epoch_us(received_at) - lag(epoch_us(received_at)) OVER (
               PARTITION BY debet_account_rk ORDER BY received_at
           ) > 600000000 AS after_pause
    FROM ft_posting_f WHERE debet_account_rk IS NOT NULL
)
SELECT account_rk, min(received_at) AS started_at, max(received_at) AS ended_at, count(*) AS postings,
       CAST(coalesce(sum(debet_amount), 0) AS DECIMAL(23,8)) AS debet_amount
FROM (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY account_rk ORDER BY received_at) AS burst FROM marked
)
GROUP BY account_rk, burst
HAVING count(*) >= 10
