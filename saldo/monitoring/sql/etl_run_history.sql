-- uses: job_events
WITH numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (
        PARTITION BY table_name, kind ORDER BY event_timestamp, phase, rows_processed NULLS FIRST
    ) AS n
    FROM job_events
)
SELECT table_name, kind, s.event_timestamp AS started_at, e.event_timestamp AS ended_at,
       CASE e.phase WHEN 1 THEN 'finished' WHEN 2 THEN 'failed' ELSE 'unfinished' END AS outcome,
       e.rows_processed, (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS seconds
FROM (SELECT * REPLACE (n + 1 AS n) FROM numbered WHERE phase = 0) s
FULL JOIN (FROM numbered WHERE phase > 0) e USING (table_name, kind, n)
