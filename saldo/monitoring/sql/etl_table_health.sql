-- uses: job_events
SELECT table_name, kind, count(*) FILTER (phase = 1) AS finishes, count(*) FILTER (phase = 2) AS errors,
       last_finish_at, max(rows_processed) FILTER (phase = 1 AND event_timestamp = last_finish_at) AS last_rows,
       median(rows_processed) FILTER (phase = 1) AS median_rows,
       count(*) FILTER (phase = 2 AND (event_timestamp <= last_finish_at) IS NOT TRUE) AS errors_since
FROM (
    SELECT *, max(event_timestamp) FILTER (phase = 1) OVER (PARTITION BY table_name, kind) AS last_finish_at
    FROM job_events
)
GROUP BY table_name, kind, last_finish_at
