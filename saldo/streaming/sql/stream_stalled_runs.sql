-- uses: job_events
SELECT DISTINCT table_name, kind, event_timestamp AS started_at
FROM job_events s
WHERE phase = 0 AND NOT EXISTS (
    FROM job_events e
    WHERE e.table_name = s.table_name AND e.kind = s.kind AND e.phase > 0
      AND epoch_us(e.event_timestamp) - epoch_us(s.event_timestamp) BETWEEN 0 AND 3600000000
)
