-- The distinct, timed start (0), finish (1) and error (2) events of each job.
SELECT upper(table_name) AS table_name,
       CASE WHEN event_type LIKE '%PORT%' THEN lower(event_type[1:6]) ELSE 'load' END AS kind,
       event_timestamp,
       CASE WHEN event_type LIKE '%START' THEN 0 WHEN event_type LIKE '%FINISH' THEN 1 ELSE 2 END AS phase,
       rows_processed
FROM (SELECT DISTINCT * FROM etl_logs)
WHERE event_timestamp IS NOT NULL AND regexp_full_match(event_type, '(EXPORT_|IMPORT_)?(START|FINISH|ERROR)')
