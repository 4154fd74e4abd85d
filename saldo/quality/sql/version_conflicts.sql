WITH versions(table_name, entity_id, first_day, last_day) AS (
    SELECT 'md_account_d', account_rk, data_actual_date, coalesce(data_actual_end_date, DATE 'infinity')
    FROM md_account_d
    UNION ALL
    SELECT 'md_exchange_rate_d', currency_rk, data_actual_date, coalesce(data_actual_end_date, DATE 'infinity')
    FROM md_exchange_rate_d
    UNION ALL
    SELECT 'md_ledger_account_s', ledger_account, start_date, coalesce(end_date, DATE 'infinity')
    FROM md_ledger_account_s
), compared AS (
    SELECT v.*, (
        SELECT max(e.last_day) FROM versions e
        WHERE e.table_name = v.table_name AND e.entity_id = v.entity_id
          AND e.first_day < v.first_day AND e.last_day >= e.first_day
    ) AS reach
    FROM versions v WHERE last_day >= first_day
)
SELECT table_name, entity_id, first_day AS version_start, 'inverted' AS issue,
       first_day AS from_date, last_day AS to_date
FROM versions WHERE last_day < first_day
UNION ALL
SELECT table_name, entity_id, first_day, 'overlap', first_day, nullif(least(reach, last_day), DATE 'infinity')
FROM compared WHERE first_day <= reach
UNION ALL
SELECT table_name, entity_id, first_day, 'gap', reach + 1, first_day - 1
FROM compared WHERE first_day - 1 > reach
