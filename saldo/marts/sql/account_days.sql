-- The version in force for each account and day.
-- uses: known_days, account_versions
SELECT on_date, a.*
FROM known_days
JOIN account_versions a ON on_date BETWEEN data_actual_date AND coalesce(data_actual_end_date, DATE 'infinity')
QUALIFY row_number() OVER (PARTITION BY on_date, account_rk ORDER BY data_actual_date DESC) = 1
