-- The rate in force for each currency and day.
-- uses: known_days
SELECT on_date, currency_rk, reduced_cource AS rate
FROM known_days
JOIN md_exchange_rate_d ON on_date BETWEEN data_actual_date AND coalesce(data_actual_end_date, DATE 'infinity')
QUALIFY row_number() OVER (PARTITION BY on_date, currency_rk ORDER BY data_actual_date DESC) = 1
