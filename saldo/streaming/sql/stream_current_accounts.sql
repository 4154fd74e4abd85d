SELECT *, count(*) OVER (PARTITION BY account_rk) AS versions
FROM md_account_d
QUALIFY row_number() OVER (PARTITION BY account_rk ORDER BY data_actual_date DESC) = 1
