-- Each account's latest-starting version, whatever its dates.
-- uses: account_versions
SELECT * FROM account_versions
QUALIFY row_number() OVER (PARTITION BY account_rk ORDER BY data_actual_date DESC) = 1
