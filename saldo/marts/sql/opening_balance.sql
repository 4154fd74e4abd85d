-- uses: opening_balance_all_versions
SELECT on_date, account_rk, balance_out, balance_out_rub
FROM opening_balance_all_versions
QUALIFY row_number() OVER (PARTITION BY account_rk ORDER BY account_start DESC, rate_start DESC) = 1
