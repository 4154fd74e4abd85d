-- uses: account_days
SELECT account_rk, account_number, char_type, currency_code, currency_name, a.ledger_account, chapter,
       ledger_account_name
FROM account_days a
LEFT JOIN (
    FROM md_currency_d WHERE data_actual_date <= '2018-01-16'
    QUALIFY row_number() OVER (PARTITION BY currency_rk ORDER BY data_actual_date DESC) = 1
) USING (currency_rk)
LEFT JOIN (
    FROM md_ledger_account_s WHERE DATE '2018-01-16' BETWEEN start_date AND coalesce(end_date, DATE 'infinity')
    QUALIFY row_number() OVER (PARTITION BY ledger_account ORDER BY start_date DESC) = 1
) c ON c.ledger_account = CAST(a.ledger_account AS INTEGER)
WHERE on_date = '2018-01-16'
