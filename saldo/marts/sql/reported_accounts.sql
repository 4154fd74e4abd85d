-- Per month of the quarter, each account with every combination that the report counts it under.
-- uses: account_versions
SELECT DISTINCT from_date, last_day(from_date) AS to_date, a.account_rk, a.char_type, a.currency_code,
       a.ledger_account, c.chapter
FROM (VALUES (DATE '2018-01-01'), (DATE '2018-02-01'), (DATE '2018-03-01')) AS months(from_date)
JOIN account_versions a
  ON a.data_actual_date <= last_day(from_date) AND coalesce(a.data_actual_end_date, from_date) >= from_date
JOIN md_ledger_account_s c
  ON c.ledger_account = CAST(a.ledger_account AS INTEGER)
 AND c.start_date <= last_day(from_date) AND coalesce(c.end_date, from_date) >= from_date
WHERE a.char_type IS NOT NULL AND c.chapter IS NOT NULL
