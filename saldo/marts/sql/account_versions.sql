-- The account versions with their ledger number.
SELECT *, CASE WHEN regexp_matches(account_number, '^[0-9]{5}') THEN account_number[1:5] END AS ledger_account
FROM md_account_d
