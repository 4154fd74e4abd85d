-- The account versions that do not end before they start.
SELECT * FROM md_account_d WHERE (data_actual_end_date < data_actual_date) IS NOT TRUE
