-- uses: account_versions
WITH versions AS (
    SELECT *, coalesce(regexp_full_match(account_number, '[0-9]{20}'), false) AS good_number,
           coalesce(char_type IN ('А', 'П'), false) AS good_type, CAST(ledger_account AS INTEGER) AS ledger_no
    FROM account_versions
), chart AS (
    SELECT ledger_account AS ledger_no, characteristic, true AS listed FROM md_ledger_account_s
    QUALIFY row_number() OVER (PARTITION BY ledger_account ORDER BY start_date DESC) = 1
), tested AS (
    SELECT account_rk, data_actual_date, NOT good_number AS bad_number, NOT good_type AS bad_type,
           currency_code IS NULL AS null_code,
           (currency_rk IN (SELECT currency_rk FROM md_currency_d)) IS NOT TRUE AS unknown_currency,
           good_number AND account_number[6:8] <> currency_code
               AND NOT (account_number[6:8] IN ('810', '643') AND currency_code IN ('810', '643')) AS code_mismatch,
           good_number AND listed IS NULL AS unknown_ledger,
           good_number AND good_type AND char_type <> characteristic AS type_mismatch
    FROM versions LEFT JOIN chart USING (ledger_no)
)
SELECT account_rk, data_actual_date, issue
FROM (UNPIVOT tested ON COLUMNS(* EXCLUDE (account_rk, data_actual_date)) INTO NAME issue VALUE applies)
WHERE applies
