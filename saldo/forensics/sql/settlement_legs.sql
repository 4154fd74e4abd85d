-- The legs of the clearing journal on settlement accounts, but for days on which these had another ledger number.
WITH versions AS (
    SELECT *, coalesce(
        TRY_CAST(regexp_extract(account_number, '^[0-9]{5}') AS INTEGER)
            IN (SELECT ledger_account FROM md_settlement_ledger_s), false) AS is_listed
    FROM md_account_d
), legs(account_rk, oper_date, side, other_account_rk, amount) AS (
    SELECT debet_account_rk, oper_date, 'debit', credit_account_rk, debet_amount FROM ft_clearing_posting_f
    UNION ALL SELECT credit_account_rk, oper_date, 'credit', debet_account_rk, credit_amount FROM ft_clearing_posting_f
)
SELECT * FROM legs
WHERE account_rk IN (SELECT account_rk FROM versions WHERE is_listed)
  AND (SELECT arg_max(is_listed, data_actual_date) FROM versions
       WHERE versions.account_rk = legs.account_rk
         AND oper_date BETWEEN data_actual_date AND coalesce(data_actual_end_date, DATE 'infinity')) IS NOT FALSE
