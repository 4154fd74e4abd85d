-- uses: described_legs
SELECT oper_date, side, account_rk, other_account_rk, ledger_account, currency_code, amount, rate,
       CAST(amount * rate AS DECIMAL(23,8)) AS amount_rub
FROM described_legs
