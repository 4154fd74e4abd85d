-- uses: quarter_trial_balances
SELECT row_number() OVER (ORDER BY from_date, chapter, ledger_account, characteristic) AS row_no, *
FROM quarter_trial_balances
