-- uses: quarter_trial_balances
SELECT * FROM quarter_trial_balances WHERE from_date = '2018-01-01'
