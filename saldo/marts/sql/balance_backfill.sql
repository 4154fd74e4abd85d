-- uses: quarter_balances
SELECT * FROM quarter_balances WHERE on_date <= '2018-01-31'
