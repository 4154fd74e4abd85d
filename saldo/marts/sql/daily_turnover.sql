-- uses: quarter_turnover
SELECT * FROM quarter_turnover WHERE on_date = '2018-01-16'
