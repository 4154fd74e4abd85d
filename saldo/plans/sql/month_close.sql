-- uses: opening_balance, turnover_backfill, balance_backfill, trial_balance
WITH slices(table_name, slice_date) AS (
    SELECT 'dm_account_balance_f', DATE '2017-12-31' + CAST(n AS INTEGER) FROM range(32) AS offsets(n)
    UNION ALL SELECT 'dm_account_turnover_f', DATE '2018-01-01' + CAST(n AS INTEGER) FROM range(31) AS offsets(n)
    UNION ALL SELECT 'dm_f101_round_f', DATE '2018-01-01'
), stored(table_name, slice_date, amount, counted) AS (
    SELECT 'dm_account_balance_f', on_date, balance_out_rub, true FROM opening_balance
    UNION ALL SELECT 'dm_account_balance_f', on_date, balance_out_rub, true FROM balance_backfill
    UNION ALL SELECT 'dm_account_turnover_f', on_date, debet_amount_rub, true FROM turnover_backfill
    UNION ALL SELECT 'dm_f101_round_f', from_date, balance_out_total, true FROM trial_balance
)
SELECT table_name, slice_date, count(counted) AS row_count, coalesce(sum(amount), 0) AS control_sum
FROM slices LEFT JOIN stored USING (table_name, slice_date)
GROUP BY ALL
