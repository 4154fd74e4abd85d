-- uses: quarter_trial_balances
SELECT r.from_date, r.chapter, r.ledger_account, r.characteristic,
       CAST(r.balance_out_total - r.balance_in_total - CASE r.characteristic
           WHEN 'А' THEN r.turn_deb_total - r.turn_cre_total
           WHEN 'П' THEN r.turn_cre_total - r.turn_deb_total
       END AS DECIMAL(38,8)) AS rollforward_gap,
       CAST(r.balance_out_total - r.balance_out_rub - r.balance_out_val AS DECIMAL(38,8)) AS split_gap,
       CAST(r.balance_in_total - p.balance_out_total AS DECIMAL(38,8)) AS carry_gap,
       coalesce(rollforward_gap, 0) = 0 AND split_gap = 0 AND coalesce(carry_gap, 0) = 0 AS is_sound
FROM quarter_trial_balances r
LEFT JOIN quarter_trial_balances p
  ON p.to_date = r.from_date - 1 AND p.chapter = r.chapter AND p.ledger_account = r.ledger_account
 AND p.characteristic = r.characteristic
