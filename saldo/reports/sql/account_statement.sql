-- uses: posting_legs, newest_accounts
SELECT account_rk, row_number() OVER entries AS entry_no, oper_date, side, other_account_rk, amount,
       CAST(coalesce(balance_out, 0) + sum(
           CASE WHEN (side = 'credit') = (char_type IS NOT DISTINCT FROM 'П') THEN amount ELSE -amount END
       ) OVER entries AS DECIMAL(23,8)) AS balance_after
FROM posting_legs
LEFT JOIN newest_accounts USING (account_rk)
LEFT JOIN (SELECT account_rk, balance_out FROM ft_balance_f WHERE on_date = '2017-12-31') USING (account_rk)
WHERE oper_date >= '2018-01-01' AND account_rk IS NOT NULL AND amount IS NOT NULL
WINDOW entries AS (
    PARTITION BY account_rk ORDER BY oper_date, received_at, side, amount, other_account_rk NULLS LAST
    ROWS UNBOUNDED PRECEDING
)
