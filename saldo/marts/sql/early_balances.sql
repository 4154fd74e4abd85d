-- January's balances from the postings received before February.
-- uses: account_days, opening_balance, early_turnover
WITH RECURSIVE steps AS MATERIALIZED (
    SELECT a.on_date, a.account_rk, a.char_type,
           coalesce(t.debet_amount - t.credit_amount, 0) AS net,
           coalesce(t.debet_amount_rub - t.credit_amount_rub, 0) AS net_rub
    FROM account_days a LEFT JOIN early_turnover t USING (on_date, account_rk)
), rolled AS (
    SELECT DATE '2017-12-31' AS on_date, account_rk, false AS has_row,
           coalesce(balance_out, 0) AS own, coalesce(balance_out_rub, 0) AS rub
    FROM (SELECT DISTINCT account_rk FROM md_account_d) LEFT JOIN opening_balance USING (account_rk)
    UNION ALL
    SELECT p.on_date + 1, p.account_rk, s.account_rk IS NOT NULL,
           CASE s.char_type WHEN 'А' THEN own + net WHEN 'П' THEN own - net ELSE 0 END,
           CASE s.char_type WHEN 'А' THEN rub + net_rub WHEN 'П' THEN rub - net_rub ELSE 0 END
    FROM rolled p LEFT JOIN steps s ON s.account_rk = p.account_rk AND s.on_date = p.on_date + 1
    WHERE p.on_date < '2018-01-31'
)
SELECT on_date, account_rk, own AS balance_out, rub AS balance_out_rub FROM rolled WHERE has_row
