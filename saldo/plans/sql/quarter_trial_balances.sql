-- uses: reported_accounts, opening_balance, quarter_balances, quarter_turnover
WITH balances AS (FROM opening_balance UNION ALL FROM quarter_balances),
figures AS (
    SELECT a.*, currency_code IN ('810', '643') AS in_roubles, turn_deb, turn_cre,
           o.balance_out_rub AS balance_in, c.balance_out_rub AS balance_out
    FROM reported_accounts a
    LEFT JOIN balances o ON o.account_rk = a.account_rk AND o.on_date = from_date - 1
    LEFT JOIN balances c ON c.account_rk = a.account_rk AND c.on_date = to_date
    LEFT JOIN (
        SELECT last_day(on_date) AS month_end, account_rk,
               sum(debet_amount_rub) AS turn_deb, sum(credit_amount_rub) AS turn_cre
        FROM quarter_turnover GROUP BY ALL
    ) t ON t.account_rk = a.account_rk AND t.month_end = to_date
)
SELECT from_date, to_date, chapter, ledger_account, char_type AS characteristic,
       CAST(coalesce(sum(balance_in) FILTER (in_roubles), 0) AS DECIMAL(23,8)) AS balance_in_rub,
       CAST(coalesce(sum(balance_in) FILTER (NOT in_roubles), 0) AS DECIMAL(23,8)) AS balance_in_val,
       CAST(coalesce(sum(balance_in), 0) AS DECIMAL(23,8)) AS balance_in_total,
       CAST(coalesce(sum(turn_deb) FILTER (in_roubles), 0) AS DECIMAL(23,8)) AS turn_deb_rub,
       CAST(coalesce(sum(turn_deb) FILTER (NOT in_roubles), 0) AS DECIMAL(23,8)) AS turn_deb_val,
       CAST(coalesce(sum(turn_deb), 0) AS DECIMAL(23,8)) AS turn_deb_total,
       CAST(coalesce(sum(turn_cre) FILTER (in_roubles), 0) AS DECIMAL(23,8)) AS turn_cre_rub,
       CAST(coalesce(sum(turn_cre) FILTER (NOT in_roubles), 0) AS DECIMAL(23,8)) AS turn_cre_val,
       CAST(coalesce(sum(turn_cre), 0) AS DECIMAL(23,8)) AS turn_cre_total,
       CAST(coalesce(sum(balance_out) FILTER (in_roubles), 0) AS DECIMAL(23,8)) AS balance_out_rub,
       CAST(coalesce(sum(balance_out) FILTER (NOT in_roubles), 0) AS DECIMAL(23,8)) AS balance_out_val,
       CAST(coalesce(sum(balance_out), 0) AS DECIMAL(23,8)) AS balance_out_total
FROM figures
GROUP BY ALL
