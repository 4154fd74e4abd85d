-- uses: trial_balance
SELECT level, r.characteristic, CASE WHEN depth >= 1 THEN r.chapter END AS chapter,
       CASE WHEN depth >= 2 THEN c.section_number END AS section_number,
       CASE WHEN depth >= 3 THEN c.ledger1_account END AS ledger1_account,
       sum(balance_in_total) AS balance_in_total,
       sum(turn_deb_total) AS turn_deb_total,
       sum(turn_cre_total) AS turn_cre_total,
       sum(balance_out_total) AS balance_out_total
FROM (
    SELECT *, unnest(['total', 'chapter', 'section', 'parent']) AS level, unnest([0, 1, 2, 3]) AS depth
    FROM trial_balance
) r
JOIN (
    FROM md_ledger_account_s WHERE start_date <= '2018-01-31' AND coalesce(end_date, DATE 'infinity') >= '2018-01-01'
    QUALIFY row_number() OVER (PARTITION BY ledger_account ORDER BY start_date DESC) = 1
) c ON c.ledger_account = CAST(r.ledger_account AS INTEGER)
GROUP BY 1, 2, 3, 4, 5
