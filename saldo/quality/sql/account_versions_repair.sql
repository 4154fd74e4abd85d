-- uses: sound_versions
SELECT data_actual_date, coalesce(cut_by - 1, data_actual_end_date) AS data_actual_end_date, account_rk,
       account_number, char_type, currency_rk, currency_code, cut_by IS NOT NULL AS was_cut
FROM (
    SELECT v.*, (
        SELECT min(s.data_actual_date) FROM sound_versions s
        WHERE s.account_rk = v.account_rk AND s.data_actual_date > v.data_actual_date
          AND s.data_actual_date <= coalesce(v.data_actual_end_date, DATE 'infinity')
    ) AS cut_by
    FROM sound_versions v
)
