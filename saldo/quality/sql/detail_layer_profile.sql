WITH cells(table_name, column_name, cell) AS (
    SELECT 'ft_balance_f', *
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM ft_balance_f) UNPIVOT INCLUDE NULLS (cell FOR name IN (*))
    UNION ALL
    SELECT 'ft_posting_f', *
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM ft_posting_f) UNPIVOT INCLUDE NULLS (cell FOR name IN (*))
    UNION ALL
    SELECT 'md_currency_d', *
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM md_currency_d) UNPIVOT INCLUDE NULLS (cell FOR name IN (*))
    UNION ALL
    SELECT 'md_account_d', *
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM md_account_d) UNPIVOT INCLUDE NULLS (cell FOR name IN (*))
    UNION ALL
    SELECT 'md_exchange_rate_d', *
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM md_exchange_rate_d) UNPIVOT INCLUDE NULLS (cell FOR name IN (*))
    UNION ALL
    SELECT 'md_ledger_account_s', *
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM md_ledger_account_s) UNPIVOT INCLUDE NULLS (cell FOR name IN (*))
)
SELECT table_name, column_name, CAST(sum(n) AS BIGINT) AS row_count,
       CAST(coalesce(sum(n) FILTER (cell IS NULL), 0) AS BIGINT) AS null_count, count(cell) AS distinct_count,
       coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_value_count
FROM (SELECT table_name, column_name, cell, count(*) AS n FROM cells GROUP BY ALL)
GROUP BY ALL
