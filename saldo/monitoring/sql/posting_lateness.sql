SELECT oper_date, count(*) AS postings, count(*) FILTER (delay > 0) AS late_postings,
       count(*) FILTER (received_on > last_day(oper_date)) AS after_month_end, max(delay) AS max_delay_days,
       list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS days_to_99_percent
FROM (
    SELECT oper_date, CAST(make_timestamp(epoch_us(received_at)) AS DATE) AS received_on,
           CAST(greatest(received_on - oper_date, 0) AS INTEGER) AS delay
    FROM ft_posting_f WHERE oper_date IS NOT NULL
)
GROUP BY oper_date
