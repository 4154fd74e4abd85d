"""Metrics for the delay between a posting's booking day and its arrival in the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame

from saldo.functions.columns import named_columns
from saldo.functions.dates import utc_date
from saldo.operators.ordered import THROUGH_CURRENT_ROW, over


def lateness_by_day(postings: DataFrame) -> DataFrame:
    """Compute late posting counts and the 99th percentile arrival delay in days for each booking day.

    Postings are first counted per delay in days, so the exact percentile does not require sorting them.
    Postings loaded from files have no arrival time and are treated as on time.
    """
    delay = f"greatest(datediff({utc_date('received_at')}, oper_date), 0)"
    return (
        postings.filter("oper_date IS NOT NULL")
        .groupBy("oper_date", *named_columns(delay=delay))
        .agg(*named_columns(arrivals="count(*)"))
        .selectExpr(
            "*",
            f"sum(arrivals) {over(['oper_date'], ['delay'], THROUGH_CURRENT_ROW)} AS arrived",
            "sum(arrivals) OVER (PARTITION BY oper_date) AS booked",
        )
        .groupBy("oper_date")
        .agg(
            *named_columns(
                postings="sum(arrivals)",
                late_postings="sum(IF(delay > 0, arrivals, 0))",
                after_month_end="sum(IF(date_add(oper_date, delay) > last_day(oper_date), arrivals, 0))",
                max_delay_days="max(delay)",
                days_to_99_percent="min(delay) FILTER (WHERE 100 * arrived >= 99 * booked)",
            )
        )
    )
