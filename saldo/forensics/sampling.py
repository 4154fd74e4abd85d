"""Monetary unit sampling: audit sampling in which every rouble is equally likely to be selected."""

from __future__ import annotations

from pyspark.sql import DataFrame

from saldo.functions.columns import sql_list, named_columns
from saldo.functions.money import roubles
from saldo.marts.legs import LegLookup
from saldo.operators.skew import broadcast_or_salted_join
from saldo.session import checkpoint, checkpoint_counted

_DRAWS = 2**40
_BUCKETS_PER_DRAW = 32


def monetary_unit_sample(
    postings: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    size: int = 500,
    seed: int = 0,
) -> DataFrame:
    """Sample about ``size`` postings, each with a ``probability`` proportional to its debit amount in roubles.

    The random draw is a hash of the posting's values and ``seed``, so it does not depend on row order or retries.
    Duplicate postings share a draw, so they are sampled as a group: n duplicates yield n * probability rows,
    rounded up or down by the draw. This preserves each row's exact inclusion probability.

    Counting duplicates does not require shuffling all postings. A hash bucket's total is an upper bound on
    the value of each group in it, and that bound prunes nearly every group that will not be sampled.
    """
    key_columns = ["oper_date", "debet_account_rk", "credit_account_rk", "debet_amount"]
    debits = postings.select(*key_columns)
    population = checkpoint(
        LegLookup.prepare(debits)
        .with_account_and_rate(debits, accounts, rates, "debet_")
        .select(
            *key_columns,
            *named_columns(
                amount_rub=roubles("debet_amount", "debet_rate"),
                draw=f"pmod(xxhash64({seed}, {sql_list(key_columns)}), {_DRAWS}) / {_DRAWS}",
                bucket=f"pmod(hash({sql_list(key_columns)}), {size * _BUCKETS_PER_DRAW})",
            ),
        )
        .filter("amount_rub > 0")
    )
    bucket_totals, bucket_count = checkpoint_counted(
        population.groupBy("bucket").agg(*named_columns(bucket_rub="sum(amount_rub)"))
    )
    (population_rub,) = bucket_totals.agg(
        *named_columns(total="sum(bucket_rub)")
    ).first()

    def expected_count_expr(amount_rub: str) -> str:
        return f"CAST({size} * CAST({amount_rub} AS decimal(30,8)) AS double) / {float(population_rub or 1)!r}D"

    upper_bounds = bucket_totals.selectExpr(
        "bucket", f"1.000001D * {expected_count_expr('bucket_rub')} AS at_most"
    )
    return (
        broadcast_or_salted_join(population, upper_bounds, bucket_count, ["bucket"])
        .filter("at_most + draw >= 1")
        .groupBy(*key_columns, "amount_rub", "draw")
        .agg(
            *named_columns(
                copies="count(*)",
                probability=f"least({expected_count_expr('amount_rub')}, 1)",
            )
        )
        .selectExpr(
            "*",
            "explode(array_repeat(0, CAST(copies * probability + draw AS int))) AS drawn",
        )
        .select(*key_columns, "amount_rub", "probability")
    )
