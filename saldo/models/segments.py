"""Account segmentation by k-means clustering on posting behaviour."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame

from saldo.functions.columns import sql_list, named_columns
from saldo.marts.turnover import attributable_legs
from saldo.models.training import double_literal, training_set
from saldo.session import checkpoint_counted
from saldo.sources.tables import local_table

FEATURES = ("debit_legs", "credit_legs", "active_days", "mean_amount")

_CENTRES_DDL = "segment int, " + sql_list(f"{feature} double" for feature in FEATURES)


class Segmentation(NamedTuple):
    """Clustering result: ``accounts`` with their features and segment, and ``centres`` in original feature units."""

    accounts: DataFrame
    centres: DataFrame


def behaviour_features(postings: DataFrame) -> DataFrame:
    """Compute each account's debit and credit leg counts, active days and mean absolute amount."""
    return (
        attributable_legs(postings)
        .filter("amount IS NOT NULL")
        .groupBy("account_rk")
        .agg(
            *named_columns(
                debit_legs="count_if(side = 'debit')",
                credit_legs="count_if(side = 'credit')",
                active_days="count(DISTINCT oper_date)",
                mean_amount="CAST(sum(abs(amount)) AS double) / count(*)",
            )
        )
    )


def segment_accounts(
    postings: DataFrame, segment_count: int = 8, seed: int = 7
) -> Segmentation:
    """Cluster accounts on their log-transformed, standardised features.

    Segments are numbered from 0 in ascending order of debit activity. Each account is assigned to its nearest centre.
    """
    spark = postings.sparkSession
    accounts, account_count = checkpoint_counted(behaviour_features(postings))
    if not account_count:
        return Segmentation(
            accounts.selectExpr("*", "0 AS segment"),
            local_table(spark, [], _CENTRES_DDL),
        )

    feature_stats = accounts.agg(
        *named_columns(
            **{
                feature: f"struct(avg(log1p({feature})), stddev_pop(log1p({feature})))"
                for feature in FEATURES
            }
        )
    ).first()
    scaled_features = [
        (
            f"(log1p({feature}) - {double_literal(mean)}) / {double_literal(stddev)}"
            if stddev > 1e-9
            else "0D"
        )
        for feature, (mean, stddev) in zip(FEATURES, feature_stats)
    ]
    model = KMeans(k=segment_count, seed=seed, maxIter=100, tol=0.005).fit(
        training_set(accounts, account_count, scaled_features)
    )
    centres = sorted(centre.tolist() for centre in model.clusterCenters())

    squared_distances = sql_list(
        " + ".join(
            f"pow(point[{i}] - {double_literal(value)}, 2)"
            for i, value in enumerate(centre)
        )
        for centre in centres
    )
    labelled = (
        accounts.selectExpr("*", f"array({sql_list(scaled_features)}) AS point")
        .selectExpr("*", f"array({squared_distances}) AS distances")
        .selectExpr(
            *accounts.columns,
            "CAST(array_position(distances, array_min(distances)) - 1 AS int) AS segment",
        )
    )
    unscaled_centres = [
        (
            segment_id,
            *(
                math.expm1(mean + stddev * value)
                for value, (mean, stddev) in zip(centre, feature_stats)
            ),
        )
        for segment_id, centre in enumerate(centres)
    ]
    return Segmentation(labelled, local_table(spark, unscaled_centres, _CENTRES_DDL))
