"""Minimum covariance determinant estimates for many strata at once, in SQL alone.

The estimate is the mean and covariance of the given share of a stratum's points whose covariance has the smallest
determinant, so outliers cannot bend it towards themselves. It is found by concentration steps (Rousseeuw and Van
Driessen, 1999): take the points nearest to the current estimate, and estimate again from those. No step raises
the determinant. They run from two fixed starts, all points and a ball around the median, and the better result is
reweighted once.

A step is one aggregation over all points. It sums their moments in thin shells of distance; the nearest shells
are then taken whole, and the one on the border in part. So no stratum is sorted or gathered in one task, and
neither points nor estimates leave the cluster.

The identity matrix is added to every covariance (Boudt and others, 2020). Points should therefore come in units of
the smallest difference that matters; a coordinate that is the same for most of them then does no harm.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame

from saldo.functions.columns import sql_list, named_columns
from saldo.operators.ordered import THROUGH_CURRENT_ROW, over
from saldo.operators.skew import broadcast_or_salted_join
from saldo.session import checkpoint, checkpoint_counted

_SHELLS_PER_DOUBLING = 16
_REWEIGHTED_SHARE = 0.975
_RUN_KEYS = ("stratum", "start")


def fit(
    points: DataFrame,
    dimensions: int,
    support: float = 0.75,
    tolerance: float = 0.01,
    max_steps: int = 50,
) -> tuple[DataFrame, int]:
    """An estimate for each ``stratum`` of the points ``x0, x1, ...``, and the number of strata.

    ``support`` is the share of points that counts. A run ends when a step lowers the logarithm of its determinant
    by less than ``tolerance``. Coordinates should be rounded to a grid, since medians count their distinct values.
    """
    if not 0.5 <= support < 1:
        raise ValueError("the support is at least 0.5 and below 1")
    axes = range(dimensions)
    running, runs = checkpoint_counted(_build_initial_estimates(points, axes))
    settled = []
    for _ in range(max_steps):
        shells = _aggregate_by_shell(
            broadcast_or_salted_join(points, running, runs, ["stratum"]).filter(
                "start IS NOT NULL"
            ),
            axes,
        )
        moving = f"earlier_log_det - log_det >= {tolerance}"
        stepped, still_moving = checkpoint_counted(
            _invert_covariance(_estimate_from_nearest(shells, axes, support), axes),
            moving,
        )
        settled.append(stepped.filter(f"NOT {moving}"))
        running = stepped.filter(moving)
        if not still_moving:
            break
    results = reduce(DataFrame.unionByName, [*settled, running])
    best = (
        results.groupBy("stratum")
        .agg(*named_columns(best="min_by(struct(*), struct(log_det, start))"))
        .select("best.*")
    )

    cutoff = chi_square_quantile(_REWEIGHTED_SHARE, dimensions)
    inliers = broadcast_or_salted_join(points, best, runs, ["stratum"]).filter(
        f"{squared_distance(dimensions)} <= {cutoff}D"
    )
    sums = inliers.groupBy("stratum").agg(*named_columns(**_moment_aggregates(axes)))
    reweighted = sums.select(
        "stratum",
        *named_columns(
            **_mean_covariance_exprs(
                axes, _consistency_factor(_REWEIGHTED_SHARE, dimensions)
            )
        ),
    )
    return checkpoint(_invert_covariance(reweighted, axes)), runs // 2


def squared_distance(dimensions: int) -> str:
    """SQL for the squared Mahalanobis distance of a point that is joined with an estimate."""
    terms = (
        f"{1 + (i != j)} * p{i}_{j} * (x{i} - m{i}) * (x{j} - m{j})"
        for i, j in _axis_pairs(range(dimensions))
    )
    return f"greatest({' + '.join(terms)}, 0 * m0)"


def chi_square_quantile(probability: float, degrees: int) -> float:
    low, high = 0.0, 200.0 + 2 * degrees
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if _chi_square_cdf(middle, degrees) < probability
            else (low, middle)
        )
    return high


def _chi_square_cdf(value: float, degrees: int) -> float:
    shapes = (degrees / 2 + n for n in range(500))
    return math.fsum(
        math.exp(shape * math.log(value / 2) - value / 2 - math.lgamma(shape + 1))
        for shape in shapes
    )


def _consistency_factor(share: float, dimensions: int) -> float:
    """The factor by which the central ``share`` of a normal distribution has a smaller covariance than all of it."""
    return share / _chi_square_cdf(
        chi_square_quantile(share, dimensions), dimensions + 2
    )


def _axis_pairs(axes: Sequence[int]) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(axes, 2))


def _moment_aggregates(axes: Sequence[int]) -> dict[str, str]:
    """The aggregates from which a mean and covariance follow."""
    products = {f"s{i}_{j}": f"sum(x{i} * x{j})" for i, j in _axis_pairs(axes)}
    return {"n": "count(*)"} | {f"s{i}": f"sum(x{i})" for i in axes} | products


def _mean_covariance_exprs(axes: Sequence[int], factor: float) -> dict[str, str]:
    """The mean ``m`` and the regularised covariance ``c``, from moments."""
    return {f"m{i}": f"s{i} / n" for i in axes} | {
        f"c{i}_{j}": f"{factor}D * (s{i}_{j} - s{i} * s{j} / n) / n + {int(i == j)}"
        for i, j in _axis_pairs(axes)
    }


def _build_initial_estimates(points: DataFrame, axes: Sequence[int]) -> DataFrame:
    sums = points.groupBy("stratum").agg(
        *named_columns(
            **_moment_aggregates(axes), **{f"median{i}": f"median(x{i})" for i in axes}
        )
    )
    ball = {f"m{i}": f"median{i}" for i in axes} | {
        f"c{i}_{j}": f"{int(i == j)}D" for i, j in _axis_pairs(axes)
    }
    rows = (
        f"struct({start} AS start, {sql_list(f'{value} AS {name}' for name, value in estimate.items())})"
        for start, estimate in enumerate([_mean_covariance_exprs(axes, 1.0), ball])
    )
    starts = _invert_covariance(
        sums.selectExpr("stratum", f"inline(array({sql_list(rows)}))"), axes
    )
    return starts.drop("log_det").selectExpr("*", "DOUBLE('inf') AS log_det")


def _aggregate_by_shell(scored: DataFrame, axes: Sequence[int]) -> DataFrame:
    """The moments of each run's points, by their distance from its estimate."""
    shell = f"floor({_SHELLS_PER_DOUBLING} * log2(1 + {squared_distance(len(axes))}))"
    return scored.groupBy(*_RUN_KEYS, *named_columns(shell=shell)).agg(
        *named_columns(earlier_log_det="max(log_det)", **_moment_aggregates(axes))
    )


def _estimate_from_nearest(
    shells: DataFrame, axes: Sequence[int], support: float
) -> DataFrame:
    """For each run, the estimate from the nearest ``support`` of its points."""
    wanted = f"ceil({support} * sum(n) OVER (PARTITION BY {sql_list(_RUN_KEYS)}))"
    nearer = f"(sum(n) {over(_RUN_KEYS, ['shell'], THROUGH_CURRENT_ROW)} - n)"
    weighted = shells.selectExpr(
        "*", f"least(({wanted} - {nearer}) / DOUBLE(n), 1) AS share"
    ).filter("share > 0")
    sums = weighted.groupBy(*_RUN_KEYS, "earlier_log_det").agg(
        *named_columns(**{s: f"sum(share * {s})" for s in _moment_aggregates(axes)})
    )
    return sums.select(
        *_RUN_KEYS,
        "earlier_log_det",
        *named_columns(
            **_mean_covariance_exprs(axes, _consistency_factor(support, len(axes)))
        ),
    )


def _invert_covariance(estimates: DataFrame, axes: Sequence[int]) -> DataFrame:
    """Replace the covariance ``c`` by its inverse ``p`` and add ``log_det``, by sweeping one pivot after another.

    The sweeps are one loop over an array. Spelled out cell by cell, they take far longer to plan than to run.
    """
    lines = (
        f"array({sql_list(f'c{min(i, j)}_{max(i, j)}' for j in axes)})" for i in axes
    )
    swept = """CASE
        WHEN k NOT IN (i, j) THEN cell - line[k] * state.cells[j][k] / state.cells[k][k]
        ELSE IF(i = j, -1, cell) / state.cells[k][k] END"""
    sweeps = f"""aggregate(
        array({sql_list(map(str, axes))}),
        struct(array({sql_list(lines)}) AS cells, 0D AS log_det),
        (state, k) -> struct(
            transform(state.cells, (line, i) -> transform(line, (cell, j) -> {swept})) AS cells,
            state.log_det + ln(state.cells[k][k]) AS log_det))"""
    others = estimates.drop(*(f"c{i}_{j}" for i, j in _axis_pairs(axes))).columns
    return estimates.selectExpr(*others, f"inline(array({sweeps}))").selectExpr(
        *others,
        "log_det",
        *(f"-cells[{i}][{j}] AS p{i}_{j}" for i, j in _axis_pairs(axes)),
    )
