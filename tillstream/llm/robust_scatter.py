"""Minimum-covariance-determinant estimates for many groups at once, in built-in functions only.

The estimate is the mean and covariance of the half of a group that is packed most tightly, so
outliers cannot drag it towards themselves. Following Rousseeuw and Van Driessen (1999), several
starts get two concentration steps each, and the best goes on until it settles. As in the
regularized form (Boudt and others, 2020), a fixed spread is added to the covariance, which so stays
invertible when most points agree in a coordinate or are copies of each other.

A step sums the points in thin shells around the center before anything is shuffled, so it takes
one pass and no task sees a group's points.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement, product
from math import exp, lgamma, log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    count,
    expr,
    floor,
    inline,
    least,
    lit,
    min_by,
    percentile_approx,
    posexplode,
    row_number,
    struct,
    transform,
    when,
    xxhash64,
)

from tillstream.llm.tables import stored
from tillstream.operators.joins import LookupTable
from tillstream.workspace import has_rows

_SUPPORT_FRACTION = 0.5
_REWEIGHTING_QUANTILE = 0.975

# Squared distances in one shell differ by under 7%. The last shell taken counts in part.
_BINS_PER_LOG_UNIT = 16

# The medians are one start, and this many of the group's points, chosen by hash, are the others.
_RANDOM_STARTS = 7

# Steps end when no group's determinant shrinks by this share any more.
_MIN_IMPROVEMENT = 0.02


def chi_square_cdf(value: float, degrees: int) -> float:
    """The distribution function of chi-square, by the series of the incomplete gamma function."""
    powers = (degrees / 2 + n for n in range(200 + int(value)))
    return sum(
        exp(power * log(value / 2) - value / 2 - lgamma(power + 1)) for power in powers
    )


def chi_square_quantile(share: float, degrees: int) -> float:
    low, high = 0.0, 200.0 + 10 * degrees
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high) if chi_square_cdf(middle, degrees) < share else (low, middle)
        )
    return high


def squared_mahalanobis_distance(n_dimensions: int) -> Column:
    """Mahalanobis's, of the array ``point`` from ``center`` under the flat matrix ``precision``."""
    terms = (
        f"{1 if i == j else 2} * precision[{i * n_dimensions + j}]"
        f" * (point[{i}] - center[{i}]) * (point[{j}] - center[{j}])"
        for i, j in combinations_with_replacement(range(n_dimensions), 2)
    )
    return expr(" + ".join(terms))


@stored
def robust_estimates(points: DataFrame, least_spreads: Sequence[float]) -> DataFrame:
    """``n_points``, ``center`` and ``precision`` for each ``group`` of the arrays ``point``.

    ``least_spreads`` are the standard deviations that the coordinates are granted in any case.
    """
    scatter = _ScatterEstimator(least_spreads)

    def improved(estimates: LookupTable) -> DataFrame:
        return scatter.concentrated(estimates.join(points))

    trials = improved(
        LookupTable(improved(LookupTable(scatter.starts(points), "group")), "group")
    )
    rank = row_number().over(
        Window.partitionBy("group").orderBy("log_determinant", "start")
    )
    estimates = LookupTable(
        trials.withColumn("start", rank).filter(col("start") == 1), "group"
    )
    while has_rows(estimates.table.filter(col("gain") >= _MIN_IMPROVEMENT)):
        estimates = LookupTable(improved(estimates), "group")
    reweighted = scatter.reweighted(estimates.join(points))
    return reweighted.select("group", "n_points", "center", "precision")


class _ScatterEstimator:
    """The steps of the estimate. Points come joined to their group's estimate so far."""

    def __init__(self, least_spreads: Sequence[float]):
        self.n = len(least_spreads)
        self.cells = list(product(range(self.n), repeat=2))
        self.ridge = [least_spreads[i] ** 2 if i == j else 0.0 for i, j in self.cells]
        self.moments = {
            "n": "1D",
            **{f"sum_{i}": f"point[{i}]" for i in range(self.n)},
            **{
                f"sum_{i}_{j}": f"point[{i}] * point[{j}]"
                for i, j in self.cells
                if i <= j
            },
        }

    def starts(self, points: DataFrame) -> DataFrame:
        medians = (percentile_approx(col("point")[i], 0.5, 1000) for i in range(self.n))
        drawn = (
            min_by("point", xxhash64("point", lit(n))) for n in range(_RANDOM_STARTS)
        )
        precision = [1 / variance if variance else 0.0 for variance in self.ridge]
        return points.groupBy("group").agg(
            count("*").alias("n_points"),
            posexplode(array(array(*medians), *drawn)).alias("start", "center"),
            lit(precision).alias("precision"),
            lit(float("inf")).alias("log_determinant"),
        )

    def concentrated(self, points: DataFrame) -> DataFrame:
        """The estimate from the nearest half, and its ``gain``: how much tighter it is."""
        shell = floor(
            F.log(squared_mahalanobis_distance(self.n) + 1e-9) * _BINS_PER_LOG_UNIT
        ).alias("shell")
        keys = ("group", "start", "n_points")
        previous = F.max("previous").alias("previous")
        points = points.withColumnRenamed("log_determinant", "previous")
        # All that follows, up to the choice among the starts, shares this partitioning.
        shells = (
            points.groupBy(*keys, shell)
            .agg(previous, *self._sums())
            .repartition("group")
        )

        n_nearer = F.sum("n").over(Window.partitionBy(*keys).orderBy("shell")) - col(
            "n"
        )
        n_wanted = ceil(_SUPPORT_FRACTION * (col("n_points") + self.n + 1))
        taken = shells.withColumn(
            "part", least((n_wanted - n_nearer) / col("n"), lit(1.0))
        )
        sums = (expr(f"sum(part * {name}) AS {name}") for name in self.moments)
        half = taken.filter(col("part") > 0).groupBy(*keys).agg(previous, *sums)
        gain = col("previous") - col("log_determinant")
        return (
            self._estimates(half, _SUPPORT_FRACTION)
            .withColumn("gain", gain)
            .drop("previous")
        )

    def reweighted(self, points: DataFrame) -> DataFrame:
        """The estimate from all points that are not outliers, which is more precise."""
        is_near = squared_mahalanobis_distance(self.n) <= chi_square_quantile(
            _REWEIGHTING_QUANTILE, self.n
        )
        sums = points.filter(is_near).groupBy("group", "n_points").agg(*self._sums())
        return self._estimates(sums, _REWEIGHTING_QUANTILE)

    def _sums(self) -> list[Column]:
        return [expr(f"sum({term}) AS {name}") for name, term in self.moments.items()]

    def _estimates(self, sums: DataFrame, share: float) -> DataFrame:
        # The nearest share of a normal sample is narrower than the whole by a known factor.
        widening = share / chi_square_cdf(
            chi_square_quantile(share, self.n), self.n + 2
        )
        center = ", ".join(f"sum_{i} / n" for i in range(self.n))
        covariance = ", ".join(
            f"{widening}D * (sum_{min(i, j)}_{max(i, j)} - sum_{i} * sum_{j} / n) / n + {ridge}D"
            for (i, j), ridge in zip(self.cells, self.ridge, strict=True)
        )
        inverted = inline(array(self._inverted(expr(f"array({covariance})"))))
        return sums.select("*", expr(f"array({center}) AS center"), inverted).drop(
            *self.moments
        )

    def _inverted(self, matrix: Column) -> Column:
        """``precision`` and ``log_determinant`` by Gauss-Jordan elimination in place."""

        def eliminate(state: Column, k: Column) -> Column:
            cells = state["precision"]
            pivot = cells[k * self.n + k]

            def updated(value: Column, at: Column) -> Column:
                i = floor(at / self.n).cast("int")
                j = at % self.n
                in_pivot_row = (
                    when(j == k, 1.0).otherwise(cells[k * self.n + j]) / pivot
                )
                kept = when(j == k, 0.0).otherwise(value)
                elsewhere = kept - cells[i * self.n + k] * in_pivot_row
                return when(i == k, in_pivot_row).otherwise(elsewhere)

            return paired(
                transform(cells, updated), state["log_determinant"] + F.log(pivot)
            )

        def paired(cells: Column, log_determinant: Column) -> Column:
            return struct(
                cells.alias("precision"), log_determinant.alias("log_determinant")
            )

        return aggregate(lit(list(range(self.n))), paired(matrix, lit(0.0)), eliminate)
