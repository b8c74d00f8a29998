"""Robust Mahalanobis distances from per-group minimum covariance determinant (MCD) estimates.

The MCD is the mean and covariance of the fixed-size subset of a group's points whose covariance has
the smallest determinant. It is approximated with concentration steps (Rousseeuw and Van Driessen,
1999): select the points closest to the current estimate, then refit on them. Two initializations
are tried, the sample moments and a diagonal covariance centered on the medians, and the result with
the smaller determinant is used.

Each step is one aggregation over all points. Moments are summed per narrow distance bin ("shell"),
which reduces a group of any size to a few hundred rows. The innermost shells are then selected.

Covariance estimates from small samples are unreliable, so each group's estimate is shrunk toward
that of its parent group. The larger the group, the less shrinkage is applied.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from statistics import NormalDist

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    floor,
    get,
    inline,
    lit,
    log1p,
    median,
    posexplode,
    rint,
    sort_array,
    sqrt,
    struct,
    to_json,
    xxhash64,
)

from marketmill.llm.frames import apply_row_udf, with_struct_fields, join_lookup
from marketmill.operators.joins import salted_join
from marketmill.runtime import materialize, materialize_and_count

log = logging.getLogger(__name__)

SHELLS_PER_E_FOLD = 16
# Features are quantized to this many steps per unit. This makes sums independent of row order and
# limits the number of distinct values that the exact median has to hold in memory.
GRID_STEPS = 4096
LOG_DETERMINANT_TOLERANCE = 0.01

_MOMENTS_SCHEMA = "struct<center: array<double>, covariance: array<array<double>>>"
_ESTIMATE_SCHEMA = (
    f"moments {_MOMENTS_SCHEMA}, whitening array<double>, log_determinant double"
)


@dataclass(frozen=True)
class Feature:
    """A finite, bounded numeric feature and the variance of its measurement ``noise``.

    Each group's mean noise is added to its covariance as regularization. Otherwise a feature that
    is 0 for most rows would make the covariance singular and any other value infinitely distant.
    """

    value: Column
    noise: Column

    def rounded(self) -> Column:
        """Return the value rounded to the nearest grid step."""
        return rint(self.value * GRID_STEPS) / GRID_STEPS

    def rounded_noise(self) -> Column:
        """Return the noise rounded to squared grid steps, plus one for quantization error."""
        return (rint(self.noise * GRID_STEPS**2) + 1) / GRID_STEPS**2


@dataclass(frozen=True)
class RobustModel:
    """Materialized ``estimates`` of ``features`` for each group defined by the ``by`` columns."""

    estimates: DataFrame
    features: Sequence[Feature]
    by: Sequence[str]

    def with_distance(
        self, df: DataFrame, output_col: str, census: DataFrame | None = None
    ) -> DataFrame:
        """Add each row's Mahalanobis distance from its group's estimate, or null if there is none.

        See :func:`join_lookup` for ``census``.
        """
        values = [feature.rounded() for feature in self.features]
        estimates = self.estimates.toDF("group", output_col)
        joined_df = join_lookup(df, _group_ids(self.by)[-1], estimates, census)
        # As a plain column, the point would be inlined into every term, too large for codegen.
        with_point = col(output_col).withField("point", array(*values))
        joined_df = with_struct_fields(joined_df, struct(with_point.alias(output_col)))
        point = [f"`{output_col}`.point[{index}]" for index in range(len(values))]
        return joined_df.withColumn(
            output_col, sqrt(_squared_mahalanobis_distance(point, f"`{output_col}`"))
        )


def fit_robust_model(
    df: DataFrame,
    features: Sequence[Feature],
    by: Sequence[str],
    support: float = 0.75,
    rows_per_feature: float = 5,
) -> RobustModel:
    """Fit an MCD estimate on all rows of each group, iterating until convergence.

    Each estimate uses the ``support`` fraction of the group's rows; ties in the outermost shell get
    fractional weight. It is then shrunk toward the parent group, which omits the last column of
    ``by``, and so on up to the global estimate, which is shrunk toward its sample moments. A group
    with ``rows_per_feature`` rows per feature has the same weight as its parent. As a result, tiny
    groups follow their parent, tiny tables have no outliers, and weights vary smoothly with size.

    Null is treated as a regular grouping value. ``df`` is scanned once.
    """
    if not 0.5 <= support < 1:
        raise ValueError("the support must be at least a half and less than 1")
    n_features = len(features)
    group_ids = _group_ids(by)
    coordinates = [f"x{index}" for index in range(n_features)]
    memberships = (
        struct(
            group_id.alias("group"),
            parent_id.alias("parent"),
            lit(depth).alias("depth"),
        )
        for depth, (parent_id, group_id) in enumerate(
            zip([group_ids[0], *group_ids], group_ids)
        )
    )
    points = materialize(
        df.select(
            inline(array(*memberships)),
            *(
                feature.rounded().alias(name)
                for feature, name in zip(features, coordinates)
            ),
            array(*(feature.rounded_noise() for feature in features)).alias("noise"),
        )
    )
    estimator = _McdEstimator(coordinates, support)
    group_stats = materialize(estimator.describe(points))
    mcd_estimates = materialize(
        group_stats.join(estimator.estimate(points, group_stats), "group")
    )

    shrink = partial(_compute_mixture_moments, rows_per_feature * n_features)
    estimates = group_stats.filter("depth = 0").select("group", "plain")
    for depth in range(len(group_ids)):
        level_df = mcd_estimates.filter(col("depth") == depth)
        with_parent = salted_join(level_df, estimates.toDF("parent", "wider"), "parent")
        shrunk = apply_row_udf(
            shrink, _ESTIMATE_SCHEMA, "estimate.moments", "wider.moments", "count"
        )
        estimates = materialize(with_parent.select("group", shrunk.alias("estimate")))
    return RobustModel(estimates, features, by)


def _group_ids(by: Sequence[str]) -> list[Column]:
    """Return a row's group id at each level of the hierarchy, from global to most specific."""
    group_keys = (struct(lit(depth), *by[:depth]) for depth in range(len(by) + 1))
    return [xxhash64(to_json(key)) for key in group_keys]


def _squared_mahalanobis_distance(point: Sequence[str], estimate: str) -> Column:
    """Compute |W (x - c)|^2, where W is the row-major lower triangle stored in ``whitening``."""
    centered = [
        f"({x} - {estimate}.moments.center[{index}])" for index, x in enumerate(point)
    ]
    whitened_exprs = (
        " + ".join(
            f"{estimate}.whitening[{row * (row + 1) // 2 + index}] * {x}"
            for index, x in enumerate(centered[: row + 1])
        )
        for row in range(len(point))
    )
    return F.expr(" + ".join(f"pow({expr}, 2)" for expr in whitened_exprs))


def consistency_factor(support: float, n_dimensions: int) -> float:
    """Return the covariance correction for the central ``support`` fraction of a Gaussian.

    The chi-squared distributions use the Wilson-Hilferty cube-root approximation.
    """
    radius_dist, moment_dist = (
        NormalDist(1 - 2 / (9 * dof), math.sqrt(2 / (9 * dof)))
        for dof in (n_dimensions, n_dimensions + 2)
    )
    squared_radius = n_dimensions * radius_dist.inv_cdf(support) ** 3
    return support / moment_dist.cdf((squared_radius / (n_dimensions + 2)) ** (1 / 3))


@dataclass(frozen=True)
class _McdEstimator:
    """Runs concentration steps on points with a ``group`` column and ``coordinates`` columns."""

    coordinates: Sequence[str]
    support: float

    def describe(self, points: DataFrame) -> DataFrame:
        """Compute per-group ``count``, mean ``noise`` and initial estimates ``plain``, ``ball``."""
        mean_noise = (
            avg(get("noise", index)) for index in range(len(self.coordinates))
        )
        group_stats = points.groupBy("group", "parent", "depth").agg(
            count("*").alias("count"),
            array(*mean_noise).alias("noise"),
            array(*map(median, self.coordinates)).alias("medians"),
            self._sums(),
        )
        schema = f"plain struct<{_ESTIMATE_SCHEMA}>, ball struct<{_ESTIMATE_SCHEMA}>"
        return with_struct_fields(
            group_stats,
            apply_row_udf(
                _compute_initial_estimates, schema, "sums", "medians", "noise"
            ),
        )

    def estimate(self, points: DataFrame, group_stats: DataFrame) -> DataFrame:
        """Iterate each initialization to convergence and return the best ``estimate`` per group."""
        initial_estimates = posexplode(array("plain", "ball")).alias(
            "start", "estimate"
        )
        active_df = group_stats.select(
            "group", initial_estimates, lit(math.inf).alias("to_beat")
        )
        next_estimate = apply_row_udf(
            partial(_run_concentration_step, self.support),
            _ESTIMATE_SCHEMA,
            "shells",
            "noise",
        )
        log_det = col("estimate.log_determinant")
        has_improved = log_det < col("to_beat") - LOG_DETERMINANT_TOLERANCE
        steps, n_improved = [], None
        while n_improved != 0:
            shells = self._shells(
                salted_join(points, active_df, "group", counts=group_stats)
            )
            step = shells.join(group_stats, "group").withColumn(
                "estimate", next_estimate
            )
            step, n_improved = materialize_and_count(
                step.select(*active_df.columns), has_improved
            )
            active_df = step.filter(has_improved).withColumn("to_beat", log_det)
            steps.append(step)
            log.info(
                "Concentration step %d improved %d estimates", len(steps), n_improved
            )
        best_estimate = F.min(struct(log_det, "estimate"))["estimate"].alias("estimate")
        return reduce(DataFrame.union, steps).groupBy("group").agg(best_estimate)

    def _shells(self, joined_df: DataFrame) -> DataFrame:
        """Collect each estimate's per-shell moment sums into ``shells``, ordered by distance."""
        squared_distance = _squared_mahalanobis_distance(self.coordinates, "estimate")
        shell = floor(log1p(squared_distance) * SHELLS_PER_E_FOLD).alias("shell")
        per_shell = joined_df.groupBy("group", "start", "to_beat", shell).agg(
            self._sums()
        )
        sorted_sums = sort_array(collect_list(struct("shell", "sums")))["sums"]
        return per_shell.groupBy("group", "start", "to_beat").agg(
            sorted_sums.alias("shells")
        )

    def _sums(self) -> Column:
        """Aggregate the count, coordinate sums and product sums into a packed lower triangle."""
        terms = ["1D", *self.coordinates]
        sums = (
            f"sum({terms[i]} * {terms[j]})"
            for i, j in zip(*np.tril_indices(len(terms)))
        )
        return F.expr(f"array({', '.join(sums)})").alias("sums")


def _compute_moments(
    sums: np.ndarray, n_features: int
) -> tuple[np.ndarray, np.ndarray]:
    means = np.zeros((n_features + 1, n_features + 1))
    means[np.tril_indices(n_features + 1)] = sums / sums[0]
    means += np.tril(means, -1).T
    return means[0, 1:], means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:])


def _build_estimate(center: np.ndarray, covariance: np.ndarray) -> tuple:
    cholesky = np.linalg.cholesky(covariance)
    whitening = np.linalg.inv(cholesky)[np.tril_indices(len(cholesky))]
    return (
        (center.tolist(), covariance.tolist()),
        whitening,
        2 * np.log(np.diag(cholesky)).sum(),
    )


def _compute_initial_estimates(
    sums: list, medians: list, noise: list
) -> tuple[tuple, tuple]:
    center, covariance = _compute_moments(np.array(sums), len(noise))
    covariance += np.diag(noise)
    median_estimate = _build_estimate(np.array(medians), np.diag(covariance.diagonal()))
    return _build_estimate(center, covariance), median_estimate


def _run_concentration_step(support: float, shells: list, noise: list) -> tuple:
    """Fit a new estimate on the innermost shells of the previous one."""
    sums = np.array(shells)
    counts = sums[:, 0]
    weights = np.clip(
        (support * counts.sum() - (np.cumsum(counts) - counts)) / counts, 0, 1
    )
    center, covariance = _compute_moments(weights @ sums, len(noise))
    factor = consistency_factor(support, len(noise))
    return _build_estimate(center, factor * covariance + np.diag(noise))


def _compute_mixture_moments(
    even_rows: float, own: dict, wider: dict, n_rows: int
) -> tuple:
    """Compute the moments of a weighted mixture of a group's distribution and its parent's."""
    # With linear weights, a high-variance parent would dominate even a large, low-variance group.
    weights = [float(n_rows) ** 4, even_rows**4]
    centers, covariances = (np.array([own[name], wider[name]]) for name in own)
    between_cov = np.cov(centers.T, aweights=weights, bias=True)
    within_cov = np.average(covariances, axis=0, weights=weights)
    return _build_estimate(
        np.average(centers, axis=0, weights=weights), within_cov + between_cov
    )
