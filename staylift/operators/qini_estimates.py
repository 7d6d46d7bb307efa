"""Qini curves, scores and confidence intervals estimated from a histogram of the scores.

Spark aggregates the four uplift counts into a few thousand score buckets. The curve is exact at
the bucket edges, and the counts also bound the interpolation error between them.
"""

from __future__ import annotations

import itertools
import math
from collections import Counter
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame

from staylift.functions.uplift import COUNT_COLUMNS, ROW_COUNTS, SUMMED_COUNTS
from staylift.operators.ordering import compute_quantile_edges, with_bucket
from staylift.operators.qini import PREVIOUS_COUNTS, STEP_AREA, TOTAL_COUNTS, QiniCurve
from staylift.operators.relational import aggregate
from staylift.sources.local import create_local_dataframe

# Enough buckets for the default tolerances, unless one arm is nearly absent from the top scores.
BANDS = 1536

# Row order within buckets contributes about 1 / BOOTSTRAP_BUCKETS**2 of the score's variance.
BOOTSTRAP_BUCKETS = 128


def estimate_curve(scored: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Estimate the curve at each whole percent of rows, within ``tolerance`` times the row count."""
    counts = _build_histogram(
        scored,
        lambda counts, error_bounds: error_bounds > tolerance * _sizes(counts).sum(),
    )
    n, qini = _compute_curve(counts)
    targets = [int(n[-1]) * percent // 100 for percent in range(101)]
    points = zip(range(101), targets, np.interp(targets, n, qini).tolist())
    return create_local_dataframe(
        scored.sparkSession, points, "target_percent INT, n BIGINT, qini DOUBLE"
    )


def estimate_score(scored: DataFrame, tolerance: float = 0.002) -> DataFrame:
    """Return the row count and the Qini score, estimated to within ``tolerance``."""

    def needs_refinement(counts: np.ndarray, error_bounds: np.ndarray) -> np.ndarray:
        area_errors = error_bounds * _sizes(counts)
        max_error = tolerance * _perfect_area_above_random(counts)
        return (area_errors.sum() > max_error > 0) & (
            area_errors * len(area_errors) > max_error
        )

    counts = _build_histogram(scored, needs_refinement)
    row = (
        int(_sizes(counts).sum()),
        _nan_to_none(_compute_score(counts, _compute_area(counts))),
    )
    return create_local_dataframe(
        scored.sparkSession, [row], "n_rows BIGINT, qini_score DOUBLE"
    )


def bootstrap_confidence_interval(
    scored: DataFrame, level: float = 0.95, n_resamples: int = 2000, seed: int = 0
) -> DataFrame:
    """Return the exact Qini score with a percentile bootstrap confidence interval.

    Sampling N rows with replacement is one multinomial draw over the histogram cells, so the cost
    of a resample is independent of N. Each resampled score is corrected for the small bias from
    bucketing. Bucket boundaries use exact ranks, which makes the result deterministic.
    """
    steps = QiniCurve.of(scored).steps
    bucketed = steps.selectExpr(
        "*", f"{PREVIOUS_COUNTS.n} * {BOOTSTRAP_BUCKETS} div {TOTAL_COUNTS.n} AS band"
    )
    buckets = sorted(
        aggregate(
            bucketed, ["band"], f"sum({STEP_AREA}) area", *SUMMED_COUNTS.named()
        ).collect()
    )
    counts = _to_counts_array(buckets)
    exact_score = _nan_to_none(
        _compute_score(counts, math.fsum(bucket.area for bucket in buckets))
    )
    ci_bounds = [None, None]
    if exact_score is not None:
        samples = _resample(counts, n_resamples, seed)
        scores = (
            _compute_score(samples, _compute_area(samples))
            + exact_score
            - _compute_score(counts, _compute_area(counts))
        )
        ci_bounds = np.nanquantile(scores, [(1 - level) / 2, (1 + level) / 2]).tolist()
    schema = "n_rows BIGINT, qini_score DOUBLE, ci_low DOUBLE, ci_high DOUBLE"
    return create_local_dataframe(
        scored.sparkSession,
        [(int(_sizes(counts).sum()), exact_score, *ci_bounds)],
        schema,
    )


def _build_histogram(
    scored: DataFrame, needs_refinement: Callable[..., np.ndarray]
) -> np.ndarray:
    """Return the uplift counts per bucket, in descending score order.

    ``needs_refinement`` takes the counts and their ``_interpolation_error_bounds``, and returns a
    boolean mask of the buckets to split further.
    """
    row_counts = scored.selectExpr("te", *ROW_COUNTS.named())
    to_split, edges = row_counts, set()
    while True:
        for edge, occurrences in Counter(
            compute_quantile_edges(to_split, "te", BANDS)
        ).items():
            # A score that spans several quantiles gets its own bucket.
            edges.update(
                [edge, math.nextafter(edge, math.inf)] if occurrences > 1 else [edge]
            )
        bucketed = with_bucket(row_counts, "te", edges)
        totals = aggregate(
            bucketed,
            ["band"],
            "min(te) AS low",
            "max(te) AS high",
            *SUMMED_COUNTS.named(),
        )
        buckets = sorted(totals.collect(), reverse=True)
        counts = _to_counts_array(buckets)
        # The curve is linear across tied scores, so a bucket with one distinct score has no error.
        error_bounds = _interpolation_error_bounds(counts) * [
            bucket.low < bucket.high for bucket in buckets
        ]
        coarse_buckets = list(
            itertools.compress(buckets, needs_refinement(counts, error_bounds))
        )
        if not coarse_buckets:
            return counts
        # Split off each coarse bucket's top score to ensure progress regardless of the next quantiles.
        edges.update(bucket.high for bucket in coarse_buckets)
        to_split = bucketed.filter(
            f"band IN ({', '.join(str(bucket.band) for bucket in coarse_buckets)})"
        )


def _to_counts_array(buckets: list) -> np.ndarray:
    """Convert collected buckets to an array of uplift counts with shape ``(4, n_buckets)``."""
    return np.array(
        [[bucket[column] for bucket in buckets] for column in COUNT_COLUMNS],
        dtype=float,
    )


def _sizes(counts: np.ndarray) -> np.ndarray:
    return counts[0] + counts[1]


def _cumulative_counts(counts: np.ndarray) -> np.ndarray:
    """Return the cumulative counts at every bucket edge, starting from 0."""
    return np.insert(counts.cumsum(axis=-1), 0, 0, axis=-1)


def _compute_curve(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    nt, nc, yt, yc = _cumulative_counts(counts)
    return nt + nc, yt - yc * nt / np.maximum(nc, 1)


def _compute_area(counts: np.ndarray) -> np.ndarray:
    n, qini = _compute_curve(counts)
    return np.trapezoid(qini, n)


def _perfect_area_above_random(counts: np.ndarray) -> np.ndarray:
    nt, nc, yt, yc = counts.sum(axis=-1)
    return (yt * (nt + nc - yt) + yc * nt / np.maximum(nc, 1) * (nt + nc - yc)) / 2


def _compute_score(counts: np.ndarray, area: np.ndarray | float) -> np.ndarray:
    normalizer = _perfect_area_above_random(counts)
    return (area - _compute_area(counts.sum(axis=-1, keepdims=True))) / np.where(
        normalizer > 0, normalizer, np.nan
    )


def _interpolation_error_bounds(counts: np.ndarray) -> np.ndarray:
    """Return an upper bound on each bucket's linear interpolation error, for any row order.

    The curve is ``yt - rate * nt``. Within a bucket, each count lies between its values at the two
    edges, and the control rate is at its extremes when all retained or all churned rows come first.
    """
    nt, nc, yt, yc = _cumulative_counts(counts)
    _, qini = _compute_curve(counts)
    retained = counts[3]
    churned = counts[1] - counts[3]
    upper_bound = yt[1:] - nt[:-1] * yc[:-1] / np.maximum(nc[:-1] + churned, 1)
    lower_bound = yt[:-1] - nt[1:] * yc[1:] / np.maximum(nc[:-1] + retained, 1)
    endpoints = np.stack([qini[:-1], qini[1:]])
    return np.maximum(
        upper_bound - endpoints.min(axis=0), endpoints.max(axis=0) - lower_bound
    )


def _resample(counts: np.ndarray, n_resamples: int, seed: int) -> np.ndarray:
    nt, nc, yt, yc = counts
    cells = np.stack([nt - yt, nc - yc, yt, yc])
    n_rows = int(cells.sum())
    samples = np.random.default_rng(seed).multinomial(
        n_rows, cells.ravel() / n_rows, n_resamples
    )
    churned_t, churned_c, yt, yc = (
        samples.reshape(n_resamples, *cells.shape).swapaxes(0, 1).astype(float)
    )
    return np.stack([churned_t + yt, churned_c + yc, yt, yc])


def _nan_to_none(value: np.ndarray) -> float | None:
    return None if np.isnan(value) else float(value)
