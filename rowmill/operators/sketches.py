"""Approximate and sampled answers: distinct counts, quantiles, frequent items, samples."""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the HyperLogLog++ distinct counts. One
# percent keeps three standard deviations inside a 3% error bound.
DEFAULT_RSD = 0.01


def approx_distinct(col: str | Column, rsd: float = DEFAULT_RSD) -> Column:
    """HyperLogLog++ distinct-count aggregate; its sketch is merged across tasks."""
    return F.approx_count_distinct(col, rsd)


def approx_quantiles(col: str | Column, probs: Sequence[float], accuracy: int = 10_000) -> Column:
    """Aggregate giving the approximate quantiles of ``col`` as an array, one per
    probability. The rank error is at most ``1 / accuracy`` of the row count;
    the summaries are merged across tasks, never gathered in one place."""
    return F.percentile_approx(col, list(probs), accuracy)


def frequent_items(counts: DataFrame, count_col: str, min_share: float) -> DataFrame:
    """Rows of a per-item count table whose count is at least ``min_share`` of the total.

    The total is a scalar subquery, so the threshold needs no join and no
    collect. The counts come from a combined (partial, then final)
    aggregation, so they are exact and meet any error bound.
    """
    total = counts.select(F.sum(count_col)).scalar()
    return counts.where(F.col(count_col) >= total * F.lit(min_share))


def keyed_sample(df: DataFrame, keys: Sequence[str], fraction: float, seed: int | None = None) -> DataFrame:
    """Keep each row with probability ``fraction``, decided by a seeded hash of ``keys``.

    Copies of a row share the decision, so the sample can be taken before the
    copies are removed and only the sample is shuffled. A new seed is drawn
    for each call unless one is given.
    """
    if seed is None:
        seed = random.getrandbits(62)
    buckets = 1 << 30
    h = F.pmod(F.xxhash64(*[F.col(k) for k in keys], F.lit(seed)), F.lit(buckets))
    return df.where(h < F.lit(int(fraction * buckets)))
