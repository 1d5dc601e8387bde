"""Whitening of embeddings: uncorrelated components with unit variance.

Vectors are put on a fixed grid first (whole numbers), so equal vectors stay equal and
sums are exact. Each distinct vector counts once in the fit, however many rows repeat it.

Every task centres its vectors and reduces them block by block to one small triangular
matrix (QR), and these are merged level by level, so the covariance is never formed and
small variances keep their accuracy. The last triangle holds a vector's length squared numbers
whatever the number of rows; its singular values and directions are found by
bidiagonal qd iteration.

Rows whose vector is null or holds null or non-finite entries are dropped. Repeated rows
and ids, and null ids, are kept as they are. Directions without variance are left out, so a table
with fewer than two distinct vectors gives no rows. Vectors of different lengths are an error.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmill.llm.bidiagonal import right_singular
from rowmill.session import materialize
from rowmill.sources.tables import read_table

STEPS = 64
ORIGIN = 1_000_000
COMPONENTS = 16
MERGED = 64
FLAT = 1e-20


def on_grid(rows: DataFrame) -> DataFrame:
    """``vec_id`` and ``x``, the vector in steps of 1/``STEPS`` from ``-ORIGIN / STEPS``, of the usable rows."""
    c = F.col("embedding").cast("array<double>")
    usable = F.forall(c, lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) < float("inf")), F.lit(False)))
    whole = F.transform(c, lambda v: F.floor(v * F.lit(float(STEPS))) + F.lit(ORIGIN))
    return rows.where(F.col("embedding").isNotNull() & usable).select("vec_id", whole.alias("x"))


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _triangle(rows: np.ndarray) -> np.ndarray:
    """The square upper triangle R with R'R equal to the rows' own product."""
    r = np.linalg.qr(rows, mode="r")
    return np.vstack([r, np.zeros((r.shape[1] - r.shape[0], r.shape[1]))])


def reduced(fit: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """The triangle of all centred rows of ``fit`` (``x``), merged from one for each task."""
    p = len(sums)

    def reduce_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r = np.empty((0, p))
        for batch in batches:
            if batch.num_rows:
                r = _triangle(np.vstack([r, (n * _matrix(batch.column(0)) - sums) / n]))
        if len(r):
            yield pa.RecordBatch.from_pydict({"r": [r.ravel()]})

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"r": [_triangle(np.vstack([r.reshape(p, p) for r in group["r"]])).ravel()]})

    parts = materialize(fit.select("x").mapInArrow(reduce_task, "r array<double>"), "triangles")
    while (count := parts.count()) > 1:
        group = F.pmod(F.xxhash64("r"), F.lit(-(-count // MERGED)))
        parts = materialize(parts.groupBy(group.alias("part")).applyInPandas(merge, "r array<double>"), "triangles")
    return np.array(parts.first()["r"]).reshape(p, p)


def off_identity(fit: DataFrame, whiten) -> float:
    """The largest entry of the whitened rows' covariance minus the identity."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            w = np.column_stack([np.ones(batch.num_rows), whiten(_matrix(batch.column(0)))])
            total = total + w.T @ w
        if np.ndim(total):
            yield pa.RecordBatch.from_pydict({"place": np.arange(total.size), "part": total.ravel()})

    sums = fit.select("x").mapInArrow(products, "place long, part double").groupBy("place").agg(F.sum("part").alias("part"))
    flat = np.array([r["part"] for r in sums.orderBy("place").collect()])
    side = int(np.sqrt(len(flat)))
    total = flat.reshape(side, side) / flat[0]
    return float(np.abs(total[1:, 1:] - np.outer(total[0, 1:], total[0, 1:]) - np.eye(side - 1)).max())


def whitened_components(rows: DataFrame, most: int = COMPONENTS) -> DataFrame:
    """For every usable row of ``rows`` (``vec_id, embedding``) its first ``most`` whitened components.

    Returns ``vec_id, component`` (from 1, most variance first), ``n`` (distinct vectors), ``deviation`` (the squared distance
    from the mean in whole steps, times n squared), ``whitened``, ``explained`` (the component's part of all variance) and
    ``identity_error`` (how far the whitened vectors' covariance is from the identity at most).
    """
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    usable = on_grid(rows.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding"))
    fit = materialize(usable.select("x").distinct(), "distinct_vectors")
    n, short, long = fit.agg(F.count(F.lit(1)), F.min(F.size("x")), F.max(F.size("x"))).first()
    if short != long:
        raise ValueError(f"vectors have from {short} to {long} entries; whitening needs one length")
    if n < 2 or not short:
        return usable.sparkSession.createDataFrame([], schema)
    entries = fit.select(F.posexplode("x").alias("place", "entry"))
    sums = np.array([r[1] for r in entries.groupBy("place").agg(F.sum("entry")).orderBy("place").collect()])
    triangle = reduced(fit, n, sums)
    squares, directions = right_singular(triangle, most)
    kept = squares > FLAT * squares[0]
    explained = squares[kept] / np.square(triangle).sum()
    turn = directions[:, kept] / np.sqrt(squares[kept] / n)

    def whiten(x: np.ndarray) -> np.ndarray:
        return (n * x - sums) / n @ turn

    error = off_identity(fit, whiten)
    k = len(explained)

    def components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1))
            off = n * x - sums
            if len(off) and np.square(off.astype(float)).sum(axis=1).max() >= 2.0**63:
                raise OverflowError("a deviation is beyond 64 bits")
            each = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(each)),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(each), n)),
                    pa.array(np.square(off).sum(axis=1)[each]),
                    pa.array(whiten(x).ravel()),
                    pa.array(np.tile(explained, len(x))),
                    pa.array(np.full(len(each), error)),
                ],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return usable.mapInArrow(components, schema)


def whitening_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """The whitened components of all stored embeddings, with figures that show how well the fit holds."""
    return whitened_components(read_table(spark, table_dir, "embeddings"))
