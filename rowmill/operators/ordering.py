"""Global ordering: sorted output, 1-based positions over a global order, and top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowmill.session import ensure_checkpoint_dir

_PART_SHIFT = 33  # monotonically_increasing_id keeps the partition index above bit 33


def sort_by_key(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Ascending byte order on the keys, duplicates kept, as a parallel range sort."""
    return df.orderBy(*keys)


def traffic_order() -> list[Column]:
    """Heaviest first; ties by phone in byte order, then by ``up``."""
    return [F.col("total").desc(), F.col("phone").asc(), F.col("up").asc()]


def sort_by_total(flows: DataFrame) -> DataFrame:
    """Every record ordered by ``total`` descending, ties by phone then up. No aggregation."""
    return flows.orderBy(*traffic_order())


def with_global_position(df: DataFrame, order: Sequence[Column], name: str = "pos") -> DataFrame:
    """Add ``name``: the 1-based position of each row in the global ``order``.

    A window without partitions would pull every row into one task. Instead
    the rows are range-sorted in parallel and written to the checkpoint folder
    once (so the partitioning cannot change between uses); each task's row
    count is then summed into a start offset per task. The offsets table has
    one row per task, a bounded size, and is broadcast back. The result keeps
    the global order across its partitions.
    """
    ensure_checkpoint_dir(df.sparkSession)
    sorted_df = df.orderBy(*order).withColumn("_rid", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_rid"), _PART_SHIFT)
    counts = sorted_df.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    local = F.col("_rid") - F.shiftleft(F.col("_part"), _PART_SHIFT)
    return (
        sorted_df.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_start") + local + F.lit(1)).cast("bigint"))
        .drop("_rid", "_part", "_start")
    )


def with_running_total(df: DataFrame, order: Sequence[Column], size: str, name: str = "before") -> DataFrame:
    """Add ``name``: the sum of ``size`` over all rows that come before a row in the global ``order``.

    Works as ``with_global_position`` does: a parallel range sort is stored once, sums run within each
    task's rows, and one total for each task is carried on to the tasks after it.
    """
    ensure_checkpoint_dir(df.sparkSession)
    sorted_df = df.orderBy(*order).withColumn("_rid", F.monotonically_increasing_id()).checkpoint(eager=True)
    placed = sorted_df.withColumn("_part", F.shiftright(F.col("_rid"), _PART_SHIFT))
    earlier = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy("_part").agg(F.sum(size).alias("_n"))
    starts = totals.select("_part", F.coalesce(F.sum("_n").over(earlier(Window.orderBy("_part"))), F.lit(0)).alias("_start"))
    within = F.coalesce(F.sum(size).over(earlier(Window.partitionBy("_part").orderBy("_rid"))), F.lit(0))
    summed = placed.withColumn(name, within).join(F.broadcast(starts), "_part")
    return summed.withColumn(name, F.col(name) + F.col("_start")).drop("_rid", "_part", "_start")


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based rank.

    Each task keeps its own best ``k`` before a single merge of at most
    ``k`` rows per task, so no task sees more than that.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))
