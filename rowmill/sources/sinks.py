"""Text and table sinks.

Text outputs are tab-joined columns, one row per line, no header and no
quoting; a NULL prints as ``null``. ``write.csv`` is not used because it
quotes empty strings and escapes quotes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tsv_value(cols: Sequence[str]) -> Column:
    """Tab-joined text of ``cols`` with NULL printed as ``null``.

    ``concat_ws`` alone skips NULLs and would shift later columns, hence the
    ``coalesce``.
    """
    return F.concat_ws(
        "\t", *[F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in cols]
    ).alias("value")


def write_tsv(
    df: DataFrame,
    path: str,
    cols: Sequence[str] | None = None,
    mode: str = "errorifexists",
) -> None:
    """Write ``cols`` (all columns by default) as tab-separated lines.

    Row order is kept: a globally sorted input gives part files that read in
    name order are in sort order.
    """
    cols = list(cols or df.columns)
    df.select(tsv_value(cols)).write.mode(mode).text(path)


def write_lines(df: DataFrame, path: str, col: str = "line", mode: str = "errorifexists") -> None:
    """Write one column of lines unchanged. A narrow write: no shuffle is added."""
    df.select(F.col(col).alias("value")).write.mode(mode).text(path)


def write_bucketed(
    df: DataFrame,
    path: str,
    key: str = "phone",
    bucket_col: str = "bucket",
    n: int = 5,
    cols: Sequence[str] | None = None,
    single_file: bool = False,
    mode: str = "errorifexists",
) -> None:
    """One output folder ``bucket=<i>`` per bucket, each sorted by ``key``.

    By default the rows are range-sorted by (bucket, key) over all tasks and
    written with one folder per bucket: each folder holds part files that,
    read in name order, are in key order, and every task writes in parallel.
    With ``single_file`` each bucket is one file: ``repartitionById`` sends
    bucket ``i`` to task ``i`` (a hash repartition could put two buckets in one
    task), at the cost of ``n`` writing tasks. A bucket with no rows writes no
    folder.
    """
    cols = [c for c in (cols or df.columns) if c != bucket_col]
    if single_file:
        ordered = df.repartitionById(n, F.col(bucket_col)).sortWithinPartitions(bucket_col, key)
    else:
        ordered = df.orderBy(bucket_col, key)
    (
        ordered.select(F.col(bucket_col), tsv_value(cols))
        .write.mode(mode)
        .partitionBy(bucket_col)
        .text(path)
    )


def write_routed(
    df: DataFrame,
    path: str,
    route_col: str = "route",
    line_col: str = "line",
    line_sep: str = "\n",
    mode: str = "errorifexists",
) -> None:
    """Write each route's lines to ``route=<name>/`` in one pass, each sorted by
    line in byte order with duplicates kept.

    The global sort leads with the route, so the range-partitioned tasks write
    ordered part files per route in parallel.
    """
    (
        df.select(F.col(route_col), F.col(line_col).alias("value"))
        .orderBy(route_col, "value")
        .write.mode(mode)
        .partitionBy(route_col)
        .option("lineSep", line_sep)
        .text(path)
    )


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    partition_by: Sequence[str] = (),
) -> None:
    """Write a typed Parquet table."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
