"""Line tables stored as Parquet: one row per line of a text file.

A line table has a file column (``file_name`` or ``file_path``), the byte
``offset`` of the line in that file and the ``line`` itself. Collectors may
deliver a file or a line more than once; copies agree in every column, so the
pair (file, offset) identifies a line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<table_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{table_dir.rstrip('/')}/{name}.parquet")


def distinct_lines(df: DataFrame, key: Sequence[str] = ("file_name", "offset")) -> DataFrame:
    """One row per line: repeated deliveries of the same (file, offset) collapse to one.

    ``df`` must carry the key. Copies of a line agree in every column, and so
    do all columns computed from them, so removing duplicate rows over all
    columns removes exactly the copies. That runs as a hash aggregate with
    only grouping keys (no per-row buffers), drops copies inside each task
    before the shuffle, and the shuffle is even because no line has more
    than a handful of copies.
    """
    missing = [k for k in key if k not in df.columns]
    if missing:
        raise ValueError(f"line key columns {missing} are not in {df.columns}")
    return df.distinct()
