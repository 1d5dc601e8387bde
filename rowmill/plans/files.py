"""Queries over folders of files: the recursive listing and sizes per folder.

Both read only the file system's listing (the binary-file source without its
content column), never the files themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmill.operators.text import word_count
from rowmill.sources.text import DEFAULT_MAX_SPLIT_BYTES, file_inventory, read_small_files


def file_listing(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root``: path relative to it, folder, name, size and modification time."""
    return file_inventory(spark, root).select("path", "dir", "name", "length", "modified")


def folder_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Per folder that directly holds files: the file count and total bytes."""
    return file_inventory(spark, root).groupBy("dir").agg(
        F.count(F.lit(1)).alias("files"), F.sum("length").cast("bigint").alias("bytes")
    )


def word_count_small_files(
    spark: SparkSession,
    folder: str,
    max_split_bytes: int = DEFAULT_MAX_SPLIT_BYTES,
) -> DataFrame:
    """Word count over a folder of many small text files, packed into input tasks of
    up to ``max_split_bytes`` each; packing never changes the counts."""
    return word_count(read_small_files(spark, folder, max_split_bytes))
