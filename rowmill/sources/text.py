"""Text folder sources: plain lines, packed small files, source split and file listing."""

from __future__ import annotations

import os
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_MAX_SPLIT_BYTES = 20 * 1024 * 1024


def _path_part(root: str) -> str:
    """The path component of ``root`` as Spark prints it in file paths."""
    parsed = urlparse(root)
    if parsed.scheme and len(parsed.scheme) > 1:
        return parsed.path.rstrip("/")
    return os.path.abspath(root).rstrip("/")


def read_lines(
    spark: SparkSession,
    path: str,
    recursive: bool = False,
    with_file: bool = False,
    line_sep: str | None = None,
) -> DataFrame:
    """One row per line of a file, folder or glob: ``line`` and optionally ``file``.

    LF, CRLF and CR all end a line, unless ``line_sep`` names the only line end; files whose names start with ``_`` or ``.``
    are skipped. With ``with_file`` the row also carries ``file``, the path of
    its file relative to ``path``.
    """
    reader = spark.read.format("text")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    df = reader.load(path).withColumnRenamed("value", "line")
    if with_file:
        df = df.select(
            relative_path_of(F.col("_metadata.file_path"), path).alias("file"), "line"
        )
    return df


def relative_path_of(path: Column, root: str) -> Column:
    """Path ``path`` relative to folder ``root``; both as Spark qualifies them."""
    part = _path_part(root) + "/"
    start = F.instr(path, F.lit(part)) + F.lit(len(part))
    return path.substr(start, F.lit(1 << 30))


def read_positioned_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line under folder ``path`` (recursively) with ``file`` (relative path) and
    ``pos``, an order key that follows the line order inside each file.

    ``pos`` is (split start in the file, row id within the reading task): a
    task reads one split of a file front to back, and splits of one file are
    ordered by their start, so comparing ``pos`` within a file compares line
    order without any shuffle.
    """
    df = spark.read.format("text").option("recursiveFileLookup", "true").load(path)
    return df.select(
        relative_path_of(F.col("_metadata.file_path"), path).alias("file"),
        F.struct(
            F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("row")
        ).alias("pos"),
        F.col("value").alias("line"),
    )


def read_small_files(
    spark: SparkSession,
    path: str,
    max_split_bytes: int = DEFAULT_MAX_SPLIT_BYTES,
    recursive: bool = True,
    open_cost_bytes: int = 0,
) -> DataFrame:
    """The lines of a folder of many small files, packed into input tasks of up to
    ``max_split_bytes`` each instead of one task per file.

    Spark plans file splits from session settings at planning time, so the
    reader gets its own child session carrying the caller's settings plus the
    packing ones; the caller's session is left unchanged. By default a file is
    charged no open cost, so packing is by bytes only; raise
    ``open_cost_bytes`` on stores where opening a file is slow. Spark still
    spreads a small folder over all cores; on a large folder the cap is what
    sizes the tasks.
    """
    child = spark.newSession()
    for k, v in spark.conf.getAll.items():
        try:
            child.conf.set(k, v)
        except Exception:
            continue
    child.conf.set("spark.sql.files.maxPartitionBytes", str(max_split_bytes))
    child.conf.set("spark.sql.files.openCostInBytes", str(open_cost_bytes))
    return read_lines(child, path, recursive=recursive)


def split_by_source(
    lines: DataFrame,
    fact_name: str = "order",
    file_col: str = "file_name",
) -> DataFrame:
    """Tag each line of a folder holding two tables with its ``source``.

    A line is ``'order'`` (the fact table) when the base name of its file
    starts with ``fact_name`` (case-sensitive), else ``'product'``. Works on a
    line table or on lines read from a folder with their file names.
    """
    base = F.substring_index(F.col(file_col), "/", -1)
    return lines.withColumn(
        "source", F.when(base.startswith(fact_name), F.lit("order")).otherwise(F.lit("product"))
    )


def file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Recursive listing of the files under ``root``: path, dir, name, length, modified.

    Uses the binary-file source without selecting its ``content`` column, so
    no file is opened; only the listing is read. ``path`` is relative to
    ``root``. Zero-length and hidden files are not listed.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", "length", "modificationTime")
    )
    rel = relative_path_of(F.col("path"), root)
    return listing.select(
        rel.alias("path"),
        F.when(F.instr(rel, "/") > 0, F.regexp_extract(rel, r"^(.*)/[^/]*$", 1))
        .otherwise(F.lit(""))
        .alias("dir"),
        F.substring_index(rel, "/", -1).alias("name"),
        F.col("length").cast("bigint").alias("length"),
        F.col("modificationTime").alias("modified"),
    )
