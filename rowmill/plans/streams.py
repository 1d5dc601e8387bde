"""The streaming jobs run over the stored tables: each table is read as a file
stream, processed to the end of what has arrived, and the final result is read
from the job's sink. Checkpoints and outputs go to a fresh folder under the
session's checkpoint root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowmill.plans import access
from rowmill.session import fresh_dir
from rowmill.sources.tables import read_table
from rowmill.streaming import jobs as sj
from rowmill.streaming.sinks import read_batches, read_changelog, run_to_end


def read_table_stream(
    spark: SparkSession,
    table_dir: str,
    name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Table ``name`` of ``table_dir``, a single Parquet file or a folder of them, as a file stream."""
    reader = spark.readStream.schema(read_table(spark, table_dir, name).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A stream refuses the plain path of a single file, but takes a pattern that matches a file or a folder.
    return reader.parquet(f"{table_dir.rstrip('/')}/{{{name}}}.parquet")


def traffic_totals_stream(spark: SparkSession, table_dir: str) -> DataFrame:
    """Running per-phone totals over the traffic log read as a stream, with its quarantine stream;
    returns the current totals."""
    root = fresh_dir(spark, "traffic_totals_stream")
    lines = read_table_stream(spark, table_dir, "traffic_log")
    run_to_end(sj.start_traffic_quarantine(lines, f"{root}/quarantine_checkpoint", f"{root}/quarantine"))
    run_to_end(sj.start_traffic_totals(lines, f"{root}/checkpoint", f"{root}/totals"))
    return read_changelog(spark, f"{root}/totals", ["phone"]).select("phone", "up", "down", "total")


def traffic_hourly_stream(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per-phone hourly totals over the streamed traffic log; returns the current totals per hour."""
    root = fresh_dir(spark, "traffic_hourly_stream")
    lines = read_table_stream(spark, table_dir, "traffic_log")
    run_to_end(sj.start_traffic_hourly(lines, f"{root}/checkpoint", f"{root}/hourly"))
    return read_changelog(spark, f"{root}/hourly", ["phone", "hour"]).select(
        "phone", "hour", "records", "up", "down", "total"
    )


def traffic_dedup_stream(spark: SparkSession, table_dir: str) -> DataFrame:
    """The clean line table appended once per line as the traffic log streams in."""
    root = fresh_dir(spark, "traffic_dedup_stream")
    lines = read_table_stream(spark, table_dir, "traffic_log")
    run_to_end(sj.start_traffic_dedup(lines, f"{root}/checkpoint", f"{root}/clean"))
    return spark.read.parquet(f"{root}/clean")


def log_route_stream(spark: SparkSession, table_dir: str) -> DataFrame:
    """Streamed access lines appended to target and other outputs; returns all routed lines."""
    root = fresh_dir(spark, "log_route_stream")
    lines = read_table_stream(spark, table_dir, "access_log")
    run_to_end(sj.start_log_route(lines, f"{root}/checkpoint", f"{root}/routed", access.KEYWORD))
    return spark.read.parquet(f"{root}/routed").select("line", "route")


def log_clean_stream(spark: SparkSession, table_dir: str) -> DataFrame:
    """Streamed access lines with at least twelve fields, appended unchanged."""
    root = fresh_dir(spark, "log_clean_stream")
    lines = read_table_stream(spark, table_dir, "access_log")
    run_to_end(sj.start_log_clean(lines, f"{root}/checkpoint", f"{root}/clean", access.MIN_FIELDS))
    return spark.read.parquet(f"{root}/clean")


def word_count_stream(spark: SparkSession, table_dir: str) -> DataFrame:
    """Running word counts over the streamed corpus; returns the current counts."""
    root = fresh_dir(spark, "word_count_stream")
    lines = read_table_stream(spark, table_dir, "corpus_lines")
    run_to_end(sj.start_word_count(lines, f"{root}/checkpoint", f"{root}/counts"))
    return read_changelog(spark, f"{root}/counts", ["word"]).select("word", "cnt")


def order_enrich_stream(spark: SparkSession, table_dir: str) -> DataFrame:
    """Streamed orders enriched from the product dictionary; returns every enriched order."""
    root = fresh_dir(spark, "order_enrich_stream")
    run_to_end(
        sj.start_order_enrich(
            spark,
            read_table_stream(spark, table_dir, "order_log"),
            lambda: read_table(spark, table_dir, "product_dict"),
            f"{root}/checkpoint",
            f"{root}/enriched",
            f"{root}/quarantine",
        )
    )
    return read_batches(spark, f"{root}/enriched")
