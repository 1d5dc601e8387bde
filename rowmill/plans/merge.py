"""Daily upsert of per-phone traffic totals into a persisted totals table.

The table is a series of versions ``<table>/v=<n>`` plus a manifest per
version listing the days it holds. Merging a day full-joins the day's totals
to the latest version by phone and writes the next version; the manifest is
written last, so a version without a manifest (an interrupted merge) is
ignored and rewritten. A day already in the manifest is not merged again,
which makes reloading a batch leave the table unchanged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from rowmill.functions.numbers import checked_add
from rowmill.operators.traffic import file_day, flow_totals
from rowmill.plans import jobs, traffic
from rowmill.session import fresh_dir, materialize


def _latest(spark: SparkSession, table: str) -> tuple[int, set[dt.date]] | None:
    """Latest committed version and its loaded days (a few rows: one per version)."""
    try:
        manifest = (
            spark.read.schema("version INT, days ARRAY<DATE>")
            .option("recursiveFileLookup", "true")
            .json(f"{table}/manifest")
        )
        row = manifest.orderBy(F.col("version").desc()).first()
    except AnalysisException as failure:
        if failure.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    if row is None:
        return None
    return row["version"], set(row["days"])


def merge_day(spark: SparkSession, table: str, day: dt.date, day_lines: DataFrame) -> bool:
    """Upsert the totals of ``day_lines`` (one day's traffic lines) into ``table``.

    Returns False, changing nothing, when ``day`` was already merged."""
    return merge_totals(spark, table, day, flow_totals(jobs.valid_flows(day_lines)))


def merge_totals(spark: SparkSession, table: str, day: dt.date, totals: DataFrame) -> bool:
    """Upsert one day's ``phone, up, down, total`` into ``table``, unless the day was merged before."""
    state = _latest(spark, table)
    if state is not None and day in state[1]:
        return False
    daily = totals.withColumn("last_day", F.lit(day))
    version = 0 if state is None else state[0] + 1
    if state is None:
        merged = daily
    else:
        old = spark.read.parquet(f"{table}/v={state[0]}")
        j = old.alias("o").join(daily.alias("d"), "phone", "full_outer")
        zero = F.lit(0).cast("bigint")
        merged = j.select(
            "phone",
            *[
                checked_add(F.coalesce(f"o.{c}", zero), F.coalesce(f"d.{c}", zero), f"{c} of a phone").alias(c)
                for c in ("up", "down", "total")
            ],
            F.greatest("o.last_day", "d.last_day").alias("last_day"),
        )
    merged.write.mode("overwrite").parquet(f"{table}/v={version}")
    days = sorted((state[1] if state else set()) | {day})
    spark.createDataFrame([(version, days)], "version INT, days ARRAY<DATE>").coalesce(1).write.mode(
        "overwrite"
    ).json(f"{table}/manifest/{version:08d}")
    return True


def read_totals_table(spark: SparkSession, table: str) -> DataFrame:
    """The latest committed version of the totals table."""
    state = _latest(spark, table)
    if state is None:
        raise ValueError(f"no committed version in {table}")
    return spark.read.parquet(f"{table}/v={state[0]}")


def traffic_days(lines: DataFrame) -> list[dt.date]:
    """The distinct file dates of a traffic table, in order (one row per calendar day).

    Lines whose file name carries no date belong to no daily batch."""
    days = lines.select(file_day().alias("d")).where(F.col("d").isNotNull()).distinct().orderBy("d")
    return [r["d"] for r in days.collect()]


def traffic_totals_merge(spark: SparkSession, table_dir: str) -> DataFrame:
    """Total the traffic log per phone and day in one pass, merge the days in date order
    into a fresh totals table, then reload the first day to show the reload leaves the table unchanged."""
    flows = jobs.valid_flows(traffic.traffic_log(spark, table_dir)).withColumn("day", file_day())
    totals = materialize(flow_totals(flows.where(F.col("day").isNotNull()), keys=("phone", "day")), "daily_totals")
    table = fresh_dir(spark, "traffic_totals_table")
    days = [r["day"] for r in totals.select("day").distinct().orderBy("day").collect()]
    for day in [*days, *days[:1]]:
        merge_totals(spark, table, day, totals.where(F.col("day") == F.lit(day)).drop("day"))
    return read_totals_table(spark, table).select("phone", "up", "down", "total", "last_day")


MERGED_TOTALS_SQL = traffic.TRAFFIC_LINES_SQL + """
SELECT phone, sum(up)::BIGINT AS up, sum(down)::BIGINT AS down, sum(total)::BIGINT AS total,
  max(CAST(replace(substr(file_name, 9, 10), '/', '-') AS DATE)) AS last_day
FROM ok GROUP BY phone
"""
