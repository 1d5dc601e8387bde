"""Mobile traffic records: parsing, validation, quarantine and per-subscriber totals.

A traffic line is tab-separated: a sequence number, the phone, any number of
middle fields (client IP, host, network type), then the ``up`` and ``down``
byte counters (3rd and 2nd piece from the end) and an HTTP status (last).
Counters are read from the end, so the host may be empty or missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmill.functions.numbers import checked_add, checked_sum
from rowmill.functions.text import DEFAULT_PREFIXES, prefix_bucket, strict_long, with_fields

TAB = "\t"


def _piece(i: int):
    return F.try_element_at("_f", F.lit(i))


def classify_traffic(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add the parsed fields of every traffic line and ``reason``, NULL when valid.

    Added columns: ``pieces`` (number of fields), ``phone`` (2nd piece, byte
    for byte), ``up``, ``down``, ``total``, ``status`` (last piece), ``host``
    (4th piece when there are at least 7), ``ip`` (3rd piece when there are at
    least 6) and ``reason``: ``'fields'`` for fewer than 3 pieces, ``'number'``
    when a counter is not a strict 64-bit integer. Each line is split once;
    Catalyst drops the columns a query does not use.
    """
    split = with_fields(lines, line_col, TAB)
    n = F.size("_f")
    parsed = split.select(
        *lines.columns,
        n.alias("pieces"),
        _piece(2).alias("phone"),
        strict_long(_piece(-3)).alias("up"),
        strict_long(_piece(-2)).alias("down"),
        _piece(-1).alias("status"),
        F.when(n >= 7, _piece(4)).otherwise(F.lit("")).alias("host"),
        F.when(n >= 6, _piece(3)).alias("ip"),
    )
    reason = F.when(F.col("pieces") < 3, F.lit("fields")).when(
        F.col("up").isNull() | F.col("down").isNull(), F.lit("number")
    )
    return parsed.withColumn("total", checked_add("up", "down")).withColumn("reason", reason)


def parse_traffic(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Valid traffic lines only, with typed ``phone, up, down, total`` and the other parsed fields."""
    return classify_traffic(lines, line_col).where(F.col("reason").isNull()).drop("reason")


def traffic_rejects(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines that fail the traffic parse, unchanged, with their ``reason``."""
    return (
        classify_traffic(lines, line_col)
        .where(F.col("reason").isNotNull())
        .select(*lines.columns, "reason")
    )


def with_bucket(df: DataFrame, col: str = "phone", prefixes: tuple[str, ...] = DEFAULT_PREFIXES) -> DataFrame:
    """Add ``bucket``: 0..3 for phones starting 136..139, else 4."""
    return df.withColumn("bucket", prefix_bucket(F.col(col), prefixes))


_HOUR_US = 3_600_000_000


def utc_hour(ts: str = "collected_at"):
    """``ts`` truncated to its UTC hour, whatever the session time zone."""
    us = F.unix_micros(F.col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(_HOUR_US)))


def with_hour(df: DataFrame, ts_col: str = "collected_at") -> DataFrame:
    """Add ``hour``: the collection time truncated to the UTC hour."""
    return df.withColumn("hour", utc_hour(ts_col))


def flow_totals(flows: DataFrame, keys: tuple[str, ...] = ("phone",), records: bool = False) -> DataFrame:
    """Per key: sums of ``up`` and ``down`` and ``total = up + down``.

    Partial sums are combined before the shuffle, so a phone holding a large
    share of all records only sends one partial row per task. A sum beyond 64
    bits fails the job, whatever the session's ANSI setting.
    """
    aggs = [checked_sum("up").alias("up"), checked_sum("down").alias("down")]
    if records:
        aggs.insert(0, F.count(F.lit(1)).alias("records"))
    out = flows.groupBy(*keys).agg(*aggs).withColumn("total", checked_add("up", "down"))
    cols = list(keys) + (["records"] if records else []) + ["up", "down", "total"]
    return out.select(*cols)


def file_hour_start(file_col: str = "file_name"):
    """The UTC hour a traffic file stands for, from ``traffic/YYYY/MM/DD/HH/...``."""
    pattern = r"(\d{4})/(\d{2})/(\d{2})/(\d{2})/"
    part = [F.regexp_extract(F.col(file_col), pattern, i).cast("int") for i in range(1, 5)]
    return F.make_timestamp(part[0], part[1], part[2], part[3], F.lit(0), F.lit(0), F.lit("UTC"))


def file_day(file_col: str = "file_name"):
    """The date in a traffic file name ``traffic/YYYY/MM/DD/...``."""
    stamp = F.regexp_extract(F.col(file_col), r"(\d{4}/\d{2}/\d{2})/", 1)
    return F.try_to_timestamp(stamp, F.lit("yyyy/MM/dd")).cast("date")
