"""Web requests: access lines parsed into typed columns, and the lines that do not parse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmill.plans.access import KEY, access_log
from rowmill.session import fresh_dir
from rowmill.sources.sinks import write_table
from rowmill.sources.tables import distinct_lines

_PART = r'([^ "]+)'
# site (optional), client, ident, user, [time], "method path protocol", status, bytes, "referer" "agent" (optional)
REQUEST_LINE = (
    rf"\A(?:{_PART} +)?{_PART} +{_PART} +{_PART} +"
    r"\[([0-9]{2}/[A-Z][a-z]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\] +"
    rf'"{_PART} {_PART} {_PART}" +([0-9]{{3}}) +([0-9]+|-)( +"([^"]*)" +"([^"]*)")? *\z'
)
REQUEST = ["site", "client", "user", "time", "method", "path", "status", "bytes", "referer", "agent"]


def classify_requests(lines: DataFrame) -> DataFrame:
    """Add the columns of ``REQUEST`` and ``valid`` to every access line.

    Parts that are missing or just ``-`` are null. A line is valid when all of it has the
    form of a request, its time exists in the calendar and its bytes fit 64 bits.
    """
    part = lambda i: F.regexp_extract("line", REQUEST_LINE, i)
    known = lambda c: F.when(~c.isin("", "-"), c)
    quoted = lambda i: F.when((part(11) != "") & (part(i) != "-"), part(i))
    return lines.select(
        *lines.columns,
        known(part(1)).alias("site"),
        known(part(2)).alias("client"),
        known(part(4)).alias("user"),
        F.try_to_timestamp(part(5), F.lit("dd/MMM/yyyy:HH:mm:ss Z")).alias("time"),
        known(part(6)).alias("method"),
        known(part(7)).alias("path"),
        part(9).try_cast("int").alias("status"),
        part(10).try_cast("bigint").alias("bytes"),
        quoted(12).alias("referer"),
        quoted(13).alias("agent"),
        (part(10) == "-").alias("no_bytes"),
    ).withColumn(
        "valid", F.col("time").isNotNull() & F.col("status").isNotNull() & (F.col("no_bytes") | F.col("bytes").isNotNull())
    ).drop("no_bytes")


def run_access_parse(lines: DataFrame, out: str) -> DataFrame:
    """Parse every distinct line once, write it to ``valid=true/`` or ``valid=false/`` of ``out``
    and return the table written.

    Valid rows hold the request, the others their unchanged line."""
    classified = classify_requests(lines.select(*KEY, "line"))
    typed = [F.when(F.col("valid"), F.col(c)).alias(c) for c in REQUEST]
    rows = classified.select(*KEY, *typed, F.when(~F.col("valid"), F.col("line")).alias("line"), "valid")
    write_table(distinct_lines(rows, KEY), out, partition_by=["valid"])
    return lines.sparkSession.read.schema(rows.schema).parquet(out)


def access_parse_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """The typed requests of the access log; lines that do not parse are written beside them."""
    parsed = run_access_parse(access_log(spark, table_dir), fresh_dir(spark, "access_requests"))
    return parsed.where("valid").select(*KEY, *REQUEST)
