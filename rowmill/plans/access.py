"""Queries over the web access log: cleaning, keyword routing and field profiles.

Fields are pieces of a line cut at single spaces (tabs are not separators);
the keyword match is a literal, case-sensitive substring test.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmill.operators.text import field_count, filter_min_fields, route_by_keyword
from rowmill.sources.tables import distinct_lines, read_table

KEY = ("file_name", "offset")
KEYWORD = "lumenfield"
MIN_FIELDS = 12


def access_log(spark: SparkSession, table_dir: str) -> DataFrame:
    """The access log line table of ``table_dir``."""
    return read_table(spark, table_dir, "access_log")


def distinct_access(spark: SparkSession, table_dir: str) -> DataFrame:
    """Distinct access lines: ``file_name, offset, line`` once per (file_name, offset)."""
    return distinct_lines(access_log(spark, table_dir).select(*KEY, "line"), KEY)


def routed_lines(spark: SparkSession, table_dir: str, keyword: str = KEYWORD) -> DataFrame:
    """Every distinct line with its route, ``target`` or ``other``."""
    return route_by_keyword(distinct_access(spark, table_dir), keyword).select("line", "route")


def cleaned_lines(spark: SparkSession, table_dir: str, min_fields: int = MIN_FIELDS) -> DataFrame:
    """Distinct lines with at least ``min_fields`` fields, unchanged.

    The field filter runs before the copies are removed, so dropped lines
    never reach the shuffle."""
    kept = filter_min_fields(access_log(spark, table_dir).select(*KEY, "line"), min_fields)
    return distinct_lines(kept, KEY).select("line")


def log_clean_rejects(spark: SparkSession, table_dir: str, min_fields: int = MIN_FIELDS) -> DataFrame:
    """Distinct lines with fewer than ``min_fields`` fields, with their field count."""
    counted = access_log(spark, table_dir).select(*KEY, "line", field_count("line", " ").alias("pieces"))
    return distinct_lines(counted.where(F.col("pieces") < min_fields), KEY)


def log_clean_then_route(
    spark: SparkSession,
    table_dir: str,
    min_fields: int = MIN_FIELDS,
    keyword: str = KEYWORD,
) -> DataFrame:
    """Kept lines (by field count) with their keyword route."""
    kept = filter_min_fields(access_log(spark, table_dir).select(*KEY, "line"), min_fields)
    return route_by_keyword(distinct_lines(kept, KEY), keyword).select(*KEY, "line", "route")


def access_route_counts(spark: SparkSession, table_dir: str, keyword: str = KEYWORD) -> DataFrame:
    """Per route: lines, distinct line texts and UTF-8 bytes.

    Counted per (route, text) first, so a frequent text is combined in each
    task and the distinct count is a plain count."""
    routed = route_by_keyword(distinct_access(spark, table_dir), keyword)
    per_text = routed.groupBy("route", "line").agg(F.count(F.lit(1)).alias("n"))
    return per_text.groupBy("route").agg(
        F.sum("n").alias("lines"),
        F.count(F.lit(1)).alias("distinct_texts"),
        F.sum(F.col("n") * F.octet_length("line")).cast("bigint").alias("bytes"),
    )


def access_daily_route_counts(spark: SparkSession, table_dir: str, keyword: str = KEYWORD) -> DataFrame:
    """Distinct lines and UTF-8 bytes per file date (``web/YYYY-MM-DD/...``) and route."""
    routed = route_by_keyword(distinct_access(spark, table_dir), keyword)
    day = F.to_date(F.split_part(F.col("file_name"), F.lit("/"), F.lit(2)), "yyyy-MM-dd")
    return routed.groupBy(day.alias("day"), "route").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.octet_length("line")).cast("bigint").alias("bytes")
    )


def access_field_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    """Distinct lines per number of space-separated fields."""
    counted = distinct_lines(access_log(spark, table_dir).select(*KEY, field_count("line", " ").alias("pieces")), KEY)
    return counted.groupBy("pieces").agg(F.count(F.lit(1)).alias("lines"))


# --- DuckDB statements of the same results ----------------------------------

_FIELDS_SPACE = (
    "CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim(line, ' '), ' ') END"
)

ACCESS_LINES_SQL = f"""
WITH d AS (SELECT DISTINCT file_name, "offset", line FROM access_log),
c AS (SELECT *, len({_FIELDS_SPACE})::INTEGER AS pieces,
        CASE WHEN contains(line, '{KEYWORD}') THEN 'target' ELSE 'other' END AS route FROM d)
"""

ROUTED_LINES_SQL = ACCESS_LINES_SQL + "SELECT line, route FROM c"

CLEANED_LINES_SQL = ACCESS_LINES_SQL + f"SELECT line FROM c WHERE pieces >= {MIN_FIELDS}"

CLEAN_REJECTS_SQL = ACCESS_LINES_SQL + f'SELECT file_name, "offset", line, pieces FROM c WHERE pieces < {MIN_FIELDS}'

CLEAN_THEN_ROUTE_SQL = ACCESS_LINES_SQL + f'SELECT file_name, "offset", line, route FROM c WHERE pieces >= {MIN_FIELDS}'

ROUTE_COUNTS_SQL = ACCESS_LINES_SQL + """
SELECT route, count(*) AS lines, count(DISTINCT line) AS distinct_texts, sum(strlen(line))::BIGINT AS bytes
FROM c GROUP BY route
"""

FIELD_PROFILE_SQL = ACCESS_LINES_SQL + "SELECT pieces, count(*) AS lines FROM c GROUP BY pieces"

DAILY_ROUTE_COUNTS_SQL = ACCESS_LINES_SQL + """
SELECT CAST(split_part(file_name, '/', 2) AS DATE) AS day, route, count(*) AS lines, sum(strlen(line))::BIGINT AS bytes
FROM c GROUP BY 1, 2
"""
