"""Queries over the traffic log: parsing, quarantine, per-phone and per-hour
totals, rankings, bucket and status reports, duplicates and lateness.

Every query counts a line once however often it was delivered; the pair
(file_name, offset) identifies a line. Lines are parsed before the copies are
removed, so the de-duplicating shuffle carries only the parsed columns.

The ``*_SQL`` constants state the same results in DuckDB SQL over a view per
table; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmill.functions.numbers import checked_sum
from rowmill.operators.graph import component_sizes, connected_components
from rowmill.operators.ordering import top_k, traffic_order, with_global_position
from rowmill.operators.sketches import approx_distinct, approx_quantiles, keyed_sample
from rowmill.operators.traffic import (
    classify_traffic,
    file_day,
    file_hour_start,
    flow_totals,
    parse_traffic,
    traffic_rejects,
    with_bucket,
    with_hour,
)
from rowmill.sources.tables import distinct_lines, read_table

KEY = ("file_name", "offset")
TOP_PHONES = 10
SAMPLE_FRACTION = 0.01


def traffic_log(spark: SparkSession, table_dir: str) -> DataFrame:
    """The traffic log line table of ``table_dir``."""
    return read_table(spark, table_dir, "traffic_log")


def valid_lines(spark: SparkSession, table_dir: str, *cols: str) -> DataFrame:
    """Distinct valid traffic lines with the key and the parsed ``cols``."""
    parsed = parse_traffic(traffic_log(spark, table_dir))
    return distinct_lines(parsed.select(*KEY, *cols), KEY)


def phone_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """``phone, up, down, total`` summed over distinct valid lines."""
    return flow_totals(valid_lines(spark, table_dir, "phone", "up", "down"))


# --- parsing and quarantine -------------------------------------------------


def traffic_parse(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every valid distinct line typed: file, offset, collection time, phone, counters."""
    return valid_lines(spark, table_dir, "collected_at", "phone", "up", "down", "total").select(
        "file_name", "offset", "collected_at", "phone", "up", "down", "total"
    )


def traffic_quarantine(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every distinct line that fails the parse, unchanged, with the reason."""
    rejects = traffic_rejects(traffic_log(spark, table_dir))
    return distinct_lines(rejects.select(*KEY, "line", "reason"), KEY)


def traffic_field_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    """Distinct lines per number of tab fields, and how many of them are valid."""
    lines = distinct_lines(
        classify_traffic(traffic_log(spark, table_dir)).select(
            *KEY, "pieces", F.col("reason").isNull().alias("ok")
        ),
        KEY,
    )
    return lines.groupBy("pieces").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if("ok").alias("valid_lines")
    )


# --- per-phone totals -------------------------------------------------------


def traffic_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per-phone traffic totals over all valid records."""
    return phone_totals(spark, table_dir)


def traffic_totals_by_prefix(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per-phone totals with the phone's prefix bucket."""
    return with_bucket(phone_totals(spark, table_dir))


def phone_prefix_buckets(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each phone seen in a valid line with its prefix bucket.

    Distinct phones do not depend on copies, so no per-line de-duplication."""
    phones = parse_traffic(traffic_log(spark, table_dir)).select("phone").distinct()
    return with_bucket(phones)


def traffic_sorted_records(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every valid record (not totals) with its position in the heaviest-first order."""
    records = valid_lines(spark, table_dir, "phone", "up", "down", "total").select(
        "phone", "up", "down", "total"
    )
    return with_global_position(records, traffic_order(), "pos").select(
        "pos", "phone", "up", "down", "total"
    )


def traffic_totals_ranked(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per-phone totals with their 1-based rank, heaviest first, ties by phone."""
    order = [F.col("total").desc(), F.col("phone").asc()]
    return with_global_position(phone_totals(spark, table_dir), order, "rank").select(
        "phone", "up", "down", "total", "rank"
    )


def top_phones_by_traffic(spark: SparkSession, table_dir: str, k: int = TOP_PHONES) -> DataFrame:
    """The ``k`` heaviest phones with rank 1..k."""
    order = [F.col("total").desc(), F.col("phone").asc()]
    return top_k(phone_totals(spark, table_dir), k, order).select("phone", "up", "down", "total", "rank")


# --- reports ----------------------------------------------------------------


def prefix_bucket_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Records, distinct phones and traffic per prefix bucket.

    Aggregates per (bucket, phone) first, so the distinct count needs no
    row expansion and a hot phone is combined inside each task.
    """
    per_phone = flow_totals(
        with_bucket(valid_lines(spark, table_dir, "phone", "up", "down")), ("bucket", "phone"), records=True
    )
    return per_phone.groupBy("bucket").agg(
        F.sum("records").alias("records"),
        F.count(F.lit(1)).alias("phones"),
        checked_sum("up").alias("up"),
        checked_sum("down").alias("down"),
        checked_sum("total").alias("total"),
    )


def traffic_by_status(spark: SparkSession, table_dir: str) -> DataFrame:
    """Records and traffic per response status (last field, as text)."""
    return flow_totals(valid_lines(spark, table_dir, "status", "up", "down"), ("status",), records=True)


def host_traffic_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """Records and traffic per host; lines without a host share the empty host."""
    return flow_totals(valid_lines(spark, table_dir, "host", "up", "down"), ("host",), records=True)


def traffic_hourly_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """Records and traffic per phone and UTC hour of collection."""
    lines = with_hour(valid_lines(spark, table_dir, "collected_at", "phone", "up", "down"))
    return flow_totals(lines, ("phone", "hour"), records=True)


def phone_activity_span(spark: SparkSession, table_dir: str) -> DataFrame:
    """First and last collection time, records and distinct active hours per phone."""
    lines = with_hour(valid_lines(spark, table_dir, "collected_at", "phone"))
    per_hour = lines.groupBy("phone", "hour").agg(
        F.min("collected_at").alias("first_seen"),
        F.max("collected_at").alias("last_seen"),
        F.count(F.lit(1)).alias("records"),
    )
    return per_hour.groupBy("phone").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("records").alias("records"),
        F.count(F.lit(1)).alias("active_hours"),
    )


def traffic_dedup(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per (file_name, offset) with its time, line and number of copies."""
    return traffic_log(spark, table_dir).groupBy(*KEY, "collected_at", "line").agg(
        F.count(F.lit(1)).alias("copies")
    )


def traffic_duplicate_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per file: rows, distinct lines, lines delivered more than once, extra rows."""
    per_line = traffic_log(spark, table_dir).groupBy(*KEY).agg(F.count(F.lit(1)).alias("n"))
    return per_line.groupBy("file_name").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("n") > 1).alias("repeated_lines"),
    ).select("file_name", "rows", "lines", "repeated_lines", (F.col("rows") - F.col("lines")).alias("extra_rows"))


def late_traffic_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per file: distinct lines, lines collected before the file's hour, worst lateness in seconds."""
    lines = distinct_lines(traffic_log(spark, table_dir).select(*KEY, "collected_at"), KEY)
    start = file_hour_start("file_name")
    late_us = F.unix_micros(start) - F.unix_micros(F.col("collected_at"))
    flagged = lines.select(
        "file_name",
        (F.col("collected_at") < start).alias("late"),
        F.floor(late_us / F.lit(1_000_000)).cast("bigint").alias("late_s"),
    )
    return flagged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("late").alias("late_lines"),
        F.max(F.when(F.col("late"), F.col("late_s"))).alias("max_late_seconds"),
    )


def traffic_reject_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Distinct bad lines per reason and number of tab fields, with how many files they come from.

    Counted per (reason, pieces, file) first, so the file count is a plain count."""
    rejects = distinct_lines(
        classify_traffic(traffic_log(spark, table_dir))
        .where(F.col("reason").isNotNull())
        .select(*KEY, "reason", "pieces"),
        KEY,
    )
    per_file = rejects.groupBy("reason", "pieces", "file_name").agg(F.count(F.lit(1)).alias("n"))
    return per_file.groupBy("reason", "pieces").agg(
        F.sum("n").alias("lines"), F.count(F.lit(1)).alias("files")
    )


def phone_daily_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per phone and file date (``traffic/YYYY/MM/DD/...``): records and traffic."""
    lines = valid_lines(spark, table_dir, "phone", "up", "down").withColumn("day", file_day("file_name"))
    return flow_totals(lines, ("phone", "day"), records=True)


# --- approximate and sampled ------------------------------------------------


def approx_distinct_phones_by_bucket(spark: SparkSession, table_dir: str) -> DataFrame:
    """Exact valid records and estimated distinct phones per prefix bucket."""
    lines = with_bucket(valid_lines(spark, table_dir, "phone"))
    return lines.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("records"), approx_distinct("phone").alias("phones")
    )


def approx_hourly_distinct_phones(spark: SparkSession, table_dir: str) -> DataFrame:
    """Exact valid records and estimated distinct phones per UTC hour of collection."""
    lines = with_hour(valid_lines(spark, table_dir, "collected_at", "phone"))
    return lines.groupBy("hour").agg(
        F.count(F.lit(1)).alias("records"), approx_distinct("phone").alias("phones")
    )


def approx_total_quantiles(spark: SparkSession, table_dir: str) -> DataFrame:
    """Phone count and approximate 50th, 90th and 99th percentile of per-phone totals."""
    totals = phone_totals(spark, table_dir)
    q = totals.select(
        F.count(F.lit(1)).alias("phones"),
        approx_quantiles("total", [0.5, 0.9, 0.99]).alias("q"),
    )
    return q.select(
        "phones",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def sample_traffic_lines(spark: SparkSession, table_dir: str, fraction: float = SAMPLE_FRACTION) -> DataFrame:
    """About ``fraction`` of the distinct lines, each kept independently.

    The keep decision is a seeded hash of (file_name, offset), so copies of a
    line agree and only the sample reaches the de-duplicating shuffle."""
    sampled = keyed_sample(traffic_log(spark, table_dir).select(*KEY, "line"), KEY, fraction)
    return distinct_lines(sampled, KEY)


def shared_ip_phone_groups(spark: SparkSession, table_dir: str) -> DataFrame:
    """Phones linked through shared client IPs: each phone's group (least phone) and group size."""
    edges = parse_traffic(traffic_log(spark, table_dir)).where(F.col("ip").isNotNull()).select("phone", "ip")
    return component_sizes(connected_components(edges, "phone", "ip"))


# --- DuckDB statements of the same results ----------------------------------

_FIELDS_TAB = (
    "CASE WHEN line = '' THEN [''] WHEN rtrim(line, chr(9)) = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim(line, chr(9)), chr(9)) END"
)

_STRICT = "CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS BIGINT) END"

# Distinct traffic lines with their parsed fields, and the valid ones.
TRAFFIC_LINES_SQL = f"""
WITH d AS (SELECT DISTINCT file_name, "offset", collected_at, line FROM traffic_log),
f AS (SELECT *, {_FIELDS_TAB} AS p FROM d),
parsed AS (
  SELECT file_name, "offset", collected_at, line, len(p)::INTEGER AS pieces, p[2] AS phone,
    CASE WHEN len(p) >= 3 THEN {_STRICT.format(x='p[len(p)-2]')} END AS up,
    CASE WHEN len(p) >= 3 THEN {_STRICT.format(x='p[len(p)-1]')} END AS down,
    p[len(p)] AS status,
    CASE WHEN len(p) >= 7 THEN p[4] ELSE '' END AS host,
    CASE WHEN len(p) >= 6 THEN p[3] END AS ip
  FROM f),
ok AS (SELECT *, up + down AS total FROM parsed WHERE up IS NOT NULL AND down IS NOT NULL),
totals AS (SELECT phone, sum(up)::BIGINT AS up, sum(down)::BIGINT AS down, (sum(up) + sum(down))::BIGINT AS total
           FROM ok GROUP BY phone)
"""

_BUCKET = (
    "(CASE WHEN starts_with(phone, '136') THEN 0 WHEN starts_with(phone, '137') THEN 1 "
    "WHEN starts_with(phone, '138') THEN 2 WHEN starts_with(phone, '139') THEN 3 ELSE 4 END)::INTEGER"
)

TRAFFIC_PARSE_SQL = TRAFFIC_LINES_SQL + """
SELECT file_name, "offset", collected_at, phone, up, down, total FROM ok
"""

TRAFFIC_QUARANTINE_SQL = TRAFFIC_LINES_SQL + """
SELECT file_name, "offset", line, CASE WHEN pieces < 3 THEN 'fields' ELSE 'number' END AS reason
FROM parsed WHERE up IS NULL OR down IS NULL
"""

TRAFFIC_FIELD_PROFILE_SQL = TRAFFIC_LINES_SQL + """
SELECT pieces, count(*) AS lines, count(*) FILTER (WHERE up IS NOT NULL AND down IS NOT NULL) AS valid_lines
FROM parsed GROUP BY pieces
"""

PHONE_TOTALS_SQL = TRAFFIC_LINES_SQL + "SELECT phone, up, down, total FROM totals"

PHONE_TOTALS_BY_PREFIX_SQL = TRAFFIC_LINES_SQL + f"SELECT phone, up, down, total, {_BUCKET} AS bucket FROM totals"

PHONE_BUCKETS_SQL = TRAFFIC_LINES_SQL + f"SELECT DISTINCT phone, {_BUCKET} AS bucket FROM ok"

SORTED_RECORDS_SQL = TRAFFIC_LINES_SQL + """
SELECT row_number() OVER (ORDER BY total DESC, phone, up) AS pos, phone, up, down, total FROM ok
"""

RANKED_TOTALS_SQL = TRAFFIC_LINES_SQL + """
SELECT phone, up, down, total, row_number() OVER (ORDER BY total DESC, phone) AS rank FROM totals
"""

TOP_PHONES_SQL = TRAFFIC_LINES_SQL + f"""
SELECT phone, up, down, total, rank::INTEGER AS rank FROM (
  SELECT *, row_number() OVER (ORDER BY total DESC, phone) AS rank FROM totals) WHERE rank <= {TOP_PHONES}
"""

PREFIX_BUCKET_SUMMARY_SQL = TRAFFIC_LINES_SQL + f"""
SELECT {_BUCKET} AS bucket, count(*) AS records, count(DISTINCT phone) AS phones,
  sum(up)::BIGINT AS up, sum(down)::BIGINT AS down, sum(total)::BIGINT AS total
FROM ok GROUP BY 1
"""

TRAFFIC_BY_STATUS_SQL = TRAFFIC_LINES_SQL + """
SELECT status, count(*) AS records, sum(up)::BIGINT AS up, sum(down)::BIGINT AS down, sum(total)::BIGINT AS total
FROM ok GROUP BY status
"""

HOST_TOTALS_SQL = TRAFFIC_LINES_SQL + """
SELECT host, count(*) AS records, sum(up)::BIGINT AS up, sum(down)::BIGINT AS down, sum(total)::BIGINT AS total
FROM ok GROUP BY host
"""

HOURLY_TOTALS_SQL = TRAFFIC_LINES_SQL + """
SELECT phone, date_trunc('hour', collected_at) AS hour, count(*) AS records,
  sum(up)::BIGINT AS up, sum(down)::BIGINT AS down, sum(total)::BIGINT AS total
FROM ok GROUP BY 1, 2
"""

ACTIVITY_SPAN_SQL = TRAFFIC_LINES_SQL + """
SELECT phone, min(collected_at) AS first_seen, max(collected_at) AS last_seen, count(*) AS records,
  count(DISTINCT date_trunc('hour', collected_at)) AS active_hours
FROM ok GROUP BY phone
"""

DISTINCT_LINES_SQL = """
SELECT DISTINCT file_name, "offset", collected_at, line FROM traffic_log
"""

LINE_COPIES_SQL = """
SELECT file_name, "offset", any_value(collected_at) AS collected_at, any_value(line) AS line, count(*) AS copies
FROM traffic_log GROUP BY file_name, "offset"
"""

DUPLICATE_REPORT_SQL = """
SELECT file_name, sum(n)::BIGINT AS rows, count(*) AS lines, count(*) FILTER (WHERE n > 1) AS repeated_lines,
  (sum(n) - count(*))::BIGINT AS extra_rows
FROM (SELECT file_name, "offset", count(*) AS n FROM traffic_log GROUP BY 1, 2) GROUP BY file_name
"""

LATE_REPORT_SQL = """
WITH d AS (SELECT DISTINCT file_name, "offset", collected_at FROM traffic_log),
h AS (SELECT *, make_timestamptz(
        CAST(split_part(file_name, '/', 2) AS INTEGER), CAST(split_part(file_name, '/', 3) AS INTEGER),
        CAST(split_part(file_name, '/', 4) AS INTEGER), CAST(split_part(file_name, '/', 5) AS INTEGER), 0, 0.0, 'UTC') AS hs
      FROM d)
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE collected_at < hs) AS late_lines,
  max(CASE WHEN collected_at < hs THEN floor((epoch_us(hs) - epoch_us(collected_at)) / 1000000) END)::BIGINT
    AS max_late_seconds
FROM h GROUP BY file_name
"""

REJECT_SUMMARY_SQL = TRAFFIC_LINES_SQL + """
SELECT CASE WHEN pieces < 3 THEN 'fields' ELSE 'number' END AS reason, pieces, count(*) AS lines,
  count(DISTINCT file_name) AS files
FROM parsed WHERE up IS NULL OR down IS NULL GROUP BY 1, 2
"""

DAILY_TOTALS_SQL = TRAFFIC_LINES_SQL + """
SELECT phone, CAST(replace(substr(file_name, 9, 10), '/', '-') AS DATE) AS day, count(*) AS records,
  sum(up)::BIGINT AS up, sum(down)::BIGINT AS down, sum(total)::BIGINT AS total
FROM ok GROUP BY 1, 2
"""

# Exact values; the approximate query must be within its stated error of these.
EXACT_PHONES_BY_BUCKET_SQL = TRAFFIC_LINES_SQL + f"""
SELECT {_BUCKET} AS bucket, count(*) AS records, count(DISTINCT phone) AS phones FROM ok GROUP BY 1
"""

EXACT_HOURLY_PHONES_SQL = TRAFFIC_LINES_SQL + """
SELECT date_trunc('hour', collected_at) AS hour, count(*) AS records, count(DISTINCT phone) AS phones
FROM ok GROUP BY 1
"""
