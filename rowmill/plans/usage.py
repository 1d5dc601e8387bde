"""How phones use their traffic: favourite hosts, sessions and daily quotas.

A phone may own a large share of all lines. Its lines are therefore combined per
short time slot, or per host, before anything is ordered within a phone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowmill.functions.numbers import checked_sum
from rowmill.operators.traffic import flow_totals
from rowmill.plans.traffic import TRAFFIC_LINES_SQL, valid_lines
from rowmill.session import fresh_dir, materialize
from rowmill.sources.sinks import write_table

TOP_HOSTS = 3
IDLE_SECONDS = 30 * 60
DAILY_QUOTA = 1_000_000


def phone_top_hosts(spark: SparkSession, table_dir: str, k: int = TOP_HOSTS) -> DataFrame:
    """The ``k`` hosts on which each phone spends most traffic, ties by host in byte order."""
    lines = valid_lines(spark, table_dir, "phone", "host", "up", "down").where("host != ''")
    totals = flow_totals(lines, ("phone", "host"), records=True)
    heaviest = Window.partitionBy("phone").orderBy(F.col("total").desc(), F.col("host").asc())
    ranked = totals.withColumn("rank", F.row_number().over(heaviest)).where(F.col("rank") <= k)
    return ranked.select("phone", "rank", "host", "records", "total")


def sessions(lines: DataFrame, idle_seconds: int = IDLE_SECONDS) -> DataFrame:
    """Each phone's lines cut where it was idle for more than ``idle_seconds``.

    Lines of one slot as long as the idle limit are never further apart than the
    limit, so a slot is summed up first and only slots are compared.
    """
    slot = F.floor(F.unix_micros("collected_at") / F.lit(idle_seconds * 1_000_000))
    sums = [checked_sum(c).alias(c) for c in ("up", "down")]
    slots = lines.groupBy("phone", slot.alias("slot")).agg(
        F.min("collected_at").alias("started"), F.max("collected_at").alias("ended"), F.count(F.lit(1)).alias("records"), *sums
    )
    in_time = Window.partitionBy("phone").orderBy("slot")
    idle = F.unix_micros("started") - F.unix_micros(F.lag("ended").over(in_time))
    numbered = slots.withColumn("starts", F.when(idle > idle_seconds * 1_000_000, 1).otherwise(0)).withColumn(
        "session", F.sum("starts").over(in_time)
    )
    return (
        numbered.groupBy("phone", "session")
        .agg(F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("records").alias("records"), *sums)
        .select("phone", "started", "ended", "records", "up", "down", (F.col("up") + F.col("down")).alias("total"))
    )


def traffic_sessions_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """The sessions of all phones, written as a table and read back."""
    out = fresh_dir(spark, "traffic_sessions")
    write_table(sessions(valid_lines(spark, table_dir, "collected_at", "phone", "up", "down")), out)
    return spark.read.parquet(out)


def quota_use(lines: DataFrame, quota: int = DAILY_QUOTA) -> DataFrame:
    """When each phone's running total of a UTC day first reached ``quota``.

    Running totals are formed within each minute and carried from minute to minute, so a busy
    phone's day is spread over tasks. Negative counters count, so a total may fall again later.
    """
    minute = F.floor(F.unix_micros("collected_at") / F.lit(60_000_000))
    within = Window.partitionBy("phone", "minute").orderBy("collected_at", "file_name", "offset")
    total = F.col("up").cast("decimal(20,0)") + F.col("down")
    running = materialize(
        lines.withColumn("minute", minute)
        .withColumn("amount", total)
        .withColumn("running", F.sum("amount").over(within.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("nth", F.row_number().over(within))
        .select("phone", "minute", "collected_at", "nth", "amount", "running"),
        "running_totals",
    )
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("minute") / 1440).cast("int"))
    minutes = running.groupBy("phone", "minute").agg(F.sum("amount").alias("amount"), F.max("running").alias("peak"))
    in_day = Window.partitionBy("phone", "day").orderBy("minute")
    before = F.coalesce(F.sum("amount").over(in_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    reached = (
        minutes.withColumn("day", day)
        .withColumn("before", before)
        .withColumn("day_total", F.sum("amount").over(Window.partitionBy("phone", "day")))
        .where(F.col("before") + F.col("peak") >= quota)
        .groupBy("phone", "day", "day_total")
        .agg(F.min_by(F.struct("minute", "before"), "minute").alias("first"))
        .select("phone", "day", "day_total", "first.minute", "first.before")
    )
    used = F.col("before") + F.col("running")
    return (
        running.join(reached, ["phone", "minute"])
        .where(used >= quota)
        .groupBy("phone", "day", "day_total")
        .agg(F.min_by(F.struct("collected_at", used.alias("used")), "nth").alias("first"))
        .select(
            "phone",
            "day",
            F.col("first.collected_at").alias("reached_at"),
            F.col("first.used").cast("bigint").alias("used"),
            F.col("day_total").cast("bigint").alias("day_total"),
        )
    )


def traffic_quota_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """When each phone used up its daily traffic quota."""
    return quota_use(valid_lines(spark, table_dir, "collected_at", "phone", "up", "down"))


# --- DuckDB statements of the same results ----------------------------------

TOP_HOSTS_SQL = TRAFFIC_LINES_SQL + f"""
SELECT phone, rank::INTEGER AS rank, host, records, total FROM (
  SELECT *, row_number() OVER (PARTITION BY phone ORDER BY total DESC, host) AS rank
  FROM (SELECT phone, host, count(*) AS records, sum(total)::BIGINT AS total FROM ok WHERE host <> '' GROUP BY 1, 2))
WHERE rank <= {TOP_HOSTS}
"""

SESSIONS_SQL = TRAFFIC_LINES_SQL + f"""
, gaps AS (SELECT *, CASE WHEN epoch_us(collected_at) - epoch_us(lag(collected_at) OVER w) > {IDLE_SECONDS} * 1000000
             THEN 1 ELSE 0 END AS starts FROM ok WINDOW w AS (PARTITION BY phone ORDER BY collected_at, file_name, "offset")),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY phone ORDER BY collected_at, file_name, "offset") AS session FROM gaps)
SELECT phone, min(collected_at) AS started, max(collected_at) AS ended, count(*) AS records,
  sum(up)::BIGINT AS up, sum(down)::BIGINT AS down, sum(total)::BIGINT AS total
FROM numbered GROUP BY phone, session
"""

QUOTA_SQL = TRAFFIC_LINES_SQL + f"""
, run AS (SELECT phone, collected_at::DATE AS day, collected_at, file_name, "offset",
            sum(total) OVER (w ROWS UNBOUNDED PRECEDING) AS used, sum(total) OVER (PARTITION BY phone, collected_at::DATE) AS day_total
          FROM ok WINDOW w AS (PARTITION BY phone, collected_at::DATE ORDER BY collected_at, file_name, "offset"))
SELECT phone, day, collected_at AS reached_at, used::BIGINT AS used, day_total::BIGINT AS day_total FROM (
  SELECT *, row_number() OVER (PARTITION BY phone, day ORDER BY collected_at, file_name, "offset") AS nth
  FROM run WHERE used >= {DAILY_QUOTA}) WHERE nth = 1
"""
