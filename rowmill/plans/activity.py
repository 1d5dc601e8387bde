"""How many phones are active: over ranges of days, and at the same moment.

Both queries count a phone once however many lines it has, and neither needs
all of a day's or an hour's lines in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowmill.operators.traffic import utc_hour
from rowmill.plans.traffic import valid_lines
from rowmill.plans.usage import sessions
from rowmill.session import fresh_dir

MINUTE_US = 60_000_000


def daily_summaries(lines: DataFrame) -> DataFrame:
    """``day, previous_day, phones``: the phones active on each day, counted by the last day on which they were active before.

    ``previous_day`` is null for phones seen for the first time. A day's summary depends on
    earlier days only, so further days leave it as it is.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("collected_at") / F.lit(86_400_000_000)).cast("int"))
    active = lines.select("phone", day.alias("day")).distinct()
    before = F.lag("day").over(Window.partitionBy("phone").orderBy("day"))
    return active.withColumn("previous_day", before).groupBy("day", "previous_day").agg(F.count(F.lit(1)).alias("phones"))


def phones_by_range(summaries: DataFrame) -> DataFrame:
    """``first_day, last_day, phones`` for every pair of days with summaries.

    Within a range, each phone is counted on the first of its days there: the day
    whose previous one lies before the range. The list of days is as long as the calendar.
    """
    days = F.array(*[F.lit(r["day"]) for r in summaries.select("day").distinct().collect()]).cast("array<date>")
    is_new = F.col("previous_day").isNull() | (F.col("previous_day") < F.col("first_day"))
    added = (
        summaries.withColumn("first_day", F.explode(F.filter(days, lambda d: d <= F.col("day"))))
        .groupBy("first_day", F.col("day").alias("last_day"))
        .agg(F.sum(F.when(is_new, F.col("phones")).otherwise(0)).alias("added"))
    )
    so_far = Window.partitionBy("first_day").orderBy("last_day").rowsBetween(Window.unboundedPreceding, 0)
    return added.select("first_day", "last_day", F.sum("added").over(so_far).alias("phones"))


def phones_in_date_range(spark: SparkSession, table_dir: str) -> DataFrame:
    """Distinct phones in every range of days, answered from one stored summary per day."""
    out = fresh_dir(spark, "daily_phones")
    daily_summaries(valid_lines(spark, table_dir, "collected_at", "phone")).write.partitionBy("day").parquet(out)
    return phones_by_range(spark.read.schema("previous_day date, phones long, day date").parquet(out))


def hourly_peaks(spans: DataFrame) -> DataFrame:
    """``hour, peak, peak_at``: the most spans (``started, ended``, both included) open at one moment of each hour.

    Openings and closings are summed up in time order within each minute, and the
    minutes' sums carry the number of open spans from one minute to the next.
    """
    opened = F.struct(F.unix_micros("started").alias("at"), F.lit(1).alias("change"))
    closed = F.struct((F.unix_micros("ended") + 1).alias("at"), F.lit(-1).alias("change"))
    changes = spans.select(F.inline(F.array(opened, closed)))
    # Every hour has a first moment, also if nothing opens or closes within it.
    hour_us = 60 * MINUTE_US
    first, last = (F.floor(edge("at") / F.lit(hour_us)) * hour_us for edge in (F.min, F.max))
    hours = changes.agg(first.alias("first"), last.alias("last")).where("first is not null")
    starts = hours.select(F.explode(F.sequence("first", "last", F.lit(hour_us).cast("long"))).alias("at"), F.lit(0).alias("change"))
    moments = changes.union(starts).groupBy("at").agg(F.sum("change").alias("change"))
    moments = moments.withColumn("minute", F.floor(F.col("at") / F.lit(MINUTE_US)))
    # One row for each minute of the calendar.
    earlier = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    carried = moments.groupBy("minute").agg(F.sum("change").alias("net")).select(
        "minute", F.coalesce(F.sum("net").over(earlier), F.lit(0)).alias("carried")
    )
    so_far = Window.partitionBy("minute").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    level = moments.withColumn("within", F.sum("change").over(so_far)).join(carried, "minute").select(
        F.timestamp_micros("at").alias("at"), (F.col("carried") + F.col("within")).alias("open")
    )
    best = F.max(F.struct("open", (-F.unix_micros("at")).alias("before")))
    return (
        level.groupBy(utc_hour("at").alias("hour"))
        .agg(best.alias("best"))
        .where("best.open > 0")
        .select("hour", F.col("best.open").alias("peak"), F.timestamp_micros(-F.col("best.before")).alias("peak_at"))
    )


def peak_active_phones(spark: SparkSession, table_dir: str) -> DataFrame:
    """The most phones active at one moment of each hour, and when that was first so."""
    return hourly_peaks(sessions(valid_lines(spark, table_dir, "collected_at", "phone", "up", "down")).select("started", "ended"))
