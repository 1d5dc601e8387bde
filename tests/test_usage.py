"""Sessions, quotas, favourite hosts and parsed requests on small, hand-worked rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from rowmill.plans import requests, usage
from rowmill.sources.sinks import write_table

LINES = "phone string, collected_at timestamp, file_name string, offset long, up long, down long"


def at(minute: float) -> dt.datetime:
    return dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minute)


def lines(spark, *rows):
    return spark.createDataFrame([("a", at(m), "f", i, n, 0) for i, (m, n) in enumerate(rows)], LINES)


def minutes(df, *cols):
    """The rows of ``df`` with its times as minutes after noon."""
    since = lambda c: ((F.unix_micros(c) - int(at(0).timestamp()) * 1_000_000) / 60_000_000).alias(c)
    return sorted(tuple(r) for r in df.select(*[since(c) if c in ("started", "ended", "reached_at") else c for c in cols]).collect())


def test_sessions_end_after_more_than_the_idle_limit(spark):
    got = usage.sessions(lines(spark, (0, 1), (29.5, 2), (59.5, 4), (89.6, 8), (200, 16), (200, 32)))
    assert minutes(got, "started", "ended", "records", "total") == [(0, 59.5, 3, 7), (89.6, 89.6, 1, 8), (200, 200, 2, 48)]


def test_quota_is_reached_at_the_first_line_even_if_the_total_falls_again(spark):
    got = usage.quota_use(lines(spark, (0, 60), (0.1, 45), (0.2, -50), (5, 70)), quota=100)
    assert minutes(got, "phone", "reached_at", "used", "day_total") == [("a", 0.1, 105, 125)]
    later = usage.quota_use(lines(spark, (0, 60), (0.1, -5), (5, 40), (5, 5), (800, 500)), quota=100)
    assert minutes(later, "reached_at", "used", "day_total") == [(5, 100, 100), (800, 500, 500)]


def test_requests_are_parsed_from_end_to_end(spark, work_dir):
    # Made-up access lines.
    good = '10.0.0.1 - ann [02/Mar/2026:01:06:04 +0100] "GET /a HTTP/1.1" 200 15'
    texts = [
        good,
        f'shop.example {good} "-" "agent x"  ',
        good.replace(" 15", " -") + ' "" "-"',
        good.replace("02/Mar", "30/Feb"),
        good + ' "only a referer"',
        good.replace(" 15", " 99999999999999999999"),
        good.replace("GET /a", "GET  /a"),
        "",
    ]
    rows = spark.createDataFrame([("f", i, t) for i, t in enumerate([*texts, texts[0]])], "file_name string, offset long, line string")
    rows = rows.withColumn("offset", F.when(F.col("offset") == len(texts), 0).otherwise(F.col("offset")))
    write_table(rows, f"{work_dir}/requests/access_log.parquet")
    got = requests.access_parse_job(spark, f"{work_dir}/requests").orderBy("offset")
    assert [tuple(r) for r in got.select("offset", "site", "client", "user", "bytes", "referer", "agent").collect()] == [
        (0, None, "10.0.0.1", "ann", 15, None, None),
        (1, "shop.example", "10.0.0.1", "ann", 15, None, "agent x"),
        (2, None, "10.0.0.1", "ann", None, "", None),
    ]
    assert {r[0] for r in got.select(F.date_format(F.to_utc_timestamp("time", F.current_timezone()), "HH:mm:ss")).collect()} == {"00:06:04"}
    bad = requests.run_access_parse(rows, f"{work_dir}/parsed").where("not valid").collect()
    assert {(r["offset"], r["line"]) for r in bad} == {(i, texts[i]) for i in range(3, 8)}
    assert requests.run_access_parse(rows.where("false"), f"{work_dir}/parsed_none").count() == 0
