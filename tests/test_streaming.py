"""Streams over files that arrive over time: restarts, repeated deliveries, lateness."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from rowmill.plans import access, corpus, orders, traffic
from rowmill.sources.tables import read_table
from rowmill.streaming import jobs as sj
from rowmill.streaming.sinks import read_batches, read_changelog, run_to_end
from tests.conftest import normalized, odd_dir

PARTS = 3


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _arrive(df, folder: str, part: int, redeliver: int | None = None) -> None:
    """Write one slice of a table as new files in ``folder``; optionally deliver an older slice again."""
    df.where(F.pmod(F.hash("file_name"), F.lit(PARTS)) == part).write.mode("append").parquet(folder)
    if redeliver is not None:
        df.where(F.pmod(F.hash("file_name"), F.lit(PARTS)) == redeliver).write.mode("append").parquet(folder)


def _stream(spark, folder: str, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


@pytest.fixture(scope="module")
def odd(spark):
    return odd_dir()


def test_totals_stream_survives_restarts_and_redelivery(spark, odd):
    table = read_table(spark, odd, "traffic_log")
    inbox, root = os.path.join(_fresh(), "in"), _fresh()
    _arrive(table, inbox, 0)
    run_to_end(sj.start_traffic_totals(_stream(spark, inbox, table.schema), f"{root}/cp", f"{root}/out"))
    _arrive(table, inbox, 1, redeliver=0)
    run_to_end(sj.start_traffic_totals(_stream(spark, inbox, table.schema), f"{root}/cp", f"{root}/out"))
    _arrive(table, inbox, 2, redeliver=1)
    run_to_end(sj.start_traffic_totals(_stream(spark, inbox, table.schema), f"{root}/cp", f"{root}/out"))
    got = read_changelog(spark, f"{root}/out", ["phone"]).select("phone", "up", "down", "total")
    assert normalized(got.collect()) == normalized(traffic.traffic_totals(spark, odd).collect())


def test_dedup_stream_appends_each_line_once(spark, odd):
    table = read_table(spark, odd, "traffic_log")
    inbox, root = os.path.join(_fresh(), "in"), _fresh()
    for part in range(PARTS):
        _arrive(table, inbox, part, redeliver=part - 1 if part else None)
        run_to_end(sj.start_traffic_dedup(_stream(spark, inbox, table.schema), f"{root}/cp", f"{root}/clean"))
    got = spark.read.parquet(f"{root}/clean")
    assert got.count() == table.select("file_name", "offset").distinct().count()
    assert got.groupBy("file_name", "offset").count().where("count > 1").count() == 0


def test_hourly_stream_updates_earlier_hours(spark, odd):
    table = read_table(spark, odd, "traffic_log")
    inbox, root = os.path.join(_fresh(), "in"), _fresh()
    for part in range(PARTS):
        _arrive(table, inbox, part)
        run_to_end(sj.start_traffic_hourly(_stream(spark, inbox, table.schema), f"{root}/cp", f"{root}/out"))
    got = read_changelog(spark, f"{root}/out", ["phone", "hour"]).select("phone", "hour", "records", "up", "down", "total")
    assert normalized(got.collect()) == normalized(traffic.traffic_hourly_totals(spark, odd).collect())


def test_watermark_stream_drops_lines_later_than_the_limit(spark):
    # Made-up traffic lines: three on time, then one two days late after the watermark moved on.
    schema = "file_name string, offset long, collected_at timestamp, line string"
    t0 = dt.datetime(2026, 3, 2, 0, 10)
    first = [("f1", i, t0 + dt.timedelta(hours=h), f"{i}\t136\t10.0.0.1\th\t1\t2\t200") for i, h in enumerate([0, 1, 30])]
    late = [("f2", 0, t0, "9\t136\t10.0.0.1\th\t100\t200\t200"), ("f2", 1, t0 + dt.timedelta(hours=31), "9\t137\t10.0.0.1\th\t5\t5\t200")]
    inbox, root = os.path.join(_fresh(), "in"), _fresh()
    spark.createDataFrame(first, schema).coalesce(1).write.mode("append").parquet(inbox)
    run_to_end(sj.start_traffic_watermarked(_stream(spark, inbox, schema), f"{root}/cp", f"{root}/out", "6 hours"))
    spark.createDataFrame(late, schema).coalesce(1).write.mode("append").parquet(inbox)
    run_to_end(sj.start_traffic_watermarked(_stream(spark, inbox, schema), f"{root}/cp", f"{root}/out", "6 hours"))
    got = {(r["phone"], r["hour"]): (r["records"], r["total"]) for r in spark.read.parquet(f"{root}/out").collect()}
    assert got[("136", dt.datetime(2026, 3, 2, 0, 0))] == (1, 3)
    assert got[("136", dt.datetime(2026, 3, 2, 1, 0))] == (1, 3)


def test_route_clean_and_word_count_streams_equal_batch(spark, odd):
    access_tbl = read_table(spark, odd, "access_log")
    corpus_tbl = read_table(spark, odd, "corpus_lines")
    a_in, c_in, root = os.path.join(_fresh(), "a"), os.path.join(_fresh(), "c"), _fresh()
    for part in range(PARTS):
        _arrive(access_tbl, a_in, part, redeliver=part - 1 if part else None)
        corpus_tbl.where(F.pmod(F.hash("file_path"), F.lit(PARTS)) == part).write.mode("append").parquet(c_in)
        run_to_end(sj.start_log_route(_stream(spark, a_in, access_tbl.schema), f"{root}/rcp", f"{root}/routed", access.KEYWORD))
        run_to_end(sj.start_log_clean(_stream(spark, a_in, access_tbl.schema), f"{root}/ccp", f"{root}/clean"))
        run_to_end(sj.start_word_count(_stream(spark, c_in, corpus_tbl.schema), f"{root}/wcp", f"{root}/words"))
    routed = spark.read.parquet(f"{root}/routed").select("line", "route")
    assert normalized(routed.collect()) == normalized(access.routed_lines(spark, odd).collect())
    clean = spark.read.parquet(f"{root}/clean")
    assert normalized(clean.collect()) == normalized(access.cleaned_lines(spark, odd).collect())
    words = read_changelog(spark, f"{root}/words", ["word"]).select("word", "cnt")
    assert normalized(words.collect()) == normalized(corpus.corpus_word_count(spark, odd).collect())


def test_order_enrich_stream_equals_broadcast_join(spark, odd):
    order_tbl = read_table(spark, odd, "order_log")
    inbox, root = os.path.join(_fresh(), "in"), _fresh()
    for part in range(PARTS):
        _arrive(order_tbl, inbox, part, redeliver=part - 1 if part else None)
        run_to_end(sj.start_order_enrich(
            spark, _stream(spark, inbox, order_tbl.schema), lambda: read_table(spark, odd, "product_dict"),
            f"{root}/cp", f"{root}/out", f"{root}/bad"))
    got = read_batches(spark, f"{root}/out")
    assert normalized(got.collect()) == normalized(orders.order_enrich_broadcast(spark, odd).collect())
    bad = read_batches(spark, f"{root}/bad")
    assert normalized(bad.collect()) == normalized(orders.order_quarantine(spark, odd).collect())


def test_bounded_dedup_state_still_drops_copies_within_the_horizon(spark, odd):
    table = read_table(spark, odd, "traffic_log")
    inbox, root = os.path.join(_fresh(), "in"), _fresh()
    table.write.mode("append").parquet(inbox)
    table.write.mode("append").parquet(inbox)
    run_to_end(sj.start_traffic_dedup(_stream(spark, inbox, table.schema), f"{root}/cp", f"{root}/clean", horizon="30 days"))
    got = spark.read.parquet(f"{root}/clean")
    assert got.count() == table.select("file_name", "offset").distinct().count()


def test_changelog_compaction_keeps_the_current_totals(spark, odd):
    from rowmill.streaming.sinks import compact_changelog

    table = read_table(spark, odd, "traffic_log")
    inbox, root = os.path.join(_fresh(), "in"), _fresh()
    for part in range(PARTS):
        _arrive(table, inbox, part, redeliver=part - 1 if part else None)
        run_to_end(sj.start_traffic_totals(_stream(spark, inbox, table.schema), f"{root}/cp", f"{root}/out"))
        if part == 1:
            compact_changelog(spark, f"{root}/out", ["phone"])
    got = read_changelog(spark, f"{root}/out", ["phone"]).select("phone", "up", "down", "total")
    assert normalized(got.collect()) == normalized(traffic.traffic_totals(spark, odd).collect())


def test_batch_landing_during_compaction_is_not_lost(spark):
    from rowmill.streaming.sinks import compact_changelog, write_batch

    root = _fresh()
    totals = lambda n: spark.createDataFrame([("13600000000", n)], "phone string, total long")
    write_batch(totals(1), root, 0)
    # A batch that is still being written is not noted as finished yet.
    totals(99).write.parquet(f"{root}/batch=1")
    assert compact_changelog(spark, root, ["phone"]) == 0
    assert [r["total"] for r in read_changelog(spark, root, ["phone"]).collect()] == [99]
