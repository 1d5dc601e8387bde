"""Streams over tables that are stored as folders of several Parquet files."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from rowmill.plans import access, corpus, orders, streams, traffic
from tests.conftest import normalized

CASES = {
    "log_clean": (streams.log_clean_stream, access.cleaned_lines),
    "log_route": (streams.log_route_stream, access.routed_lines),
    "order_enrich": (streams.order_enrich_stream, orders.order_enrich_broadcast),
    "traffic_dedup": (streams.traffic_dedup_stream, traffic.traffic_log),
    "traffic_hourly": (streams.traffic_hourly_stream, traffic.traffic_hourly_totals),
    "traffic_totals": (streams.traffic_totals_stream, traffic.traffic_totals),
    "word_count": (streams.word_count_stream, corpus.corpus_word_count),
}


@pytest.fixture(scope="module")
def tables(spark):
    # All lines are made up for the test; each table is written as two files.
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    at = dt.datetime(2026, 3, 2, 5, 10)
    long_line = '198.51.100.7 - ann [02/Mar/2026:00:00:19 +0000] "GET /static/a.js HTTP/1.1" 200 9 "-" "-"'
    texts = {
        "access_log": [long_line, "too short", long_line + " end", "a b c d e f g h i j k l"],
        "order_log": ["1001\tpd1\t3", "1002\tpd2\t5", "not an order", "1003\tpd9\t7"],
        "product_dict": ["pd1\tlamp", "pd2\tdesk", "pd1\tlight"],
        "traffic_log": [f"{i}\t1360000000{i % 2}\t10.0.0.1\thost.test\t{i}\t2\t200" for i in range(5)] + ["bad"],
    }
    for name, lines in texts.items():
        rows = [("a/2026/03/02/f", 10 * i, at, line) for i, line in enumerate(lines)]
        table = spark.createDataFrame(rows, "file_name string, offset long, collected_at timestamp, line string")
        (table if name == "traffic_log" else table.drop("collected_at")).repartition(2).write.parquet(f"{root}/{name}.parquet")
    words = spark.createDataFrame([("f", 0, "to be or"), ("f", 9, "not to be"), ("g", 0, "")], "file_path string, offset long, line string")
    words.repartition(2).write.parquet(f"{root}/corpus_lines.parquet")
    return root


@pytest.mark.parametrize("name", CASES)
def test_stream_reads_every_file_of_a_table(spark, tables, name):
    streamed, stored = CASES[name]
    got, expected = streamed(spark, tables), stored(spark, tables)
    assert got.count() > 0
    assert normalized(got.collect()) == normalized(expected.select(*got.columns).collect())
