"""Physical plans: partial aggregation, join strategies, map-only cleaning, no Python."""

from __future__ import annotations

import pytest

from rowmill.plans import access, corpus, orders, traffic
from tests.conftest import table_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def final_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sf():
    return table_dir("sf0.01")


def test_word_count_combines_before_the_shuffle(spark, sf):
    p = plan_of(corpus.corpus_word_count(spark, sf))
    assert "partial_count" in p
    assert p.index("partial_count") > p.index("Exchange")


def test_shuffle_join_is_sort_merge_left_outer(spark, sf):
    p = final_plan(orders.order_enrich_shuffle(spark, sf))
    assert "SortMergeJoin" in p and "LeftOuter" in p
    assert "BroadcastHashJoin" not in p


def test_broadcast_join_does_not_move_orders(spark, sf):
    p = final_plan(orders.order_enrich_broadcast(spark, sf))
    assert "BroadcastHashJoin" in p and "LeftOuter" in p
    assert "SortMergeJoin" not in p


def test_cleaning_filter_is_map_only(spark, sf):
    from rowmill.operators.text import filter_min_fields

    p = plan_of(filter_min_fields(access.access_log(spark, sf), 12))
    assert "Exchange" not in p


def test_scans_read_only_needed_columns(spark, sf):
    p = plan_of(traffic.traffic_by_status(spark, sf))
    assert "ReadSchema: struct<file_name:string,offset:bigint,line:string>" in p or "collected_at" not in p.split("ReadSchema")[1].split("\n")[0]


def test_date_filter_reaches_the_scan(spark, sf):
    from pyspark.sql import functions as F

    p = plan_of(traffic.traffic_log(spark, sf).where(F.col("file_name").startswith("traffic/2026/03/02/")))
    assert "PushedFilters" in p and "StringStartsWith" in p


@pytest.mark.parametrize("query", [
    traffic.traffic_totals, traffic.traffic_hourly_totals, traffic.prefix_bucket_summary,
    orders.order_amount_by_product, corpus.word_document_frequency, access.access_route_counts,
])
def test_no_python_in_the_data_path(spark, sf, query):
    p = plan_of(query(spark, sf))
    assert "Python" not in p and "ArrowEval" not in p


def test_parse_splits_each_line_once(spark, sf):
    p = plan_of(traffic.traffic_parse(spark, sf))
    assert p.count("split(") == 1
