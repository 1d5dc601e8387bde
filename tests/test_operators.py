"""Operators on small hand-built inputs: words, traffic, orders and products, routing, cleaning."""

from __future__ import annotations

from pyspark.sql import functions as F

from rowmill.operators.joins import broadcast_lookup_join, shuffle_lookup_join, skew_aware_lookup_join
from rowmill.operators.orders import order_rejects, parse_orders, product_latest
from rowmill.operators.ordering import sort_by_total, top_k, with_global_position
from rowmill.operators.text import filter_min_fields, line_tokens, route_by_keyword, word_count
from rowmill.operators.traffic import flow_totals, parse_traffic, traffic_rejects, with_bucket
from rowmill.sources.text import split_by_source


def lines_df(spark, lines, name="line"):
    return spark.createDataFrame([(i, s) for i, s in enumerate(lines)], f"offset long, {name} string")


def test_word_count_keeps_empty_tokens(spark):
    lines = ["a b a", "b  c", " a", "c  ", "", "   ", "A a,", "x\ty"]
    got = sorted((r["word"], r["cnt"]) for r in word_count(lines_df(spark, lines)).collect())
    assert got == [("", 3), ("A", 1), ("a", 3), ("a,", 1), ("b", 2), ("c", 2), ("x\ty", 1)]


def test_line_tokens_positions(spark):
    got = [(r["offset"], r["pos"], r["word"]) for r in line_tokens(lines_df(spark, [" a  b", "   ", ""]), keep=("offset",)).orderBy("offset", "pos").collect()]
    assert got == [(0, 1, ""), (0, 2, "a"), (0, 3, ""), (0, 4, "b"), (2, 1, "")]


# Made-up traffic records for the test: invented phones, private addresses, example hosts.
TRAFFIC = [
    "1\t13600000001\t10.0.0.1\twww.example.com\t100\t900\t200",
    "2\t13700000002\t10.0.0.2\t\t300\t700\t200",
    "3\t13600000001\t10.0.0.1\t5\t10\t404",
    "4\t13800000003\t10.0.0.3\twww.example.com\t0\t0\t200",
    "5\t15000000004\t10.0.0.4\twww.example.com\t3000000000\t1\t200\t",
]
# Deliberately malformed made-up lines, each with the reason it must be quarantined.
BAD_TRAFFIC = [
    ("", "fields"),
    ("6\t13600000001", "fields"),
    ("7\t13600000001\t10.0.0.1\thost\tx\t1\t200", "number"),
    ("8\t13600000001\t10.0.0.1\thost\t 1\t1\t200", "number"),
    ("9\t13600000001\t10.0.0.1\thost\t1\t2\t", "number"),
    ("10\t13600000001\t10.0.0.1\thost\t99999999999999999999\t2\t200", "number"),
    ("11\t13600000001\t10.0.0.1\thost\t1.5\t2\t200", "number"),
]


def test_traffic_totals_and_buckets(spark):
    df = lines_df(spark, TRAFFIC + [b for b, _ in BAD_TRAFFIC])
    totals = with_bucket(flow_totals(parse_traffic(df)))
    got = sorted(tuple(r) for r in totals.select("phone", "up", "down", "total", "bucket").collect())
    assert got == [
        ("13600000001", 105, 910, 1015, 0),
        ("13700000002", 300, 700, 1000, 1),
        ("13800000003", 0, 0, 0, 2),
        ("15000000004", 3000000000, 1, 3000000001, 4),
    ]


def test_traffic_rejects_carry_reasons(spark):
    df = lines_df(spark, TRAFFIC + [b for b, _ in BAD_TRAFFIC])
    got = sorted((r["line"], r["reason"]) for r in traffic_rejects(df).collect())
    assert got == sorted(BAD_TRAFFIC)
    assert parse_traffic(df).count() + traffic_rejects(df).count() == df.count()


def test_sort_by_total_keeps_every_record(spark):
    recs = parse_traffic(lines_df(spark, TRAFFIC)).select("phone", "up", "down", "total")
    got = [tuple(r) for r in sort_by_total(recs).collect()]
    assert got == [
        ("15000000004", 3000000000, 1, 3000000001),
        ("13600000001", 100, 900, 1000),
        ("13700000002", 300, 700, 1000),
        ("13600000001", 5, 10, 15),
        ("13800000003", 0, 0, 0),
    ]


def test_global_position_matches_row_number(spark):
    df = spark.range(0, 5000, numPartitions=7).select(
        (F.col("id") % 97).alias("total"), (F.col("id") % 13).cast("string").alias("phone"), F.col("id").alias("up")
    )
    order = [F.col("total").desc(), F.col("phone"), F.col("up")]
    got = {r["up"]: r["pos"] for r in with_global_position(df, order, "pos").collect()}
    expect = sorted(df.collect(), key=lambda r: (-r["total"], r["phone"], r["up"]))
    assert got == {r["up"]: i + 1 for i, r in enumerate(expect)}


def test_top_k_breaks_ties_by_key(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), ("c", 9), ("d", 1)], "word string, cnt long")
    got = [tuple(r) for r in top_k(df, 3, [F.col("cnt").desc(), F.col("word")]).select("rank", "word", "cnt").collect()]
    assert got == [(1, "c", 9), (2, "a", 5), (3, "b", 5)]


ORDERS = ["1001\t01\t1", "1002\t02\t2", "1003\t01\t3", "1004\t1\t4", "1005\t99\t5", "1006\t02\t007\tcoupon"]
BAD_ORDERS = ["", "1007\t01", "1008\t01\ttwo", "1009\t01\t1.5", "1010\t01\t 3", "1011\t01\t2147483648", "1012\t01\t"]
# Made-up product names for the test; the blank line and the renamed id are deliberate.
PRODUCTS = ["01\t茶", "02\told", "03\tunused", "", "02\tnew", "04"]


def _join_inputs(spark):
    orders = parse_orders(lines_df(spark, ORDERS + BAD_ORDERS)).select("id", "pid", "amount")
    prods = product_latest(lines_df(spark, PRODUCTS)).select("pid", "pname")
    return orders, prods


EXPECTED_JOIN = [
    ("1001", "01", "茶", 1), ("1002", "02", "new", 2), ("1003", "01", "茶", 3),
    ("1004", "1", None, 4), ("1005", "99", None, 5), ("1006", "02", "new", 7),
]


def test_lookup_joins_agree(spark):
    orders, prods = _join_inputs(spark)
    for join in (shuffle_lookup_join, broadcast_lookup_join, skew_aware_lookup_join):
        got = sorted(tuple(r) for r in join(orders, prods, "pid").select("id", "pid", "pname", "amount").collect())
        assert got == EXPECTED_JOIN, join.__name__


def test_skew_join_spreads_a_hot_key(spark):
    # One product holds most orders; the salted join must still give one row per order.
    orders = spark.range(0, 3000).select(
        F.col("id").cast("string").alias("id"),
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 50).cast("string")).alias("pid"),
        F.lit(1).alias("amount"),
    )
    prods = spark.createDataFrame([("hot", "H"), ("7", "seven")], "pid string, pname string")
    out = skew_aware_lookup_join(orders, prods, "pid", salts=8, min_share=0.1)
    assert out.count() == 3000
    assert out.where(F.col("pname") == "H").count() == 1000
    assert out.where(F.col("pid") == "7").where(F.col("pname") == "seven").count() == 40


def test_order_rejects(spark):
    got = sorted(r["line"] for r in order_rejects(lines_df(spark, ORDERS + BAD_ORDERS)).collect())
    assert got == sorted(BAD_ORDERS)


def test_split_by_source(spark):
    df = spark.createDataFrame(
        [("x/order.txt", 0), ("orders/2026/order-1.txt", 0), ("x/pd.txt", 0), ("x/Order.txt", 0), ("order/pd.txt", 0)],
        "file_name string, offset long",
    )
    got = {r["file_name"]: r["source"] for r in split_by_source(df, "order").collect()}
    assert got == {"x/order.txt": "order", "orders/2026/order-1.txt": "order", "x/pd.txt": "product",
                   "x/Order.txt": "product", "order/pd.txt": "product"}


def test_routing_is_literal_and_case_sensitive(spark):
    lines = ["z.example.org", "b.example.com", "a.example.org/x", "b.example.com", "EXAMPLE.ORG", "例.example.net", "exampleXorg"]
    routed = route_by_keyword(lines_df(spark, lines), "example.org")
    target = sorted(r["line"] for r in routed.where("route = 'target'").collect())
    other = sorted(r["line"] for r in routed.where("route = 'other'").collect())
    assert target == ["a.example.org/x", "z.example.org"]
    assert other == sorted(["EXAMPLE.ORG", "b.example.com", "b.example.com", "exampleXorg", "例.example.net"])


def test_cleaning_counts_leading_and_inner_empty_fields(spark):
    keep = ["1 2 3 4 5 6 7 8 9 10 11 12", " 1 2 3 4 5 6 7 8 9 10 11", "a           b"]
    drop = ["1 2 3 4 5 6 7 8 9 10 11", "1 2 3 4 5 6 7 8 9 10 11   ", "", "              ", "1\t2\t3\t4\t5\t6\t7\t8\t9\t10\t11\t12"]
    got = sorted(r["line"] for r in filter_min_fields(lines_df(spark, keep + drop), 12).collect())
    assert got == sorted(keep)


def test_salting_spreads_the_hot_key_evenly(spark):
    from rowmill.operators.joins import salt_hot_keys

    # Made-up orders: a third go to one product, the rest spread over 200 products.
    orders = spark.range(0, 30000).select(
        F.col("id").cast("string").alias("id"),
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 200).cast("string")).alias("pid"),
    )
    prods = spark.createDataFrame([("hot", "H")] + [(str(i), f"p{i}") for i in range(200)], "pid string, pname string")
    facts, dims = salt_hot_keys(orders, prods, "pid", "id", salts=16, min_share=0.05)
    per_salt = {r["_salt"]: r["count"] for r in facts.where("pid = 'hot'").groupBy("_salt").count().collect()}
    assert len(per_salt) == 16
    assert max(per_salt.values()) <= 2 * 10000 / 16
    assert facts.where("pid <> 'hot'").where("_salt <> 0").count() == 0
    assert dims.where("pid = 'hot'").count() == 16 and dims.where("pid <> 'hot'").count() == 200
