"""Field splitting, strict numbers and prefix buckets against hand-derived cases."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rowmill.functions.text import field_at, field_count, fields, is_strict_integer, prefix_bucket, strict_int, strict_long


def java_split(s: str, sep: str) -> list[str]:
    """The split rule of line tools: cut at every ``sep``, drop trailing empty pieces,
    an empty string gives one empty piece."""
    if s == "":
        return [""]
    pieces = s.split(sep)
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces


CASES = ["", " ", "   ", "a", "a b", " a", "a ", "a  b", "  a  b  ", "\t", "a\tb", "x\ty z", "é ü", "a b c d"]


def test_fields_matches_split_rule(spark):
    df = spark.createDataFrame([(c,) for c in CASES], "line string")
    got = {r["line"]: list(r["f"]) for r in df.select("line", fields("line", " ").alias("f")).collect()}
    assert got == {c: java_split(c, " ") for c in CASES}


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="a \t1+", max_size=6), min_size=1, max_size=30))
def test_fields_count_and_pick_agree_with_split_rule(spark, lines):
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    for sep in (" ", "\t"):
        rows = df.select(
            "line",
            fields("line", sep).alias("f"),
            field_count("line", sep).alias("n"),
            field_at("line", sep, 2).alias("second"),
            field_at("line", sep, -2).alias("second_last"),
        ).collect()
        for r in rows:
            expect = java_split(r["line"], sep)
            assert list(r["f"]) == expect
            assert r["n"] == len(expect)
            assert r["second"] == (expect[1] if len(expect) >= 2 else None)
            assert r["second_last"] == (expect[-2] if len(expect) >= 2 else None)


def test_strict_integers(spark):
    values = ["12", "+12", "-7", "007", "0000000000000000000000012", " 12", "12 ", "12.5", "１２", "", "1e3",
              "9223372036854775807", "9223372036854775808", "-9223372036854775808", "2147483648", "x"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = {r["s"]: (r["ok"], r["l"], r["i"]) for r in df.select(
        "s", is_strict_integer("s").alias("ok"), strict_long("s").alias("l"), strict_int("s").alias("i")).collect()}
    assert rows["+12"] == (True, 12, 12)
    assert rows["007"] == (True, 7, 7)
    assert rows["0000000000000000000000012"][1] == 12
    for bad in [" 12", "12 ", "12.5", "１２", "", "1e3", "x", "9223372036854775808"]:
        assert rows[bad][1] is None, bad
    assert rows["9223372036854775807"][1] == 9223372036854775807
    assert rows["-9223372036854775808"][1] == -9223372036854775808
    assert rows["2147483648"] == (True, 2147483648, None)


def test_prefix_bucket(spark):
    phones = ["13600000001", "13712", "138", "13999", "15000000004", "13", "", " 13600000001", "0013600000001"]
    df = spark.createDataFrame([(p,) for p in phones], "phone string")
    got = {r["phone"]: r["b"] for r in df.select("phone", prefix_bucket(F.col("phone")).alias("b")).collect()}
    assert got == {"13600000001": 0, "13712": 1, "138": 2, "13999": 3, "15000000004": 4, "13": 4, "": 4,
                   " 13600000001": 4, "0013600000001": 4}


def test_traffic_sums_fail_beyond_64_bits_even_without_ansi(spark):
    import pytest

    from rowmill.operators.traffic import flow_totals

    df = spark.createDataFrame(
        [("a", 9223372036854775000, 1), ("a", 1000, 1), ("b", 1, 2)], "phone string, up long, down long"
    )
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception, match="beyond 64 bits"):
            flow_totals(df).collect()
        ok = {r["phone"]: r["total"] for r in flow_totals(df.where("phone = 'b'")).collect()}
        assert ok == {"b": 3}
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)
