"""The traffic and order parsers agree with a plain statement of the rules on random lines."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from rowmill.operators.orders import classify_orders
from rowmill.operators.traffic import classify_traffic
from tests.test_functions import java_split

STRICT = re.compile(r"[+-]?[0-9]+")


def strict(s: str, bits: int):
    if not STRICT.fullmatch(s):
        return None
    v = int(s)
    return v if -(1 << (bits - 1)) <= v < (1 << (bits - 1)) else None


def expected_traffic(line: str):
    p = java_split(line, "\t")
    if len(p) < 3:
        return ("fields", None, None, None)
    up, down = strict(p[-3], 64), strict(p[-2], 64)
    if up is None or down is None:
        return ("number", None, None, None)
    return (None, p[1], up, down)


def expected_order(line: str):
    p = java_split(line, "\t")
    amount = strict(p[2], 32) if len(p) >= 3 else None
    return (amount is not None, p[0] if p else None, p[1] if len(p) > 1 else None, amount)


PIECE = st.one_of(
    st.sampled_from(["", "0", "12", "+5", "-7", "007", " 3", "3 ", "1.5", "１２", "x", "9223372036854775807",
                     "9223372036854775808", "2147483647", "2147483648", "-2147483648", "host", "13600000001"]),
    st.text(alphabet="0123456789+-. ab", max_size=4),
)
LINE = st.lists(PIECE, min_size=0, max_size=8).map(lambda ps: "\t".join(ps)).flatmap(
    lambda s: st.sampled_from([s, s + "\t", s + "\t\t"])
)


@settings(max_examples=20, deadline=None)
@given(st.lists(LINE, min_size=1, max_size=40))
def test_traffic_parser_matches_rules(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "offset long, line string")
    rows = classify_traffic(df).select("offset", "reason", "phone", "up", "down").collect()
    for r in rows:
        reason, phone, up, down = expected_traffic(lines[r["offset"]])
        assert r["reason"] == reason, lines[r["offset"]]
        if reason is None:
            assert (r["phone"], r["up"], r["down"]) == (phone, up, down)


@settings(max_examples=20, deadline=None)
@given(st.lists(LINE, min_size=1, max_size=40))
def test_order_parser_matches_rules(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "offset long, line string")
    rows = classify_orders(df).select("offset", "valid", "id", "pid", "amount").collect()
    for r in rows:
        valid, oid, pid, amount = expected_order(lines[r["offset"]])
        assert r["valid"] == valid, lines[r["offset"]]
        if valid:
            assert (r["id"], r["pid"], r["amount"]) == (oid, pid, amount)
