"""Connected components against a brute-force union-find."""

from __future__ import annotations

from pyspark.sql import functions as F

from rowmill.operators.graph import component_sizes, connected_components
from rowmill.plans import traffic
from rowmill.operators.traffic import parse_traffic
from tests.conftest import odd_dir, table_dir


def brute_force(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_via = {}
    for n, v in edges:
        find(n)
        if v in by_via:
            a, b = find(n), find(by_via[v])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            by_via[v] = n
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    out = {}
    for members in groups.values():
        least = min(members)
        for m in members:
            out[m] = (least, len(members))
    return out


def test_long_chain_and_isolated_nodes(spark):
    # A chain of 60 nodes linked pairwise, plus a star and an isolated node.
    edges = [(f"n{i:03d}", f"v{i}") for i in range(60)] + [(f"n{i + 1:03d}", f"v{i}") for i in range(59)]
    edges += [("s1", "hub"), ("s2", "hub"), ("s3", "hub"), ("alone", "solo")]
    df = spark.createDataFrame(edges, "phone string, ip string")
    got = {r["phone"]: (r["grp"], r["size"]) for r in component_sizes(connected_components(df)).collect()}
    assert got == brute_force(edges)


def test_chain_with_its_least_node_at_the_far_end(spark):
    n = 300
    edges = [(f"n{n - i:03d}", f"v{i + k}") for i in range(n) for k in (0, 1)]
    got = connected_components(spark.createDataFrame(edges, "phone string, ip string")).collect()
    assert len(got) == n and {r["grp"] for r in got} == {"n001"}


def test_shared_ip_groups_match_brute_force(spark):
    for path in (table_dir("sf0.01"), odd_dir()):
        edges = [
            (r["phone"], r["ip"])
            for r in parse_traffic(traffic.traffic_log(spark, path)).where(F.col("ip").isNotNull()).select("phone", "ip").distinct().collect()
        ]
        got = {r["phone"]: (r["grp"], r["size"]) for r in traffic.shared_ip_phone_groups(spark, path).collect()}
        assert got == brute_force(edges)
