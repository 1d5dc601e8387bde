"""Batch jobs end to end: what they write, in what order, and what they quarantine."""

from __future__ import annotations

import glob
import os
import tempfile

from rowmill.plans import access, jobs, orders, traffic
from tests.conftest import normalized, odd_dir


def _parts(path: str) -> list[str]:
    out = []
    for part in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(part, encoding="utf-8") as fh:
            out.extend(fh.read().split("\n")[:-1])
    return out


def _out() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_traffic_totals_job_sorted_and_quarantined(spark):
    root = _out()
    lines = traffic.traffic_log(spark, odd_dir())
    jobs.run_traffic_totals(lines, f"{root}/totals", f"{root}/bad")
    written = _parts(f"{root}/totals")
    phones = [w.split("\t")[0] for w in written]
    assert phones == sorted(phones, key=lambda p: p.encode("utf-8"))
    expect = {tuple(r) for r in traffic.traffic_totals(spark, odd_dir()).collect()}
    assert {(a, int(b), int(c), int(d)) for a, b, c, d in (w.split("\t") for w in written)} == expect
    bad = spark.read.parquet(f"{root}/bad")
    assert normalized(bad.collect()) == normalized(traffic.traffic_quarantine(spark, odd_dir()).collect())


def test_traffic_sort_job_writes_in_position_order(spark):
    root = _out()
    positioned = jobs.run_traffic_sort(traffic.traffic_log(spark, odd_dir()), f"{root}/sorted", f"{root}/bad")
    written = [tuple(w.split("\t")) for w in _parts(f"{root}/sorted")]
    by_pos = [(r["phone"], str(r["up"]), str(r["down"]), str(r["total"])) for r in positioned.orderBy("pos").collect()]
    assert written == by_pos
    totals = [int(w[3]) for w in written]
    assert totals == sorted(totals, reverse=True)


def test_log_route_and_clean_jobs(spark):
    root = _out()
    distinct = access.distinct_access(spark, odd_dir())
    jobs.run_log_route(distinct, f"{root}/routed")
    jobs.run_log_clean(distinct, f"{root}/clean")
    for route in ("target", "other"):
        got = _parts(f"{root}/routed/route={route}")
        assert got == sorted(got, key=lambda x: x.encode("utf-8"))
        expect = sorted(r["line"] for r in access.routed_lines(spark, odd_dir()).where(f"route = '{route}'").collect())
        assert sorted(got) == expect
    assert sorted(_parts(f"{root}/clean")) == sorted(r["line"] for r in access.cleaned_lines(spark, odd_dir()).collect())


def test_order_enrich_jobs_write_null_for_misses(spark):
    root = _out()
    folder = orders.order_log(spark, odd_dir()).unionByName(orders.product_dict(spark, odd_dir()))
    shuffled = jobs.run_order_enrich_shuffle(folder, f"{root}/s", f"{root}/sbad")
    broadcast = jobs.run_order_enrich_broadcast(
        spark, orders.order_log(spark, odd_dir()), os.path.join(odd_dir(), "product_dict.parquet"), f"{root}/b", f"{root}/bbad"
    )
    assert normalized(shuffled.collect()) == normalized(broadcast.collect())
    written = _parts(f"{root}/s")
    misses = shuffled.where("pname IS NULL").count()
    assert misses > 0 and sum(1 for w in written if w.split("\t")[1] == "null") == misses
    assert len(written) == shuffled.count()
    assert spark.read.parquet(f"{root}/sbad").count() == orders.order_quarantine(spark, odd_dir()).count()


def test_traffic_commands_on_a_text_folder(spark):
    root = _out()
    os.makedirs(f"{root}/in/day")
    records = ["1\t13612345678\t10.0.0.1\t5\t7\t200", "2\t13612345678\t10.0.0.1\t5\t7\t200", "3\t15000000000\t10.0.0.2\t90\t1\t200", "broken"]
    with open(f"{root}/in/day/a.log", "w", newline="") as f:
        f.write("\r\n".join(records))
    got = jobs.run_traffic_folder(spark, f"{root}/in", f"{root}/out")
    assert {tuple(r) for r in got.collect()} == {("13612345678", 10, 14, 24, 0), ("15000000000", 90, 1, 91, 4)}
    assert _parts(f"{root}/out/totals") == ["13612345678\t10\t14\t24", "15000000000\t90\t1\t91"]
    assert _parts(f"{root}/out/records") == ["15000000000\t90\t1\t91", *["13612345678\t5\t7\t12"] * 2]
    assert [(r["file"], r["line"]) for r in spark.read.parquet(f"{root}/out/quarantine").collect()] == [("day/a.log", "broken")]


def test_traffic_log_is_scanned_once_per_job(spark, monkeypatch):
    reads = []
    parse = jobs.classify_traffic
    monkeypatch.setattr(jobs, "classify_traffic", lambda lines: reads.append(1) or parse(lines))
    jobs.traffic_totals_by_prefix_job(spark, odd_dir())
    assert len(reads) == 1


def test_orders_and_products_from_text_files(spark):
    root = _out()
    files = {
        "orders/o.txt": "﻿1\tp1\t007\r\n2\tp2\t3\tcoupon\r\nbad\r\n3\tp9\t1\r\n",
        "products/pd-0.txt": "﻿p1\told\r\np2\ttwo \r\n\r\n",
        "products/pd-1.txt": "﻿p1\tnew\textra\r\n",
    }
    for name, text in files.items():
        os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
        with open(f"{root}/{name}", "w", encoding="utf-8", newline="") as f:
            f.write(text)
    got = jobs.run_order_enrich_text(spark, f"{root}/orders", f"{root}/products", f"{root}/out", f"{root}/bad")
    assert {(r["id"], r["pid"], r["pname"], r["amount"]) for r in got.collect()} == {("1", "p1", "new", 7), ("2", "p2", "two ", 3), ("3", "p9", None, 1)}
    assert sorted(_parts(f"{root}/out")) == ["1\tnew\t7", "2\ttwo \t3", "3\tnull\t1"]
    assert [tuple(r) for r in spark.read.parquet(f"{root}/bad").collect()] == [("o.txt", "bad")]
