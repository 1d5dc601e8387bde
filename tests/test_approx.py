"""Approximate and sampled queries stay within their stated bounds of the exact answers."""

from __future__ import annotations

import math

import pytest

from rowmill.plans import corpus, traffic
from tests.conftest import duck, odd_dir, table_dir

FOLDERS = ["sf0.01", "odd"]


def _dir(name: str) -> str:
    return odd_dir() if name == "odd" else table_dir(name)


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_words_within_three_percent(spark, folder):
    path = _dir(folder)
    exact = duck(path).execute(corpus.EXACT_DISTINCT_WORDS_SQL).fetchall()[0][0]
    est = corpus.approx_distinct_words(spark, path).first()["distinct_words"]
    assert abs(est - exact) <= 0.03 * exact


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_phones_by_bucket_and_hour(spark, folder):
    path = _dir(folder)
    con = duck(path)
    exact = {r[0]: (r[1], r[2]) for r in con.execute(traffic.EXACT_PHONES_BY_BUCKET_SQL).fetchall()}
    got = {r["bucket"]: (r["records"], r["phones"]) for r in traffic.approx_distinct_phones_by_bucket(spark, path).collect()}
    assert set(got) == set(exact)
    for b, (records, phones) in exact.items():
        assert got[b][0] == records
        assert abs(got[b][1] - phones) <= 0.03 * phones
    hourly = {r[0].replace(tzinfo=None): (r[1], r[2]) for r in con.execute(traffic.EXACT_HOURLY_PHONES_SQL).fetchall()}
    got_h = {r["hour"]: (r["records"], r["phones"]) for r in traffic.approx_hourly_distinct_phones(spark, path).collect()}
    assert set(got_h) == set(hourly)
    for h, (records, phones) in hourly.items():
        assert got_h[h][0] == records and abs(got_h[h][1] - phones) <= 0.03 * phones


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_words_bounds(spark, folder):
    path = _dir(folder)
    con = duck(path)
    counts = dict(con.execute(corpus.WORD_COUNT_SQL).fetchall())
    n = sum(counts.values())
    got = {r["word"]: r["cnt"] for r in corpus.approx_heavy_words(spark, path).collect()}
    for w, c in counts.items():
        if c >= 0.01 * n:
            assert w in got
    for w, c in got.items():
        assert counts[w] >= 0.005 * n
        assert abs(c - counts[w]) <= 0.005 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_quantile_ranks_within_one_percent(spark, folder):
    path = _dir(folder)
    totals = sorted(r[3] for r in duck(path).execute(traffic.PHONE_TOTALS_SQL).fetchall())
    n = len(totals)
    row = traffic.approx_total_quantiles(spark, path).first()
    assert row["phones"] == n
    for q, v in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
        lo = sum(1 for t in totals if t < v)
        hi = sum(1 for t in totals if t <= v)
        target = q * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n, (q, v)


@pytest.mark.parametrize("folder", FOLDERS)
def test_sample_size_and_membership(spark, folder):
    path = _dir(folder)
    distinct = {(r[0], r[1]): r[2] for r in duck(path).execute(
        'SELECT DISTINCT file_name, "offset", line FROM traffic_log').fetchall()}
    n = len(distinct)
    p = 0.01
    rows = traffic.sample_traffic_lines(spark, path).collect()
    keys = [(r["file_name"], r["offset"]) for r in rows]
    assert len(keys) == len(set(keys))
    assert all(distinct[k] == r["line"] for k, r in zip(keys, rows))
    assert abs(len(rows) - p * n) <= 5 * math.sqrt(p * n) + 5
    again = {(r["file_name"], r["offset"]) for r in traffic.sample_traffic_lines(spark, path).collect()}
    assert again != set(keys)
