"""Active phones and neighbouring words against plain Python."""

from __future__ import annotations

import math
import os
import random
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from rowmill.plans import activity, collocations
from rowmill.plans.traffic import valid_lines

START = datetime(2026, 3, 2, tzinfo=timezone.utc)


def small_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_every_range_of_days_counts_each_phone_once(spark):
    lines = valid_lines(spark, small_tables(), "collected_at", "phone")
    by_day = {}
    for day, phone in lines.select((F.unix_micros("collected_at") / 86_400_000_000).cast("int"), "phone").collect():
        by_day.setdefault(day, set()).add(phone)
    days = sorted(by_day)
    want = {(a, b): len(set().union(*(by_day[d] for d in days if a <= d <= b))) for a in days for b in days if a <= b}
    got = activity.phones_in_date_range(spark, small_tables()).select(F.unix_date("first_day"), F.unix_date("last_day"), "phones")
    assert {(a, b): n for a, b, n in got.collect()} == want


def test_a_new_day_leaves_earlier_summaries_as_they_are(spark):
    rng = random.Random(2)
    rows = [(START + timedelta(hours=rng.randrange(120)), f"p{rng.randrange(30)}") for _ in range(200)]
    lines = spark.createDataFrame(rows, "collected_at timestamp, phone string")
    summaries = lambda df: {tuple(r) for r in activity.daily_summaries(df).where("day < date'2026-03-06'").collect()}
    assert summaries(lines) == summaries(lines.where("collected_at < timestamp'2026-03-06 00:00:00Z'"))
    assert activity.phones_by_range(activity.daily_summaries(lines.where("false"))).count() == 0


def test_peaks_equal_a_count_at_every_second(spark):
    rng = random.Random(4)
    spans = [(s, s + rng.choice([0, 5, 600, 9000])) for s in (rng.randrange(6 * 3600) for _ in range(60))]
    spans += [(3599, 3600), (30_000, 41_000), (50_000, 50_000)]  # an hour without any change, and a pause
    at = lambda s: START + timedelta(seconds=s)
    got = activity.hourly_peaks(spark.createDataFrame([(at(a), at(b)) for a, b in spans], "started timestamp, ended timestamp"))
    want = {}
    for second in range(60_000):
        n = sum(a <= second <= b for a, b in spans)
        if n > want.get(second // 3600, (0, 0))[0]:
            want[second // 3600] = (n, second)
    seconds = lambda c: (F.unix_micros(c) / 1e6 - START.timestamp()).cast("long")
    found = got.select(seconds("hour"), "peak", seconds("peak_at")).collect()
    assert {h // 3600: (n, s) for h, n, s in found} == want


@pytest.mark.parametrize("block_bytes", [40, 1 << 20])
def test_word_pairs_cross_lines_but_not_files(spark, block_bytes):
    rng = random.Random(6)
    rows, pairs = [], Counter()
    for f in range(12):
        offset, words = 0, []
        for _ in range(rng.randint(1, 60)):
            line = " ".join(rng.choices(["a", "b", "c", "A", "é", "x\ty", "", "rare"], [9, 7, 5, 3, 2, 2, 3, 1], k=rng.randint(0, 6)))
            rows.append((f"f{f}", offset, line))
            offset += len(line.encode()) + 1
            words += [w for w in line.split(" ") if w]
        pairs.update(zip(words, words[1:]))
    n, a, b = sum(pairs.values()), Counter(), Counter()
    for (x, y), k in pairs.items():
        a[x] += k
        b[y] += k
    got = collocations.collocations(spark.createDataFrame(rows, "file_path string, offset long, line string"), 5, block_bytes).collect()
    assert {(r[0], r[1]): r[2] for r in got} == {p: k for p, k in pairs.items() if k >= 5}
    assert all(r["score"] == pytest.approx(math.log(r["cnt"] * n / (a[r[0]] * b[r[1]]))) for r in got)
