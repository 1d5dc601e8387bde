"""Repeated passages against a plain comparison of all strings, on made-up texts."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rowmill.llm import repeats
from tests.llm.test_corpus_operators import documents, prose

SIZE = repeats.LENGTH


def plain_cuts(texts):
    """``n_bytes, n_removed, n_spans, kept`` of every text."""
    raws = [(t or "").encode() for t in texts]
    seen = Counter(r[i : i + SIZE] for r in raws for i in range(len(r) - SIZE + 1))
    found = []
    for raw in raws:
        covered = np.zeros(len(raw), dtype=bool)
        for i in range(len(raw) - SIZE + 1):
            if seen[raw[i : i + SIZE]] > 1:
                covered[i : i + SIZE] = True
        spans = sum(bool(c) and not (i and covered[i - 1]) for i, c in enumerate(covered))
        found.append((len(raw), int(covered.sum()), spans, bytes(b for b, c in zip(raw, covered) if not c)))
    return found


def cuts(spark, texts, **how):
    found = repeats.without_repeats(documents(spark, texts), **how)
    assert found.columns == ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
    return [(r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in sorted(found.collect(), key=lambda r: r["doc_id"])]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    passage, base = prose(1, 140), prose(2, 400)
    shared = [f"{prose(10 + i, rng.randint(0, 90))} {passage[rng.randint(0, 60):]} {prose(50 + i, rng.randint(0, 90))}" for i in range(25)]
    edited = [base[:at] + "é" + base[at + 1 :] for at in rng.sample(range(len(base)), 12)]
    lines = "\n".join(["the same short line"] * 60)
    exact, short = base[:SIZE], base[: SIZE - 1]
    return [*shared, *edited, lines, "a" * 900, "ab" * 300, exact, short, short, None, "", prose(3, 300)]


@pytest.mark.parametrize("crowd", [repeats.CROWD, 1])
def test_cuts_equal_plain_comparison(spark, texts, crowd):
    assert cuts(spark, texts, crowd=crowd) == plain_cuts(texts)


def test_marks_of_a_common_passage_are_not_gathered_in_one_task(spark, monkeypatch):
    largest = {}
    store = repeats.materialize

    def watched(df, label):
        table = store(df, label)
        files = table.groupBy(F.input_file_name()).count()
        largest[label] = (files.agg(F.max("count")).first()[0], table.count())
        return table

    monkeypatch.setattr(repeats, "materialize", watched)
    passage = prose(1, 150)
    docs = documents(spark, [f"{prose(2 + i % 2, 5)} {passage} {prose(4 + i % 2, 5)}" for i in range(200)]).repartition(8)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert repeats.repeated_strings(docs, crowd=50).count() == 200
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    for label in ("shared_marks", "repeated_runs"):
        most, rows = largest[label]
        assert rows >= 200 and most <= rows / 4, (label, most, rows)


def test_long_texts_are_worked_through_in_segments(texts, monkeypatch):
    raw = np.frombuffer("".join(t or "" for t in texts).encode(), np.uint8)
    whole = repeats.text_marks(raw)
    monkeypatch.setattr(repeats, "SEGMENT", 1000)
    parts = repeats.text_marks(raw)
    assert parts[3].sum() == whole[3].sum() == len(raw) - SIZE + 1
    assert set(whole[0]) == set(parts[0]) and list(parts[2]) == list(np.cumsum(parts[3]) - parts[3])


def test_copies_without_an_id_are_repeats(spark):
    rows = [(None, prose(1, 200)), (None, prose(1, 200)), (3, prose(2, 200))]
    found = repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] is None, r["n_bytes"] == r["n_removed"]) for r in found) == [(False, False), (True, True), (True, True)]


def test_empty_table(spark):
    assert repeats.without_repeats(documents(spark, ["x"]).where("false")).count() == 0
