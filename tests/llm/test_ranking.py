"""Ranked search against plain scoring of every document, on made-up rows with copies, ties, nulls and odd ids."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from rowmill.llm import ranking
from tests.llm.test_corpus_operators import documents, prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def plain_search(docs, items, best):
    counts = [(i, Counter(plain_terms(t))) for i, t in docs]
    counts = [(i, c) for i, c in counts if c]
    n, total = len(counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    found = []
    for item in {i for i, _ in items}:
        wanted = {t for i, text in items if i == item for t in plain_terms(text)}
        scores = []
        for doc_id, c in counts:
            m = 10 + 90 * c.total() * n // total
            weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) for t in wanted & c.keys()}
            score = sum(w * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, w in weight.items())
            scores.append((-score, doc_id is None, doc_id or 0, doc_id))
        ranked = sorted(s for s in scores if s[0] < 0)[:best]
        found += [(item, rank, s[3], -s[0]) for rank, s in enumerate(ranked, 1)]
    return sorted(found, key=str)


def in_order(found):
    return sorted((tuple(r) for r in found.collect()), key=str)


@pytest.fixture(scope="module")
def texts():
    return [
        *(f"{prose(i % 40, 12)} common word{i % 7} ÉTÉ" for i in range(120)),
        *["Copied: ALPHA beta-beta, gamma!"] * 30,
        "alpha " * 5000,
        None, "", "...", "alpha",
    ]


def test_best_documents_equal_plain_scoring(spark, texts):
    items = [(1, "alpha gamma"), (2, "Common ÉTÉ word3"), (3, None), (4, "nowhere"), (5, "beta"), (5, "word1 beta"), (None, prose(3, 12))]
    docs = documents(spark, texts)
    found = ranking.search(docs, spark.createDataFrame(items, "item_id long, text string"), 10)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert in_order(found) == plain_search(list(enumerate(texts)), items, 10)


def test_repeated_and_missing_ids_are_ranked_each(spark):
    rows = [(2**60 + 1, "a b"), (2**60 + 1, "a b"), (None, "a b"), (7, "a b"), (8, "b c"), (9, "c")]
    items = [(1, "a"), (2, "c b")]
    found = ranking.search(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), 5)
    assert in_order(found) == plain_search(rows, items, 5)


def test_items_are_searched_in_bounded_slices(spark, texts, monkeypatch):
    items = [(i, prose(i, 12)) for i in range(12)]
    table = spark.createDataFrame(items, "item_id long, text string")
    monkeypatch.setattr(ranking, "SLICE_BYTES", 400)
    assert ranking.item_slices(table).select("slice").distinct().count() > 1
    assert in_order(ranking.search(documents(spark, texts), table, 3)) == plain_search(list(enumerate(texts)), items, 3)


def test_empty_tables_give_no_ranks(spark):
    docs, items = documents(spark, ["a b"]), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranking.search(docs.where("false"), items).count() == ranking.search(docs, items.where("false")).count() == 0
