"""The stored word index and phrase search."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from rowmill.plans import phrases


LINES = [
    ("a.txt", 0, "to be or not to be"),
    ("a.txt", 30, "be  be be"),
    ("a.txt", 5 * phrases.STRETCH, "not to   be, to be"),
    ("b.txt", 0, "To be"),
    ("b.txt", 6, ""),
]


@pytest.fixture(scope="module")
def index(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/index"
    phrases.write_word_index(spark.createDataFrame(LINES, "file_path string, offset long, line string"), out)
    return out


def find(spark, index, *wanted):
    table = spark.createDataFrame([(p.split(),) for p in wanted], "parts array<string>")
    return sorted(tuple(r) for r in phrases.find_phrases(spark, index, table).collect())


def test_places_of_phrases(spark, index):
    far = 5 * phrases.STRETCH
    assert find(spark, index, "to be") == [("to be", "a.txt", 0, 1), ("to be", "a.txt", 0, 5), ("to be", "a.txt", far, 4)]
    assert find(spark, index, "be be", "not to") == [
        ("be be", "a.txt", 30, 1), ("be be", "a.txt", 30, 2), ("not to", "a.txt", 0, 4), ("not to", "a.txt", far, 1)
    ]
    assert find(spark, index, "To", "be or not to be") == [("To", "b.txt", 0, 1), ("be or not to be", "a.txt", 0, 2)]
    assert find(spark, index, "to be missing", "be to") == []


def test_a_search_opens_only_the_shelves_of_its_words(spark, index):
    wanted = spark.createDataFrame([("or",)], "word string")
    opened = phrases.word_places(spark, index, wanted).select(F.input_file_name().alias("f")).distinct().count()
    plan = phrases.word_places(spark, index, wanted)._jdf.queryExecution().toString()
    assert opened == 1 and "PartitionFilters: [isnotnull(shelf" in plan or "PartitionFilters: [shelf" in plan


def test_long_phrases_are_found_by_pieces(spark, tmp_path):
    text = "a b c d a b c d e a b c d a b c d f"
    phrases.write_word_index(spark.createDataFrame([("t", 0, text)], "file_path string, offset long, line string"), f"{tmp_path}/index")
    wanted = ["a b c d e", "a b c d a b c d", "b c d a b c d f", "a b c d a b c d g", "c d", text]
    words = text.split()
    places = [(p, "t", 0, i + 1) for p in wanted for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
    assert find(spark, f"{tmp_path}/index", *wanted) == sorted(places)


def test_phrases_that_share_a_word_do_not_multiply_its_places(spark, index):
    wanted = spark.createDataFrame([(["to", "be"],), (["not", "to"],)], "parts array<string>")
    plan = phrases.find_phrases(spark, index, wanted)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join LeftSemi" in plan and "Join Inner" not in plan
