"""Outliers must be found in a source that holds much junk."""

from __future__ import annotations

from pyspark.sql import functions as F

from rowmill.llm import quality
from tests.llm.test_corpus_operators import documents, prose


def test_junk_copies_in_a_third_of_a_source_are_rejected(spark):
    # The symbol-laden page is made up for this test.
    junk = " ".join(f"{w}$$%%" for w in prose(1000).split())
    docs = documents(spark, [*(prose(i) for i in range(120)), *[junk] * 60])
    assert {r["doc_id"] for r in quality.keep_sound(docs).collect()} == set(range(120))


def test_junk_in_small_languages_is_rejected(spark):
    # The symbol-laden pages and the language names are made up for this test.
    junk = [" ".join(f"{w}$$%%" for w in prose(1000 + i).split()) for i in range(9)]
    texts = [*(prose(i) for i in range(100)), *(prose(100 + i) for i in range(40)), *junk[:5], *(prose(150 + i) for i in range(4)), *junk[5:]]
    small = F.when(F.col("doc_id") < 100, "en").when(F.col("doc_id") < 145, "xx").otherwise(None)
    docs = documents(spark, texts).withColumn("lang", small)
    kept = {r["doc_id"] for r in quality.keep_sound(docs).collect()}
    assert kept == {*range(140), *range(145, 149)}


def test_rows_without_an_id_are_judged_each(spark):
    docs = documents(spark, [*(prose(i) for i in range(60)), *["short"] * 3]).withColumn("doc_id", F.lit(None).cast("long"))
    assert quality.keep_sound(docs).count() == 60
