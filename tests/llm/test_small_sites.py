"""Boilerplate on sites of few pages."""

from __future__ import annotations

from pyspark.sql import functions as F

from rowmill.llm import boilerplate
from tests.llm.test_corpus_operators import documents, prose


def test_menus_of_small_sites_are_dropped(spark):
    menus = {"nine": (9, 9), "four": (3, 4), "fifteen": (9, 15), "rare": (3, 8), "two": (2, 2)}
    docs = None
    for site, (n, total) in menus.items():
        pages = documents(spark, [("menu\n" if i < n else "") + prose(i, 8) for i in range(total)], site)
        docs = pages if docs is None else docs.union(pages)
    left = {r["source"] for r in boilerplate.drop_common_lines(docs, boilerplate.MAX_SHARE).where("text like 'menu%'").collect()}
    assert left == {"rare", "two"}


def test_the_rule_has_no_jump_at_any_site_size(spark):
    pairs = spark.range(1, 301).select(F.col("id").cast("double").alias("total")).withColumn(
        "count", F.explode(F.sequence(F.lit(1), F.col("total").cast("int")))
    )
    bound = boilerplate.least_share(F.col("count").cast("double"), F.col("total"))
    needed = {int(r[0]): r[1] for r in pairs.where(bound > boilerplate.MAX_SHARE).groupBy("total").agg(F.min("count")).collect()}
    assert all(needed[n] <= needed[n + 1] <= needed[n] + 1 for n in range(2, 300))
    assert 1 not in needed or needed[1] > 1
    assert all(needed[n + 1] / (n + 1) <= needed[n] / n + 1 / n for n in range(2, 300))


def test_lines_dropped_equal_a_plain_count(spark):
    texts = [f"head {i % 3}\n{prose(i, 6)}\n\nfoot {i % 11}\nfoot {i % 11}" for i in range(60)] + [None, "", "word " * 50_000]
    docs = documents(spark, texts)
    pages = {t: {line.strip() for line in (t or "").split("\n")} - {""} for t in texts}
    common = set()
    for line in set().union(*pages.values()):
        n, k, z = len(pages), sum(line in p for p in pages.values()), boilerplate.CERTAINTY
        low = (k / n + z * z / 2 / n - z * (k / n * (1 - k / n) / n + (z / 2 / n) ** 2) ** 0.5) / (1 + z * z / n)
        if k >= boilerplate.LEAST_PAGES and low > boilerplate.MAX_SHARE:
            common.add(line)
    assert common == {"head 0", "head 1", "head 2"}
    want = [t if t is None else "\n".join(x for x in t.split("\n") if x.strip() not in common) for t in texts]
    got = boilerplate.drop_common_lines(docs, boilerplate.MAX_SHARE).orderBy("doc_id").collect()
    assert [r["text"] for r in got] == want
    assert boilerplate.drop_common_lines(docs.where("false")).count() == 0
