"""Likeness of texts without punctuation."""

from __future__ import annotations

from pyspark.sql import functions as F

from rowmill.llm import merkle
from tests.llm.test_corpus_operators import prose


def test_an_edit_of_the_last_third_leaves_texts_without_marks_alike(spark):
    # The second text is a made-up row of characters.
    spaceless = "".join(chr(0x4E00 + i * 37 % 5000) for i in range(120))
    texts = [prose(1, 60), spaceless, prose(2, 400).replace(" ", "")]
    rows = [(t, t[: 2 * len(t) // 3] + prose(9, 200)[: len(t) // 3], prose(7, 60)) for t in texts]
    tree = lambda name: merkle.merkle_tree(F.col(name))
    got = spark.createDataFrame(rows, "old string, new string, other string").select(
        merkle.likeness(tree("old"), tree("new")), merkle.likeness(tree("old"), tree("other"))
    )
    for edited, other in got.collect():
        assert edited > 0.3 and other < 0.1
