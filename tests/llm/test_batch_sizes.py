"""Long texts reach Python workers a few at a time."""

from __future__ import annotations

import pyarrow as pa
import pytest

from rowmill.llm.near_duplicates import SHORT_SHINGLES, near_duplicate_groups
from rowmill.llm.repeats import without_repeats
from tests.llm.test_corpus_operators import documents

SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.mark.parametrize("operator", [lambda docs: near_duplicate_groups(docs, SHORT_SHINGLES), without_repeats])
def test_operators_take_long_texts_in_small_batches(spark, operator):
    spark.conf.unset(SETTING)
    operator(documents(spark, ["one two three", None]))

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    long_texts = spark.range(0, 200, 1, 1).selectExpr("repeat('word ', 20000) AS text")
    found = [r["size"] for r in long_texts.mapInArrow(sizes, "size long").collect()]
    assert sum(found) > 20_000_000 and max(found) < 4_000_000
