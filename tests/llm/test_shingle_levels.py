"""How common shingles are is counted over all texts."""

from __future__ import annotations

import numpy as np
import pytest

from rowmill.llm.near_duplicates import RARITY_BITS, common_levels, shingle_set


@pytest.mark.parametrize("width", [3, 5])
def test_every_text_counts(spark, width):
    texts = [" ".join(f"word{i}x{j}" for j in range(width)) for i in range(40)] + [None, ""]
    common = "one two three four five"
    rows = [(i, t) for i, t in enumerate(texts)] + [(100 + i, common) for i in range(15)]
    levels = common_levels(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), width)
    place = lambda text: (shingle_set(text, width) >> np.uint64(64 - RARITY_BITS)).astype(np.int64)
    assert len(levels) == 1 << RARITY_BITS
    assert all(levels[place(t)].min() >= 4 for t in texts if t)
    assert levels[place(common)].min() >= 16  # fifteen texts have it
