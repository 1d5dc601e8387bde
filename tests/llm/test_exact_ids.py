"""Ids beyond 2^53 stay exact beside missing ones, over several tasks."""

from __future__ import annotations

import pytest

from rowmill.llm import chat, packing, token_store
from rowmill.llm.tokens import tokenizer_path
from tests.llm.test_corpus_operators import prose

IDS = [2**60 + 1, None, 2**60 + 3, 2**60 + 5, None, 7]


@pytest.fixture
def separate_tasks(spark):
    """Small partitions stay apart, so rows of one group lie in several tasks."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_packed_pieces_and_stored_documents_keep_their_ids(spark, work_dir, separate_tasks):
    rows = [(doc_id, prose(i, 20)) for i, doc_id in enumerate(IDS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    want = sorted(IDS, key=str)
    assert sorted((r["doc_id"] for r in packing.pack_documents(docs).collect()), key=str) == want
    token_store.write_store(docs, f"{work_dir}/exact_ids", tokenizer_path())
    assert sorted((r["doc_id"] for r in token_store.read_store(spark, f"{work_dir}/exact_ids").collect()), key=str) == want
    assert [r["doc_id"] for r in token_store.read_store(spark, f"{work_dir}/exact_ids", [2**60 + 3]).collect()] == [2**60 + 3]


def test_conversations_cut_across_tasks_count_on_beside_missing_ids(spark, separate_tasks):
    # Made-up turns.
    rows = [(c, i, "user" if i % 2 == 0 else "assistant", f"t{i}") for c in (None, 2**60 + 1, 2**60 + 2) for i in range(2000)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = chat.repair_conversations(turns)
    assert got.select("conv_id").distinct().count() == 3
    assert got.where("place = turn").count() == 6000
