"""From raw documents to packed training sequences.

Every stage reads what the stage before it kept and returns a DataFrame, which is
written as Parquet and read again. All but the last return the columns of
``documents``: ``doc_id, text, lang, source, n_chars``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowmill.llm.boilerplate import drop_common_lines
from rowmill.llm.mixing import mix_documents
from rowmill.llm.near_duplicates import keep_one_of_each
from rowmill.llm.packing import pack_documents
from rowmill.llm.quality import keep_sound
from rowmill.session import materialize
from rowmill.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or are far from their peers."""
    return keep_sound(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out the lines that a large part of a source's documents share."""
    return drop_common_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and sample documents until the sources have their target shares."""
    return mix_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn documents into token ids and place them in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("source_mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a table folder; the packed pieces are returned."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
