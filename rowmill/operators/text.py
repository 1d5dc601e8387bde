"""Text lines: tokens, word counts, cleaning by field count and keyword routing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmill.functions.text import field_count, fields

__all__ = [
    "field_count",
    "filter_min_fields",
    "line_tokens",
    "route_by_keyword",
    "tokenize",
    "word_count",
    "word_count_combined",
]

SPACE = " "


def tokenize(
    lines: DataFrame,
    sep: str = SPACE,
    line_col: str = "line",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """One row per token (``word``) of every line, byte for byte; empty tokens are rows."""
    return lines.select(*keep, F.explode(fields(F.col(line_col), sep)).alias("word"))


def line_tokens(
    lines: DataFrame,
    sep: str = SPACE,
    line_col: str = "line",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Tokens with their 1-based position ``pos`` in the line."""
    return lines.select(*keep, F.posexplode(fields(F.col(line_col), sep)).alias("pos", "word")).withColumn(
        "pos", (F.col("pos") + 1).cast("int")
    )


def word_count(lines: DataFrame, sep: str = SPACE, line_col: str = "line") -> DataFrame:
    """``word, cnt`` over all lines. Spark counts partially in each task before the
    shuffle (the combiner), so the shuffle carries one row per word per task."""
    return tokenize(lines, sep, line_col).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def word_count_combined(lines: DataFrame, sep: str = SPACE, line_col: str = "line") -> DataFrame:
    """The word count with partial counts merged before the shuffle; the same result
    as ``word_count``, whose plan already combines partial counts in each task."""
    return word_count(lines, sep, line_col)


def filter_min_fields(
    lines: DataFrame,
    min_fields: int = 12,
    sep: str = SPACE,
    line_col: str = "line",
) -> DataFrame:
    """Keep lines, unchanged, with at least ``min_fields`` pieces. Map-only."""
    return lines.where(field_count(F.col(line_col), sep) >= min_fields)


def route_by_keyword(
    lines: DataFrame,
    keyword: str,
    line_col: str = "line",
    target: str = "target",
    other: str = "other",
) -> DataFrame:
    """Add ``route``: ``target`` when the line contains ``keyword`` as a literal,
    case-sensitive substring anywhere, else ``other``."""
    return lines.withColumn(
        "route", F.when(F.col(line_col).contains(keyword), F.lit(target)).otherwise(F.lit(other))
    )
