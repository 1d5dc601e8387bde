"""Field splitting and strict number parsing as Spark column expressions.

All expressions here are built-in Catalyst expressions, so they run inside
whole-stage code generation with no Python in the data path.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefixes that select buckets 0..3; every other phone (and any phone shorter
# than three characters) falls into bucket 4.
DEFAULT_PREFIXES = ("136", "137", "138", "139")

# An ASCII integer with an optional sign and nothing else: no spaces, no
# decimal point, no fullwidth digits. \A and \z anchor the whole string.
_STRICT_INTEGER = r"\A[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fields(line: Column | str, sep: str) -> Column:
    """Split ``line`` at every single character ``sep``, dropping trailing empty pieces.

    This is the split rule of line-oriented tools that cut a record at a
    separator: inner and leading empty pieces are kept, trailing ones are
    dropped, an empty line gives one empty piece and a line made only of
    separators gives none. Spark's ``split`` keeps trailing empty pieces, so
    the trailing separators are trimmed first.
    """
    if len(sep) != 1:
        raise ValueError("sep must be a single character")
    line = _col(line)
    trimmed = F.rtrim(line, F.lit(sep))
    return (
        F.when(line == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, re.escape(sep), -1))
    )


def field_count(line: Column | str, sep: str) -> Column:
    """Number of pieces of ``fields(line, sep)``, without building the array.

    After trailing separators are trimmed, every remaining separator starts a
    new piece; an empty line has one piece, a line of only separators none.
    """
    line = _col(line)
    trimmed = F.rtrim(line, F.lit(sep))
    seps = F.length(trimmed) - F.length(F.replace(trimmed, F.lit(sep), F.lit("")))
    return (
        F.when(line == F.lit(""), F.lit(1))
        .when(trimmed == F.lit(""), F.lit(0))
        .otherwise(seps + F.lit(1))
        .cast("int")
    )


def field_at(line: Column | str, sep: str, index: int) -> Column:
    """Piece ``index`` of ``fields(line, sep)`` (1-based; negative counts from the
    end), or NULL when the line has fewer pieces.

    Cuts the UTF-8 bytes with ``substring_index`` instead of splitting the
    whole line into an array, so picking a few fields of a long line copies
    only those fields.
    """
    if index == 0:
        raise ValueError("index is 1-based")
    line = _col(line)
    trimmed = F.rtrim(line, F.lit(sep))
    if index > 0:
        piece = F.substring_index(F.substring_index(trimmed, sep, index), sep, -1)
    else:
        piece = F.substring_index(F.substring_index(trimmed, sep, index), sep, 1)
    return F.when(field_count(line, sep) >= abs(index), piece)


def with_fields(df, line_col: str, sep: str, name: str = "_f"):
    """Add column ``name`` holding ``fields(line_col, sep)``, computed once per row.

    The array comes out of a one-element generator. Filters on values taken
    from it cannot be pushed below a generator, so the optimizer never copies
    the split into a filter; every parser splits each line exactly once.
    """
    return df.select("*", F.explode(F.array(fields(F.col(line_col), sep))).alias(name))


def is_strict_integer(s: Column | str, bits: int = 64) -> Column:
    """True when ``s`` is an ASCII integer with optional sign that fits in ``bits``."""
    s = _col(s)
    target = {64: "bigint", 32: "int"}[bits]
    return F.coalesce(s.rlike(_STRICT_INTEGER) & s.try_cast(target).isNotNull(), F.lit(False))


def strict_long(s: Column | str) -> Column:
    """``s`` as BIGINT when it is a strict 64-bit integer, else NULL."""
    s = _col(s)
    return F.when(is_strict_integer(s, 64), s.try_cast("bigint"))


def strict_int(s: Column | str) -> Column:
    """``s`` as INT when it is a strict 32-bit integer, else NULL."""
    s = _col(s)
    return F.when(is_strict_integer(s, 32), s.try_cast("int"))


def prefix_bucket(col: Column | str, prefixes: tuple[str, ...] = DEFAULT_PREFIXES) -> Column:
    """Bucket number of ``col`` by its leading characters: the index of the first
    matching prefix, or ``len(prefixes)`` when none matches."""
    col = _col(col)
    expr = None
    for i, p in enumerate(prefixes):
        cond = col.startswith(p)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.otherwise(F.lit(len(prefixes))).cast("int")
