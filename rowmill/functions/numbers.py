"""Overflow-checked integer arithmetic.

Sums and additions of traffic counters must fail loudly beyond 64 bits,
whatever the session's ANSI setting: a value that does not fit becomes NULL, and
``raise_error`` turns that NULL into a job failure. Buffers have a fixed
width, so aggregation stays a hash aggregate with partial sums.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _fail(what: str) -> Column:
    return F.raise_error(F.lit(f"{what} is beyond 64 bits"))


def checked_sum(col: str, what: str | None = None) -> Column:
    """Sum of a non-NULL BIGINT column; the job fails when it overflows.

    The sum is kept wider than 64 bits until the end, so only its final value
    counts, in whatever order the rows are added.
    """
    total = F.sum(F.col(col).cast("decimal(19,0)")).try_cast("bigint")
    return F.coalesce(total, F.when(F.count(F.lit(1)) > 0, _fail(f"sum of {what or col}")))


def checked_add(a: Column | str, b: Column | str, what: str = "total") -> Column:
    """``a + b`` for non-NULL BIGINTs; the job fails when it overflows."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    return F.when(a.isNull() | b.isNull(), F.lit(None).cast("bigint")).otherwise(
        F.coalesce(F.try_add(a, b), _fail(what))
    )
