"""Column expressions shared by the parsers and operators."""

from rowmill.functions.text import (
    field_at,
    field_count,
    fields,
    is_strict_integer,
    prefix_bucket,
    strict_int,
    strict_long,
    with_fields,
)

__all__ = [
    "field_at",
    "field_count",
    "fields",
    "is_strict_integer",
    "prefix_bucket",
    "strict_int",
    "strict_long",
    "with_fields",
]
