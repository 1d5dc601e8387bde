"""Order and product lines: parsing, quarantine and the current name per product.

Orders are tab-separated ``order id, product id, amount`` with an optional
coupon after; products are ``product id, product name`` with optional extra
fields. Product ids are text: ``17`` and ``00017`` are different products.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmill.functions.text import strict_int, with_fields

TAB = "\t"


def classify_orders(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``id, pid, amount`` and ``valid``: 3+ tab fields with a strict 32-bit amount."""
    split = with_fields(lines, line_col, TAB)
    amount = strict_int(F.try_element_at("_f", F.lit(3)))
    return split.select(
        *lines.columns,
        F.try_element_at("_f", F.lit(1)).alias("id"),
        F.try_element_at("_f", F.lit(2)).alias("pid"),
        amount.alias("amount"),
    ).withColumn("valid", F.col("amount").isNotNull())


def parse_orders(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Valid order lines with ``id, pid`` (text, unchanged) and ``amount INT`` (``007`` is 7)."""
    return classify_orders(lines, line_col).where("valid").drop("valid")


def order_rejects(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Order lines that fail the parse, unchanged."""
    return classify_orders(lines, line_col).where(~F.col("valid")).select(*lines.columns)


def parse_products(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Product lines with 2+ tab fields: ``pid`` and ``pname`` unchanged; other lines skipped."""
    split = with_fields(lines, line_col, TAB)
    return split.where(F.size("_f") >= 2).select(
        *lines.columns,
        F.try_element_at("_f", F.lit(1)).alias("pid"),
        F.try_element_at("_f", F.lit(2)).alias("pname"),
    )


def last_per_key(
    df: DataFrame,
    key: str = "pid",
    order: str = "offset",
    values: Sequence[str] = ("pname",),
) -> DataFrame:
    """One row per ``key``: the values from its row with the greatest ``order``.

    ``max_by`` is a regular aggregate, so it is computed partially before the
    shuffle; row order of the input never matters.
    """
    picked = F.max_by(F.struct(*[F.col(v) for v in values], F.col(order)), F.col(order))
    return df.groupBy(key).agg(picked.alias("_last")).select(
        key, *[F.col(f"_last.{v}").alias(v) for v in values], F.col(f"_last.{order}").alias(order)
    )


def product_latest(products: DataFrame) -> DataFrame:
    """The product dictionary collapsed to the current name per pid (last line in file order)."""
    return last_per_key(parse_products(products).select("pid", "pname", "offset"))
