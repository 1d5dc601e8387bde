"""Queries over order and product lines: parsing, quarantine, enrichment joins
and order reports.

An order line is valid with 3+ tab fields whose 3rd is a strict 32-bit
integer. Products are collapsed to their current name per id (the last line
in file order) before any join, so every join keeps one row per order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmill.operators.joins import broadcast_lookup_join, shuffle_lookup_join, skew_aware_lookup_join
from rowmill.operators.orders import order_rejects, parse_orders, parse_products, product_latest
from rowmill.sources.tables import distinct_lines, read_table
from rowmill.sources.text import split_by_source

KEY = ("file_name", "offset")
ENRICHED = ("id", "pid", "pname", "amount")


def order_log(spark: SparkSession, table_dir: str) -> DataFrame:
    """The order line table of ``table_dir``."""
    return read_table(spark, table_dir, "order_log")


def product_dict(spark: SparkSession, table_dir: str) -> DataFrame:
    """The product dictionary line table of ``table_dir``."""
    return read_table(spark, table_dir, "product_dict")


def valid_orders(spark: SparkSession, table_dir: str) -> DataFrame:
    """Distinct valid order lines: file_name, offset, id, pid, amount."""
    return distinct_lines(parse_orders(order_log(spark, table_dir)).select(*KEY, "id", "pid", "amount"), KEY)


def products(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current ``pid, pname`` per product id."""
    return product_latest(product_dict(spark, table_dir)).select("pid", "pname")


def order_parse(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every valid distinct order line typed as id, pid, amount."""
    return valid_orders(spark, table_dir)


def order_quarantine(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every distinct order line that fails the parse, unchanged."""
    return distinct_lines(order_rejects(order_log(spark, table_dir)).select(*KEY, "line"), KEY)


def product_current(spark: SparkSession, table_dir: str) -> DataFrame:
    """One current name per product id, with the offset of the line it came from."""
    return product_latest(product_dict(spark, table_dir))


def product_renames(spark: SparkSession, table_dir: str) -> DataFrame:
    """Product ids on two or more dictionary lines, with first and current names."""
    lines = parse_products(product_dict(spark, table_dir))
    return (
        lines.groupBy("pid")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("pname").alias("names"),
            F.min_by("pname", "offset").alias("first_name"),
            F.max_by("pname", "offset").alias("last_name"),
        )
        .where(F.col("lines") >= 2)
    )


def split_sources(spark: SparkSession, table_dir: str, fact_name: str = "order") -> DataFrame:
    """The lines of orders and products taken as one folder, each tagged with its source."""
    folder = order_log(spark, table_dir).select(*KEY).unionByName(product_dict(spark, table_dir).select(*KEY))
    return split_by_source(distinct_lines(folder, KEY), fact_name).select(*KEY, "source")


def _folder_inputs(
    spark: SparkSession,
    table_dir: str,
    fact_name: str = "order",
) -> tuple[DataFrame, DataFrame]:
    """Orders and products separated from one folder of lines by file name."""
    folder = split_by_source(
        order_log(spark, table_dir).unionByName(product_dict(spark, table_dir)), fact_name
    )
    facts = folder.where(F.col("source") == "order").drop("source")
    dims = folder.where(F.col("source") == "product").drop("source")
    orders = distinct_lines(parse_orders(facts).select(*KEY, "id", "pid", "amount"), KEY)
    return orders, product_latest(dims).select("pid", "pname")


def order_enrich_shuffle(spark: SparkSession, table_dir: str) -> DataFrame:
    """Orders enriched by a reduce-side join of two inputs read from one folder."""
    orders, prods = _folder_inputs(spark, table_dir)
    return shuffle_lookup_join(orders, prods, "pid").select(*ENRICHED)


def order_enrich_broadcast(spark: SparkSession, table_dir: str) -> DataFrame:
    """Orders enriched from a measured, broadcast product table; orders do not move."""
    return broadcast_lookup_join(valid_orders(spark, table_dir), products(spark, table_dir), "pid").select(*ENRICHED)


def hot_key_order_enrich(spark: SparkSession, table_dir: str) -> DataFrame:
    """Orders enriched by a shuffle join that salts the product ids holding a large share."""
    return skew_aware_lookup_join(valid_orders(spark, table_dir), products(spark, table_dir), "pid").select(*ENRICHED)


def order_amount_by_product(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per ordered pid: current name (or NULL), order count and total amount.

    Orders are aggregated per pid before the join, so the hot product is
    combined inside each task and the join sees one row per pid."""
    per_pid = valid_orders(spark, table_dir).groupBy("pid").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(F.col("amount").cast("bigint")).alias("amount_total")
    )
    return per_pid.join(products(spark, table_dir), "pid", "left").select("pid", "pname", "orders", "amount_total")


def order_misses(spark: SparkSession, table_dir: str) -> DataFrame:
    """Valid orders whose pid names no product."""
    missed = valid_orders(spark, table_dir).join(products(spark, table_dir), "pid", "left_anti")
    return missed.select("id", "pid", "amount")


def unused_products(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current products that no valid order refers to.

    Ordered pids are made distinct first (combined in each task), so a
    product holding a large share of orders is one row per task before the
    anti join."""
    ordered = parse_orders(order_log(spark, table_dir)).select("pid").distinct()
    return products(spark, table_dir).join(ordered, "pid", "left_anti")


def order_amount_by_day(spark: SparkSession, table_dir: str) -> DataFrame:
    """Valid orders and total amount per order file date (``orders/YYYY-MM-DD/...``)."""
    day = F.to_date(F.split_part(F.col("file_name"), F.lit("/"), F.lit(2)), "yyyy-MM-dd")
    return (
        valid_orders(spark, table_dir)
        .withColumn("day", day)
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum(F.col("amount").cast("bigint")).alias("amount_total"))
    )


# --- DuckDB statements of the same results ----------------------------------

_FIELDS_TAB = (
    "CASE WHEN line = '' THEN [''] WHEN rtrim(line, chr(9)) = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim(line, chr(9)), chr(9)) END"
)

# Distinct order lines parsed; the valid ones; the current product names.
ORDER_LINES_SQL = f"""
WITH d AS (SELECT DISTINCT file_name, "offset", line FROM order_log),
f AS (SELECT *, {_FIELDS_TAB} AS p FROM d),
parsed AS (SELECT file_name, "offset", line, p[1] AS id, p[2] AS pid,
  CASE WHEN len(p) >= 3 AND regexp_full_match(p[3], '[+-]?[0-9]+') THEN TRY_CAST(p[3] AS INTEGER) END AS amount
  FROM f),
ok AS (SELECT * FROM parsed WHERE amount IS NOT NULL),
pl AS (SELECT "offset", {_FIELDS_TAB} AS p FROM product_dict),
pr AS (SELECT p[1] AS pid, p[2] AS pname, "offset" FROM pl WHERE len(p) >= 2),
cur AS (SELECT pid, arg_max(pname, "offset") AS pname, max("offset") AS "offset" FROM pr GROUP BY pid)
"""

ORDER_PARSE_SQL = ORDER_LINES_SQL + 'SELECT file_name, "offset", id, pid, amount FROM ok'

ORDER_QUARANTINE_SQL = ORDER_LINES_SQL + 'SELECT file_name, "offset", line FROM parsed WHERE amount IS NULL'

PRODUCT_CURRENT_SQL = ORDER_LINES_SQL + 'SELECT pid, pname, "offset" FROM cur'

PRODUCT_RENAMES_SQL = ORDER_LINES_SQL + """
SELECT pid, count(*) AS lines, count(DISTINCT pname) AS names, arg_min(pname, "offset") AS first_name,
  arg_max(pname, "offset") AS last_name
FROM pr GROUP BY pid HAVING count(*) >= 2
"""

SOURCE_SPLIT_SQL = """
SELECT DISTINCT file_name, "offset",
  CASE WHEN starts_with(regexp_extract(file_name, '[^/]*$'), 'order') THEN 'order' ELSE 'product' END AS source
FROM (SELECT file_name, "offset" FROM order_log UNION ALL SELECT file_name, "offset" FROM product_dict)
"""

ENRICHED_ORDERS_SQL = ORDER_LINES_SQL + """
SELECT ok.id, ok.pid, cur.pname, ok.amount FROM ok LEFT JOIN cur ON ok.pid = cur.pid
"""

AMOUNT_BY_PRODUCT_SQL = ORDER_LINES_SQL + """
SELECT ok.pid, any_value(cur.pname) AS pname, count(*) AS orders, sum(ok.amount)::BIGINT AS amount_total
FROM ok LEFT JOIN cur ON ok.pid = cur.pid GROUP BY ok.pid
"""

ORDER_MISSES_SQL = ORDER_LINES_SQL + """
SELECT id, pid, amount FROM ok WHERE pid NOT IN (SELECT pid FROM cur)
"""

UNUSED_PRODUCTS_SQL = ORDER_LINES_SQL + """
SELECT pid, pname FROM cur WHERE pid NOT IN (SELECT pid FROM ok)
"""

AMOUNT_BY_DAY_SQL = ORDER_LINES_SQL + """
SELECT CAST(split_part(file_name, '/', 2) AS DATE) AS day, count(*) AS orders, sum(amount)::BIGINT AS amount_total
FROM ok GROUP BY 1
"""
