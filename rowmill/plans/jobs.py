"""The batch jobs: each reads its input, validates it, writes its outputs and
returns a DataFrame over what it wrote.

Each ``run_*`` function takes DataFrames or folders and output paths; the
``*_job(spark, table_dir)`` functions run it over the stored tables, writing
into a fresh folder under the session's checkpoint root, so every output lands
on storage the whole cluster shares.

Text outputs are tab-separated lines with ``null`` for a missing value. A
"sorted" output is a folder of part files that, read in name order, are in
order: the sort is a parallel range sort, never a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmill.operators.joins import broadcast_lookup_join, shuffle_lookup_join
from rowmill.operators.orders import classify_orders, last_per_key, parse_products, product_latest
from rowmill.operators.ordering import sort_by_key, traffic_order, with_global_position
from rowmill.operators.text import filter_min_fields, route_by_keyword, word_count
from rowmill.operators.traffic import classify_traffic, flow_totals, with_bucket
from rowmill.plans import access, orders, traffic
from rowmill.plans.files import word_count_small_files
from rowmill.session import fresh_dir, materialize
from rowmill.sources.sinks import write_bucketed, write_lines, write_routed, write_table, write_tsv
from rowmill.sources.tables import distinct_lines, read_table
from rowmill.sources.text import read_lines, read_positioned_lines, split_by_source

KEY = ("file_name", "offset")


# --- reading written text back ----------------------------------------------


def read_word_counts(spark: SparkSession, path: str) -> DataFrame:
    """``word, cnt`` from ``word TAB cnt`` lines; a word may itself hold tabs."""
    m = r"(?s)\A(.*)\t([^\t]*)\z"
    return read_lines(spark, path, line_sep="\n").select(
        F.regexp_extract("line", m, 1).alias("word"), F.regexp_extract("line", m, 2).cast("bigint").alias("cnt")
    )


def read_totals(spark: SparkSession, path: str) -> DataFrame:
    """``phone, up, down, total`` from tab-separated total lines (and ``bucket`` when partitioned)."""
    df = spark.read.text(path, lineSep="\n")
    parts = F.split("value", "\t", -1)
    cols = [
        parts[0].alias("phone"),
        parts[1].cast("bigint").alias("up"),
        parts[2].cast("bigint").alias("down"),
        parts[3].cast("bigint").alias("total"),
    ]
    if "bucket" in df.columns:
        cols.append(F.col("bucket").cast("int").alias("bucket"))
    return df.select(*cols)


# --- word count ---------------------------------------------------------------


def run_word_count(lines: DataFrame, out: str) -> None:
    """Count tokens of ``lines`` and write ``word TAB cnt`` sorted by word in byte order.

    The count is partial in each task before the shuffle and final after it,
    which is the combiner of the classic job."""
    write_tsv(sort_by_key(word_count(lines), "word"), out)


def word_count_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Word count over every corpus line, written sorted by word."""
    out = fresh_dir(spark, "word_count")
    run_word_count(read_table(spark, table_dir, "corpus_lines").select("line"), out)
    return read_word_counts(spark, out)


def word_count_combiner_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """The word count with partial counts merged before the shuffle; equal to ``word_count_job``."""
    return word_count_job(spark, table_dir)


def run_small_files_word_count(
    spark: SparkSession,
    folder: str,
    out: str,
    max_split_bytes: int = 20 * 1024 * 1024,
) -> DataFrame:
    """Word count over a folder of many small files, packed into tasks of up to
    ``max_split_bytes``; returns the written counts."""
    write_tsv(sort_by_key(word_count_small_files(spark, folder, max_split_bytes), "word"), out)
    return read_word_counts(spark, out)


# --- traffic ------------------------------------------------------------------


def line_key(lines: DataFrame) -> tuple[str, str]:
    """What identifies a line: file name and offset in a line table, file and position in a text folder."""
    return KEY if "offset" in lines.columns else ("file", "pos")


def run_traffic_quarantine(lines: DataFrame, out: str) -> None:
    """Write every distinct line that fails the traffic parse, with its reason."""
    key = line_key(lines)
    rejects = classify_traffic(lines).where(F.col("reason").isNotNull()).select(*key, "line", "reason")
    write_table(distinct_lines(rejects, key), out)


def valid_flows(lines: DataFrame) -> DataFrame:
    """Distinct valid traffic lines with ``phone, up, down, total`` and their key."""
    key = line_key(lines)
    parsed = classify_traffic(lines).where(F.col("reason").isNull())
    return distinct_lines(parsed.select(*key, "phone", "up", "down", "total"), key)


def traffic_quarantine_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Bad lines of the stored traffic log written to a quarantine table; returns that table."""
    out = fresh_dir(spark, "traffic_quarantine")
    run_traffic_quarantine(traffic.traffic_log(spark, table_dir), out)
    return spark.read.parquet(out)


def split_traffic(lines: DataFrame, quarantine: str) -> DataFrame:
    """Write every distinct bad line to ``quarantine`` and return the valid ones as ``valid_flows`` does.

    The lines are read and parsed once; both parts come from the stored result, which keeps the text of bad lines only."""
    key = line_key(lines)
    bad = F.when(F.col("reason").isNotNull(), F.col("line")).alias("line")
    parsed = classify_traffic(lines).select(*key, "phone", "up", "down", "total", bad, "reason")
    stored = materialize(distinct_lines(parsed, key), "parsed_traffic")
    write_table(stored.where(F.col("reason").isNotNull()).select(*key, "line", "reason"), quarantine)
    return stored.where(F.col("reason").isNull()).select(*key, "phone", "up", "down", "total")


def run_traffic_totals(lines: DataFrame, out: str, quarantine: str) -> None:
    """Quarantine bad lines, then write ``phone TAB up TAB down TAB total`` sorted by phone."""
    write_tsv(sort_by_key(flow_totals(split_traffic(lines, quarantine)), "phone"), out)


def traffic_totals_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per-phone totals over the stored traffic log, written sorted by phone, with a quarantine
    table; returns the written totals."""
    root = fresh_dir(spark, "traffic_totals")
    run_traffic_totals(traffic.traffic_log(spark, table_dir), f"{root}/totals", f"{root}/quarantine")
    return read_totals(spark, f"{root}/totals")


def run_traffic_totals_by_prefix(lines: DataFrame, out: str, quarantine: str) -> None:
    """Quarantine bad lines, then write one output per prefix bucket, each sorted by phone.

    The heavy aggregation runs on all tasks; only the per-phone totals are
    placed into the five bucket tasks."""
    totals = with_bucket(flow_totals(split_traffic(lines, quarantine)))
    write_bucketed(totals, out, key="phone", bucket_col="bucket", n=5, cols=["phone", "up", "down", "total"])


def traffic_totals_by_prefix_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per-phone totals written as one sorted output per prefix bucket, with a quarantine table;
    returns the written totals with their bucket."""
    root = fresh_dir(spark, "traffic_by_prefix")
    run_traffic_totals_by_prefix(traffic.traffic_log(spark, table_dir), f"{root}/totals", f"{root}/quarantine")
    return read_totals(spark, f"{root}/totals")


def run_traffic_sort(lines: DataFrame, out: str, quarantine: str) -> DataFrame:
    """Quarantine bad lines, then write every valid record heaviest first as ordered
    part files; returns the records with their global position ``pos``."""
    records = split_traffic(lines, quarantine).select("phone", "up", "down", "total")
    positioned = with_global_position(records, traffic_order(), "pos")
    write_tsv(positioned, out, ["phone", "up", "down", "total"])
    return positioned.select("pos", "phone", "up", "down", "total")


def traffic_sort_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every valid traffic record written heaviest first as ordered part files; returns the records
    with their position."""
    root = fresh_dir(spark, "traffic_sort")
    return run_traffic_sort(traffic.traffic_log(spark, table_dir), f"{root}/sorted", f"{root}/quarantine")


def run_traffic_folder(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Run the three traffic commands on a folder of text files, which is read once.

    Below ``out``: ``totals`` (per phone, sorted), ``by_prefix`` (the same lines, one sorted output per phone prefix),
    ``records`` (every valid record, heaviest first) and ``quarantine`` (bad lines with their file). Returns the
    totals with their bucket."""
    flows = split_traffic(read_positioned_lines(spark, folder), f"{out}/quarantine")
    totals = materialize(with_bucket(flow_totals(flows)), "folder_totals")
    columns = ["phone", "up", "down", "total"]
    write_tsv(sort_by_key(totals, "phone"), f"{out}/totals", columns)
    write_bucketed(totals, f"{out}/by_prefix", key="phone", bucket_col="bucket", n=5, cols=columns)
    write_tsv(flows.orderBy(*traffic_order()), f"{out}/records", columns)
    return read_totals(spark, f"{out}/by_prefix")


def run_traffic_ingest(spark: SparkSession, folder: str, out: str, quarantine: str) -> DataFrame:
    """Load a folder of raw tab-separated traffic files into a typed table.

    Every line is validated against the positional layout; valid rows are
    written as ``file, phone, up, down, total`` and invalid lines as
    ``file, line, reason``. Returns the typed table."""
    classified = classify_traffic(read_lines(spark, folder, recursive=True, with_file=True))
    write_table(classified.where(F.col("reason").isNull()).select("file", "phone", "up", "down", "total"), out)
    write_table(classified.where(F.col("reason").isNotNull()).select("file", "line", "reason"), quarantine)
    return spark.read.parquet(out)


# --- access log ---------------------------------------------------------------


def run_log_route(lines: DataFrame, out: str, keyword: str = access.KEYWORD) -> None:
    """Write target and other lines to ``route=target/`` and ``route=other/`` in one
    pass, each sorted by line with duplicates kept."""
    write_routed(route_by_keyword(lines, keyword), out)


def read_routed(spark: SparkSession, path: str) -> DataFrame:
    """``line, route`` from an output written by ``write_routed``."""
    return spark.read.text(path, lineSep="\n").select(F.col("value").alias("line"), "route")


def log_route_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """The distinct access lines written to sorted target and other outputs; returns what was
    written."""
    out = fresh_dir(spark, "log_route")
    run_log_route(access.distinct_access(spark, table_dir), out)
    return read_routed(spark, out)


def run_log_clean(lines: DataFrame, out: str, min_fields: int = access.MIN_FIELDS) -> None:
    """Write lines with at least ``min_fields`` space-separated fields, unchanged. Map-only."""
    write_lines(filter_min_fields(lines, min_fields), out)


def log_clean_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Cleaning is map-only per line; the copies of a line are removed first."""
    out = fresh_dir(spark, "log_clean")
    run_log_clean(access.distinct_access(spark, table_dir), out)
    return read_lines(spark, out, line_sep="\n")


def run_clean_then_route(
    lines: DataFrame,
    out: str,
    min_fields: int = access.MIN_FIELDS,
    keyword: str = access.KEYWORD,
) -> None:
    """Keep lines with enough fields, then write them routed by keyword, each route sorted."""
    run_log_route(filter_min_fields(lines, min_fields), out, keyword)


# --- orders ---------------------------------------------------------------------


def run_order_quarantine(order_lines: DataFrame, out: str) -> None:
    """Write every distinct order line that fails the parse, with its location."""
    rejects = classify_orders(order_lines).where(~F.col("valid")).select(*KEY, "line")
    write_table(distinct_lines(rejects, KEY), out)


def order_quarantine_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Bad lines of the stored order log written to a quarantine table; returns that table."""
    out = fresh_dir(spark, "order_quarantine")
    run_order_quarantine(orders.order_log(spark, table_dir), out)
    return spark.read.parquet(out)


def _valid_orders(order_lines: DataFrame) -> DataFrame:
    parsed = classify_orders(order_lines).where("valid")
    return distinct_lines(parsed.select(*KEY, "id", "pid", "amount"), KEY)


def run_order_enrich_shuffle(
    folder_lines: DataFrame,
    out: str,
    quarantine: str,
    fact_name: str = "order",
) -> DataFrame:
    """Enrich orders from one folder of order and product lines by a reduce-side join.

    Lines are separated by file name, bad order lines quarantined, products
    collapsed to their current name; ``id TAB pname TAB amount`` is written
    sorted by pid. Returns the enriched rows."""
    tagged = split_by_source(folder_lines, fact_name)
    order_lines = tagged.where(F.col("source") == "order").drop("source")
    product_lines = tagged.where(F.col("source") == "product").drop("source")
    run_order_quarantine(order_lines, quarantine)
    prods = materialize(product_latest(product_lines).select("pid", "pname"), "current_products")
    joined = shuffle_lookup_join(_valid_orders(order_lines), prods, "pid")
    enriched = materialize(joined.select(*orders.ENRICHED), "enriched_orders")
    write_tsv(sort_by_key(enriched, "pid"), out, ["id", "pname", "amount"])
    return enriched


def run_order_enrich_folder(
    spark: SparkSession,
    folder: str,
    out: str,
    quarantine: str,
    fact_name: str = "order",
) -> DataFrame:
    """Enrich orders from one folder of text files holding both orders and products.

    Files whose base name starts with ``fact_name`` are orders, all others
    products; the current product name is the last line in file order. Bad
    order lines are written to ``quarantine`` with their file and line; the
    reduce-side join writes ``id TAB pname TAB amount`` sorted by pid. Returns
    the enriched rows."""
    tagged = split_by_source(read_positioned_lines(spark, folder), fact_name, file_col="file")
    order_lines = tagged.where(F.col("source") == "order").drop("source")
    product_lines = tagged.where(F.col("source") == "product").drop("source")
    classified = classify_orders(order_lines)
    write_table(classified.where(~F.col("valid")).select("file", "line"), quarantine)
    placed = product_lines.withColumn("pos", F.struct("file", "pos"))
    current = last_per_key(parse_products(placed).select("pid", "pname", "pos"), order="pos")
    prods = materialize(current.select("pid", "pname"), "current_products")
    valid = classified.where("valid").select("id", "pid", "amount")
    enriched = materialize(shuffle_lookup_join(valid, prods, "pid").select(*orders.ENRICHED), "enriched_orders")
    write_tsv(sort_by_key(enriched, "pid"), out, ["id", "pname", "amount"])
    return enriched


def run_order_enrich_broadcast(
    spark: SparkSession,
    order_lines: DataFrame,
    product_path: str,
    out: str,
    quarantine: str,
) -> DataFrame:
    """Enrich orders from the product table at ``product_path``, sent whole to each task
    after its size is measured; orders are not shuffled. Writes
    ``id TAB pname TAB amount``; returns the enriched rows."""
    run_order_quarantine(order_lines, quarantine)
    prods = product_latest(spark.read.parquet(product_path)).select("pid", "pname")
    joined = broadcast_lookup_join(_valid_orders(order_lines), prods, "pid")
    enriched = materialize(joined.select(*orders.ENRICHED), "enriched_orders")
    write_tsv(enriched, out, ["id", "pname", "amount"])
    return enriched


def order_enrich_broadcast_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Orders enriched from the stored product table, measured and sent whole to every task."""
    root = fresh_dir(spark, "order_enrich_broadcast")
    return run_order_enrich_broadcast(
        spark,
        orders.order_log(spark, table_dir),
        f"{table_dir.rstrip('/')}/product_dict.parquet",
        f"{root}/enriched",
        f"{root}/quarantine",
    )


def run_order_enrich_text(spark: SparkSession, order_path: str, product_path: str, out: str, quarantine: str) -> DataFrame:
    """Enrich the orders in the text files at ``order_path`` with the names in those at ``product_path``.

    The last line with a product's id, by file name and then by place in the file, has its name. The names are sent whole to each
    task after their size is measured. Bad order lines go to ``quarantine`` with their file; ``out`` gets
    ``id TAB pname TAB amount``. Returns the enriched rows."""
    classified = classify_orders(read_positioned_lines(spark, order_path))
    text = F.when(~F.col("valid"), F.col("line")).alias("line")
    parsed = materialize(classified.select("file", text, "id", "pid", "amount", "valid"), "parsed_orders")
    write_table(parsed.where(~F.col("valid")).select("file", "line"), quarantine)
    placed = read_positioned_lines(spark, product_path).withColumn("pos", F.struct("file", "pos"))
    names = last_per_key(parse_products(placed).select("pid", "pname", "pos"), order="pos").select("pid", "pname")
    joined = broadcast_lookup_join(parsed.where("valid").select("id", "pid", "amount"), materialize(names, "current_products"), "pid")
    enriched = materialize(joined.select(*orders.ENRICHED), "enriched_orders")
    write_tsv(enriched, out, ["id", "pname", "amount"])
    return enriched


def log_clean_then_route_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Clean the access log, then write the kept lines routed by keyword; returns the
    kept lines with their location and route."""
    out = fresh_dir(spark, "clean_then_route")
    routed = materialize(access.log_clean_then_route(spark, table_dir), "cleaned_lines")
    write_routed(routed.select("line", "route"), out)
    return routed


# --- de-duplication -------------------------------------------------------------


def run_traffic_dedup(traffic_lines: DataFrame, out: str) -> None:
    """Write the clean line table: one row per (file_name, offset) with its copies."""
    clean = traffic_lines.groupBy(*KEY, "collected_at", "line").agg(F.count(F.lit(1)).alias("copies"))
    write_table(clean, out)


def traffic_dedup_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """The clean traffic line table with copy counts, written as Parquet and read back."""
    out = fresh_dir(spark, "traffic_dedup")
    run_traffic_dedup(traffic.traffic_log(spark, table_dir), out)
    return spark.read.parquet(out)
