"""The streaming jobs. Each ``start_*`` function takes a streaming DataFrame of
lines and folders for its checkpoint and outputs, and returns the started query.

Streams run with the ``availableNow`` trigger by default: everything that has
arrived is processed in micro-batches and the query stops; started again with
the same checkpoint, it processes only what arrived since. With ``once=False``
the query keeps running and picks up new files as they arrive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowmill.operators.joins import broadcast_lookup_join
from rowmill.operators.orders import classify_orders, product_latest
from rowmill.operators.text import filter_min_fields, route_by_keyword, word_count
from rowmill.operators.traffic import classify_traffic, flow_totals, with_hour
from rowmill.streaming.sinks import changelog_writer, use_rocksdb_state, write_batch

KEY = ["file_name", "offset"]


def _trigger(writer, once: bool):
    """``availableNow`` when ``once``; otherwise Spark's default trigger, which starts
    the next micro-batch as soon as the previous one is done and data is there."""
    return writer.trigger(availableNow=True) if once else writer


def distinct_stream_lines(lines: DataFrame, horizon: str | None = None) -> DataFrame:
    """Drop repeated deliveries of a line, in any batch, with the state store.

    Without ``horizon`` every (file_name, offset) seen is kept in state, so a
    copy arriving at any later time is still recognised and results are
    exact; state grows with the distinct lines. With ``horizon`` (for example
    ``"3 days"``) state is bounded by a watermark on ``collected_at``: copies
    arriving within the horizon are dropped, and lines older than the
    watermark are dropped as late."""
    if horizon is None:
        return lines.dropDuplicates(KEY)
    return lines.withWatermark("collected_at", horizon).dropDuplicatesWithinWatermark(KEY)


def _valid_traffic(lines: DataFrame, horizon: str | None = None) -> DataFrame:
    return classify_traffic(distinct_stream_lines(lines, horizon))


def start_traffic_totals(
    lines: DataFrame, checkpoint: str, out: str, once: bool = True, horizon: str | None = None
) -> StreamingQuery:
    """Running per-phone totals. A line delivered again in any batch counts once."""
    use_rocksdb_state(lines.sparkSession)
    valid = _valid_traffic(lines, horizon).where(F.col("reason").isNull())
    totals = flow_totals(valid.select("phone", "up", "down"))
    writer = totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(
        changelog_writer(out)
    )
    return _trigger(writer, once).start()


def start_traffic_quarantine(
    lines: DataFrame, checkpoint: str, out: str, once: bool = True, horizon: str | None = None
) -> StreamingQuery:
    """Append every distinct line that fails the traffic parse to a quarantine table."""
    use_rocksdb_state(lines.sparkSession)
    bad = _valid_traffic(lines, horizon).where(F.col("reason").isNotNull()).select(*KEY, "line", "reason")
    writer = bad.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", out)
    return _trigger(writer, once).start()


def start_traffic_hourly(
    lines: DataFrame, checkpoint: str, out: str, once: bool = True, horizon: str | None = None
) -> StreamingQuery:
    """Per-phone hourly totals; a late line updates its hour whenever it arrives."""
    use_rocksdb_state(lines.sparkSession)
    valid = with_hour(_valid_traffic(lines, horizon).where(F.col("reason").isNull()))
    hourly = flow_totals(valid.select("phone", "hour", "up", "down"), ("phone", "hour"), records=True)
    writer = hourly.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(
        changelog_writer(out)
    )
    return _trigger(writer, once).start()


def start_traffic_watermarked(
    lines: DataFrame, checkpoint: str, out: str, lateness: str = "6 hours", once: bool = True
) -> StreamingQuery:
    """Hourly per-phone totals, each hour closed once the watermark passes its end
    plus ``lateness``; lines arriving after that are dropped.

    Closed hours are appended once; de-duplication state is bounded by the
    same watermark, so state stays proportional to the open hours."""
    use_rocksdb_state(lines.sparkSession)
    marked = lines.withWatermark("collected_at", lateness).dropDuplicatesWithinWatermark(KEY)
    valid = classify_traffic(marked).where(F.col("reason").isNull())
    hourly = valid.groupBy("phone", F.window("collected_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("records"), F.sum("up").alias("up"), F.sum("down").alias("down")
    )
    result = hourly.select(
        "phone", F.col("w.start").alias("hour"), "records", "up", "down", (F.col("up") + F.col("down")).alias("total")
    )
    writer = (
        result.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", out)
    )
    return _trigger(writer, once).start()


def start_traffic_dedup(
    lines: DataFrame, checkpoint: str, out: str, once: bool = True, horizon: str | None = None
) -> StreamingQuery:
    """Append each distinct line to the clean table once, whatever batch delivers its copies."""
    use_rocksdb_state(lines.sparkSession)
    clean = distinct_stream_lines(lines, horizon).select(*KEY, "collected_at", "line")
    writer = clean.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", out)
    return _trigger(writer, once).start()


def start_log_route(
    lines: DataFrame,
    checkpoint: str,
    out: str,
    keyword: str,
    once: bool = True,
) -> StreamingQuery:
    """Append each distinct access line to ``route=target/`` or ``route=other/``."""
    use_rocksdb_state(lines.sparkSession)
    routed = route_by_keyword(lines.dropDuplicates(KEY), keyword).select("line", "route")
    writer = (
        routed.writeStream.format("parquet")
        .partitionBy("route")
        .option("checkpointLocation", checkpoint)
        .option("path", out)
    )
    return _trigger(writer, once).start()


def start_log_clean(
    lines: DataFrame,
    checkpoint: str,
    out: str,
    min_fields: int = 12,
    once: bool = True,
) -> StreamingQuery:
    """Append each distinct access line with at least ``min_fields`` fields, unchanged."""
    use_rocksdb_state(lines.sparkSession)
    kept = filter_min_fields(lines, min_fields).dropDuplicates(KEY).select("line")
    writer = kept.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", out)
    return _trigger(writer, once).start()


def start_word_count(lines: DataFrame, checkpoint: str, out: str, once: bool = True) -> StreamingQuery:
    """Running word counts over streamed lines (each line arrives once)."""
    use_rocksdb_state(lines.sparkSession)
    counts = word_count(lines)
    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(
        changelog_writer(out)
    )
    return _trigger(writer, once).start()


def start_order_enrich(
    spark: SparkSession,
    order_lines: DataFrame,
    read_products: Callable[[], DataFrame],
    checkpoint: str,
    out: str,
    quarantine: str,
    once: bool = True,
) -> StreamingQuery:
    """Enrich streamed orders from the product dictionary as they arrive.

    Repeated deliveries are dropped with the state store; each micro-batch's
    valid orders are joined to the current products and its bad lines go to
    the quarantine table, both written per batch so a replay overwrites its
    earlier attempt. ``read_products`` gives the product lines; it is called for each
    micro-batch, so new product files count from then on, and the products are
    measured before they are broadcast or, when too large, joined by shuffle."""
    use_rocksdb_state(spark)
    classified = classify_orders(order_lines.dropDuplicates(KEY))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            products = product_latest(read_products()).select("pid", "pname")
            joined = broadcast_lookup_join(batch.where("valid").select("id", "pid", "amount"), products, "pid")
            write_batch(joined.select("id", "pid", "pname", "amount"), out, batch_id)
            write_batch(batch.where(~F.col("valid")).select(*KEY, "line"), quarantine, batch_id)
        finally:
            batch.unpersist()

    writer = classified.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(writer, once).start()
