"""Line deduplication by site-relative frequency.

A line that a large part of a site's pages share is boilerplate: navigation,
banners, footers. For each site, the pages that contain a line are counted and
divided by the site's number of pages. A line is dropped from that site's pages when
the lower confidence bound of this share exceeds ``MAX_SHARE``, and stays everywhere else.
The bound is one rule for sites of every size: the fewer pages a site has, the larger the
share of them that must agree (3 of 6, 4 of 10, 20 of 100), without a jump at any size.

Pages of a site with equal lines count as one page, so a page that is stored many
times does not turn its own text into boilerplate, and a line on fewer than
``LEAST_PAGES`` pages is never dropped, since two pages may share their text by chance.
Blank lines do not count and are kept.
Pages without a site form a site of their own; null texts stay null.

Lines travel as 64-bit hashes. At most ``lines per page / MAX_SHARE`` lines of a
site can exceed the ratio, so the list per site that is joined back is short.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmill.session import materialize
from rowmill.sources.tables import read_table

MAX_SHARE = 0.1
LEAST_PAGES = 3
# A source gathers many sites, so the boilerplate of each is a smaller part of its documents.
SOURCE_SHARE = 0.05
# Standard errors between the measured share and its lower bound.
CERTAINTY = 3.0

_HIDDEN = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->"
_BREAKS = (
    r"(?i)</?(?:address|article|aside|blockquote|body|br|dd|div|dl|dt|figure|footer|form|h[1-6]|head|header|hr|html"
    r"|li|main|nav|ol|p|pre|section|table|td|th|title|tr|ul)\b[^>]*>"
)


def html_text(html: Column) -> Column:
    """The visible text of a page, one line for each block element."""
    text = F.regexp_replace(html, F.lit(_HIDDEN), F.lit(""))
    text = F.regexp_replace(text, F.lit(_BREAKS), F.lit("\n"))
    return F.regexp_replace(F.regexp_replace(text, F.lit(r"<[^>]*>"), F.lit("")), F.lit(r"\s*\n\s*"), F.lit("\n"))


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def least_share(count: Column, total: Column, certainty: float = CERTAINTY) -> Column:
    """The lower bound of a share measured as ``count`` of ``total`` (Wilson's score interval)."""
    share, square = count / total, F.lit(certainty**2)
    spread = F.lit(certainty) * F.sqrt(share * (1 - share) / total + square / (4 * total * total))
    return (share + square / (2 * total) - spread) / (1 + square / total)


def site_boilerplate(pages: DataFrame, max_share: float = MAX_SHARE, least_pages: int = LEAST_PAGES) -> DataFrame:
    """``site, common``: the hashes of the lines that exceed the ratio on each site.

    ``pages`` has ``site`` and ``text``.
    """
    lines = F.filter(F.split("text", "\n", -1), lambda line: F.trim(line) != "")
    keys = pages.select("site", F.transform(lines, _line_key).alias("keys")).select(
        "site", F.xxhash64("keys").alias("page"), F.array_distinct("keys").alias("keys")
    )
    # One row with a null key stands for the page itself, so one pass counts both.
    marked = F.explode(F.concat(F.array(F.lit(None).cast("long")), F.coalesce("keys", F.array().cast("array<long>"))))
    counts = materialize(
        keys.select("site", "page", marked.alias("key")).distinct().groupBy("site", "key").agg(F.count(F.lit(1)).alias("pages"))
        .where((F.col("pages") >= least_pages) | F.col("key").isNull()),
        "line_counts",
    )
    totals = counts.where(F.col("key").isNull()).select("site", F.col("pages").alias("total"))
    common = counts.where(F.col("key").isNotNull())
    found = common.join(totals, common["site"].eqNullSafe(totals["site"])).where(
        least_share(F.col("pages").cast("double"), F.col("total").cast("double")) > max_share
    )
    return materialize(found.groupBy(common["site"]).agg(F.collect_set("key").alias("common")), "boilerplate")


def drop_boilerplate(pages: DataFrame, boilerplate: DataFrame) -> DataFrame:
    """``pages`` with the site's common lines taken out of ``text``, and ``n_dropped``."""
    joined = pages.join(boilerplate, pages["site"].eqNullSafe(boilerplate["site"]), "left").select(
        *[pages[c] for c in pages.columns if c != "text"], pages["text"].alias("whole"), "common"
    )
    lines = F.split("whole", "\n", -1)
    kept = F.filter(lines, lambda line: (F.trim(line) == "") | ~F.array_contains("common", _line_key(line)))
    cleaned = joined.withColumn("left", F.when(F.col("common").isNotNull(), kept))
    return cleaned.select(
        *[c for c in pages.columns if c != "text"],
        F.when(F.col("left").isNull(), F.col("whole")).otherwise(F.array_join("left", "\n")).alias("text"),
        F.coalesce(F.size(lines) - F.size("left"), F.lit(0)).alias("n_dropped"),
    )


def drop_common_lines(docs: DataFrame, max_share: float = SOURCE_SHARE) -> DataFrame:
    """``docs`` without the boilerplate lines of their ``source``; ``n_chars`` follows the text."""
    pages = docs.select(F.struct("*").alias("record"), F.col("source").cast("string").alias("site"), "text")
    cleaned = drop_boilerplate(pages, site_boilerplate(pages.select("site", "text"), max_share))
    changed = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return cleaned.select(
        *[changed[c].alias(c) if c in changed else F.col("record")[c].alias(c) for c in docs.columns]
    )


def clean_pages(spark: SparkSession, table_dir: str) -> DataFrame:
    """The visible text of every web page without the lines that its host repeats on many pages."""
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    pages = read_table(spark, table_dir, "pages").select("page_id", host.alias("site"), html_text(F.col("html")).alias("text"))
    return drop_boilerplate(pages, site_boilerplate(pages.select("site", "text"))).select(
        "page_id", F.col("site").alias("host"), "text", "n_dropped"
    )
