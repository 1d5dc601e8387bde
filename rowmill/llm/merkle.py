"""Document fingerprints: a Merkle tree over paragraphs and sections.

A text is cut into sections at blank lines and into paragraphs at line ends.
Every paragraph is hashed, a section is the hash of its paragraphs' hashes, and
the root is the hash of the sections' hashes. Equal roots mean equal texts;
where roots differ, following the differing branches leads to the edited
paragraphs without reading the texts again. Paragraphs also keep the hashes of
their clauses, so that texts of a single paragraph still have a graded likeness. Long clauses are cut
further after words chosen by their hash, so the cuts stay in place when other words change.

A null text counts as empty. The tree of a text depends on nothing else, so
repeated rows have equal trees.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowmill.sources.tables import read_table

RANGE_ROWS = 256
MAX_RANGES = 4096
LONG_CLAUSE = 40

_CLAUSE_END = r"[.,;:!?\n。，、；：！？．]\s*"
# A word with the space before it; scripts written without spaces give single characters.
_SPACELESS = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
_WORD = rf"\s*(?:[^\s{_SPACELESS}]{{1,16}}|\S)|\s+"


def clause_pieces(clause: Column) -> Column:
    """The clause, or if it is long its pieces, each ending in a word whose hash is a multiple of 4."""
    words = F.regexp_extract_all(clause, F.lit(_WORD), F.lit(0))
    marked = F.transform(words, lambda w: F.when(F.pmod(F.xxhash64(F.trim(w)), F.lit(4)) == 0, F.concat(w, F.lit("\n"))).otherwise(w))
    return F.when(F.char_length(clause) > LONG_CLAUSE, F.split(F.array_join(marked, ""), "\n")).otherwise(F.array(clause))


def merkle_tree(text: Column) -> Column:
    """``root``, ``sections`` (each with its ``hash`` and ``paragraphs``) and ``clauses`` of a non-null text."""
    paragraphs = lambda section: F.transform(F.split(section, "\n", -1), lambda p: F.sha2(p, 256))
    node = lambda hashes: F.struct(F.sha2(F.array_join(hashes, "|"), 256).alias("hash"), hashes.alias("paragraphs"))
    sections = F.transform(F.split(text, "\n\n", -1), lambda s: node(paragraphs(s)))
    clauses = F.filter(F.flatten(F.transform(F.split(text, _CLAUSE_END, -1), clause_pieces)), lambda c: c != "")
    return F.struct(
        sections.alias("sections"), F.array_distinct(F.transform(clauses, lambda c: F.xxhash64(c))).alias("clauses")
    )


def root(tree: Column) -> Column:
    """The fingerprint: equal for equal texts only."""
    return F.sha2(F.array_join(tree["sections"]["hash"], "/"), 256)


def likeness(a: Column, b: Column) -> Column:
    """Share of clauses that two trees have in common, 0 to 1; two trees without clauses are alike."""
    either = F.size(F.array_union(a["clauses"], b["clauses"]))
    return F.when(either == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a["clauses"], b["clauses"])) / either)


def edited_paragraphs(a: Column, b: Column) -> Column:
    """``section`` and ``paragraph`` (from 0) of every paragraph of ``b`` that differs from the one at its
    place in ``a``. Sections with equal hashes are not opened."""
    differing = F.filter(
        F.sequence(F.lit(0), F.size(b["sections"]) - 1),
        lambda i: ~F.get(b["sections"], i)["hash"].eqNullSafe(F.get(a["sections"], i)["hash"]),
    )

    def inside(i: Column) -> Column:
        new, old = F.get(b["sections"], i)["paragraphs"], F.get(a["sections"], i)["paragraphs"]
        places = F.filter(F.sequence(F.lit(0), F.size(new) - 1), lambda j: ~F.get(new, j).eqNullSafe(F.get(old, j)))
        return F.transform(places, lambda j: F.struct(i.alias("section"), j.alias("paragraph")))

    return F.flatten(F.transform(differing, inside))


def with_next(docs: DataFrame, key: str, value: Column, name: str) -> DataFrame:
    """Add ``_value``, computed from each row, and ``name``, the same of the row with the next lower ``key``; the lowest key gets the highest key's.

    A window over all rows would run in one task. The keys are cut into ranges
    of about ``RANGE_ROWS`` rows instead, at approximate quantiles, and the
    highest row of each range is copied into the range above it, where the last row
    needs it. Rows move once. Null keys come last.
    """
    ordered = docs.withColumn("_key", F.coalesce(F.col(key).cast("long"), F.lit(-(2**63))))
    keys = ordered.select("_key")
    ranges = max(1, min(MAX_RANGES, keys.count() // RANGE_ROWS))
    shares = F.array(*[F.lit(i / ranges) for i in range(1, ranges + 1)])
    cuts = sorted(set(keys.agg(F.percentile_approx("_key", shares, F.lit(20 * ranges))).first()[0] or []))[:-1]
    below = F.size(F.filter(F.array(*map(F.lit, cuts)).cast("array<long>"), lambda cut: cut < F.col("_key")))
    ranged = ordered.withColumn("_range", below)
    heads = sorted(tuple(r) for r in ranged.groupBy("_range").agg(F.max("_key")).collect())
    needed_by = [(head, above) for (_, head), (above, _) in zip(heads, heads[1:] + heads[:1])]
    spark = docs.sparkSession
    copied = F.broadcast(spark.createDataFrame(needed_by, "_key long, _above int"))
    own = F.array(F.struct(F.col("_range"), F.lit(False).alias("_copy")))
    extra = F.array(F.struct(F.col("_above").alias("_range"), F.lit(True).alias("_copy")))
    places = F.when(F.col("_above").isNull(), own).otherwise(F.concat(own, extra))
    placed = ranged.join(copied, "_key", "left").select(*docs.columns, "_key", F.inline(places))
    downwards = Window.partitionBy("_range").orderBy("_copy", F.col("_key").desc())
    following = placed.repartition("_range").withColumn("_value", value).withColumn(name, F.lead("_value").over(downwards))
    return following.where(~F.col("_copy")).drop("_key", "_range", "_copy")


def edit_likeness(spark: SparkSession, table_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version of it, and how alike they are.

    The edited version ends in the beginning of the next document (by descending
    id) instead of its own last third, so the likeness shows how well
    fingerprints tell an edit from another document.
    """
    docs = read_table(spark, table_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    value = F.struct("text", merkle_tree(F.col("text")).alias("tree"))
    n = F.char_length("text").cast("long")
    third = F.floor(n / 3).cast("int")
    own, following = F.col("_value.tree"), F.col("next.tree")
    edited = F.concat(
        F.substring(F.col("text"), F.lit(1), (n - third).cast("int")), F.substring(F.col("next.text"), F.lit(1), third)
    )
    return (
        with_next(docs, "doc_id", value, "next")
        .withColumn("edited", edited)
        .withColumn("edited_tree", merkle_tree(F.col("edited")))
        .select(
            "doc_id",
            n.alias("n_chars"),
            F.sha2("edited", 256).alias("edited_sha256"),
            root(own).alias("fingerprint"),
            root(F.col("edited_tree")).alias("edited_fingerprint"),
            likeness(own, F.col("edited_tree")).alias("near_edited"),
            likeness(own, following).alias("near_next"),
            F.get(edited_paragraphs(own, F.col("edited_tree")), F.lit(0)).alias("first_edit"),
        )
    )
