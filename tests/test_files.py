"""Text folders in and out: line reading, small-file packing, listings and sink layout."""

from __future__ import annotations

import glob
import os
import tempfile


from rowmill.operators.text import word_count
from rowmill.plans.files import file_listing, folder_sizes
from rowmill.plans.jobs import read_word_counts, run_word_count
from rowmill.sources.sinks import write_bucketed, write_lines, write_routed, write_tsv
from rowmill.sources.text import read_lines, read_small_files


def make_folder(files: dict[str, str]) -> str:
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for rel, text in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    return root


FILES = {"a.txt": "one\r\ntwo\r\nthree", "b.txt": "four\r\nfive", "_SUCCESS": "", "empty.txt": "", "sub/c.txt": "six\n"}


def test_read_lines_handles_line_ends_and_hidden_files(spark):
    root = make_folder(FILES)
    got = sorted(r["line"] for r in read_lines(spark, root).collect())
    assert got == ["five", "four", "one", "three", "two"]
    rec = sorted((r["file"], r["line"]) for r in read_lines(spark, root, recursive=True, with_file=True).collect())
    assert ("sub/c.txt", "six") in rec and ("a.txt", "one") in rec


def test_file_listing_and_folder_sizes(spark):
    root = make_folder(FILES)
    got = sorted((r["path"], r["dir"], r["name"], r["length"]) for r in file_listing(spark, root).collect())
    assert got == [("a.txt", "", "a.txt", 15), ("b.txt", "", "b.txt", 10), ("sub/c.txt", "sub", "c.txt", 4)]
    sizes = sorted(tuple(r) for r in folder_sizes(spark, root).collect())
    assert sizes == [("", 2, 25), ("sub", 1, 4)]


def test_small_files_are_packed_into_few_tasks(spark):
    root = make_folder({f"d{i // 50}/f{i:04d}.txt": f"w{i % 7} x\nshared line\n" for i in range(200)})
    packed = read_small_files(spark, root)
    assert packed.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
    assert read_small_files(spark, root, max_split_bytes=1 << 20).rdd.getNumPartitions() < 200
    plain = read_lines(spark, root, recursive=True)
    a = sorted(tuple(r) for r in word_count(packed).collect())
    b = sorted(tuple(r) for r in word_count(plain).collect())
    assert a == b
    assert spark.conf.get("spark.sql.files.openCostInBytes") != "0"


def _read_parts(path: str) -> list[str]:
    out = []
    for part in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(part, encoding="utf-8") as fh:
            out.extend(fh.read().splitlines())
    return out


def test_tsv_prints_null_and_keeps_columns(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "t")
    df = spark.createDataFrame([("1004", None, 4), ("", "a b", 0)], "id string, pname string, amount int")
    write_tsv(df.coalesce(1), out)
    assert sorted(_read_parts(out)) == sorted(["1004\tnull\t4", "\ta b\t0"])


def test_word_count_output_is_sorted_by_bytes(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "wc")
    lines = spark.createDataFrame([("b a B é Z z",), ("a  a",)], "line string")
    run_word_count(lines, out)
    written = _read_parts(out)
    words = [w.rsplit("\t", 1)[0] for w in written]
    assert words == sorted(words, key=lambda w: w.encode("utf-8"))
    assert ("", 1) in [tuple(r) for r in read_word_counts(spark, out).collect()]


def test_bucketed_output_one_sorted_file_per_bucket(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "b")
    phones = ["13900000002", "13600000009", "13600000001", "15000000000", "13", "13900000001"]
    df = spark.createDataFrame([(p, 1, 2, 3) for p in phones], "phone string, up long, down long, total long")
    from rowmill.operators.traffic import with_bucket

    write_bucketed(with_bucket(df), out, n=5, cols=["phone", "up", "down", "total"], single_file=True)
    dirs = sorted(os.path.basename(d) for d in glob.glob(os.path.join(out, "bucket=*")))
    assert dirs == ["bucket=0", "bucket=3", "bucket=4"]
    for d in dirs:
        parts = glob.glob(os.path.join(out, d, "part-*"))
        assert len(parts) == 1
        keys = [ln.split("\t")[0] for ln in _read_parts(os.path.join(out, d))]
        assert keys == sorted(keys)
    assert [ln.split("\t")[0] for ln in _read_parts(os.path.join(out, "bucket=4"))] == ["13", "15000000000"]


def test_bucketed_output_in_parallel_keeps_order(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "bp")
    from pyspark.sql import functions as F

    from rowmill.operators.traffic import with_bucket

    df = spark.range(0, 4000, numPartitions=6).select(
        F.concat(F.lit("13"), (F.col("id") % 5 + 5).cast("string"), F.lpad((F.col("id") * 7919 % 4000).cast("string"), 8, "0")).alias("phone"),
        F.lit(1).alias("up"), F.lit(2).alias("down"), F.lit(3).alias("total"),
    )
    write_bucketed(with_bucket(df), out, cols=["phone", "up", "down", "total"])
    seen = 0
    for d in sorted(glob.glob(os.path.join(out, "bucket=*"))):
        keys = [ln.split("\t")[0] for ln in _read_parts(d)]
        assert keys == sorted(keys)
        seen += len(keys)
    assert seen == 4000


def test_routed_output_sorted_with_duplicates(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "r")
    lines = ["z.example.org", "b.example.com", "a.example.org/x", "b.example.com", "EXAMPLE.ORG", "例.example.net"]
    df = spark.createDataFrame([(x,) for x in lines], "line string").repartition(3)
    from rowmill.operators.text import route_by_keyword

    write_routed(route_by_keyword(df, "example.org"), out)
    assert _read_parts(os.path.join(out, "route=target")) == ["a.example.org/x", "z.example.org"]
    assert _read_parts(os.path.join(out, "route=other")) == ["EXAMPLE.ORG", "b.example.com", "b.example.com", "例.example.net"]


def test_write_lines_is_unchanged(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "l")
    lines = ["  a b  ", "", "x\ty"]
    write_lines(spark.createDataFrame([(x,) for x in lines], "line string").coalesce(1), out)
    assert _read_parts(out) == lines


def test_order_enrich_from_one_folder(spark):
    # Made-up orders and product names; the blank line, the renamed id 02 and the
    # unpadded id 1 are deliberate.
    root = make_folder({
        "order.txt": "1001\t01\t1\n1002\t02\t2\n1003\t01\t3\n1004\t1\t4\n1005\t99\t5\n1006\t01\tx\n",
        "pd.txt": "01\t茶\n02\told\n03\tunused\n\n02\tnew\n",
    })
    from rowmill.plans.jobs import run_order_enrich_folder

    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    enriched = run_order_enrich_folder(spark, root, f"{out}/e", f"{out}/q")
    assert sorted(_read_parts(f"{out}/e")) == sorted(
        ["1001\t茶\t1", "1002\tnew\t2", "1003\t茶\t3", "1004\tnull\t4", "1005\tnull\t5"]
    )
    assert enriched.count() == 5
    bad = [tuple(r) for r in spark.read.parquet(f"{out}/q").collect()]
    assert bad == [("order.txt", "1006\t01\tx")]


def test_positions_follow_file_order_across_splits(spark):
    # A product file read in many small splits: the last line of each id must still win.
    lines = [f"{i % 97:05d}\tname-{i}" for i in range(6000)]
    root = make_folder({"pd.txt": "\n".join(lines) + "\n"})
    small = spark.newSession()
    small.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    small.conf.set("spark.sql.files.openCostInBytes", "0")
    from rowmill.operators.orders import last_per_key, parse_products
    from rowmill.sources.text import read_positioned_lines

    read = read_positioned_lines(small, root)
    assert read.rdd.getNumPartitions() > 10
    latest = last_per_key(parse_products(read).select("pid", "pname", "pos"), order="pos")
    got = {r["pid"]: r["pname"] for r in latest.collect()}
    expect = {}
    for line in lines:
        pid, name = line.split("\t")
        expect[pid] = name
    assert got == expect
