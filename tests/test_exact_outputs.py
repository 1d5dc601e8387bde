"""Written text is read back exactly, and sums and dates of odd input are handled. All lines are made up."""

from __future__ import annotations

import os
import tempfile

import pytest

from rowmill.operators.traffic import file_day, flow_totals
from rowmill.plans import jobs
from rowmill.session import fresh_dir
from rowmill.sources.text import read_lines, read_positioned_lines


def test_words_with_rare_line_separators_are_read_back(spark):
    words = ["a\u0085b", "c\u2028d", "e\tf", "plain"]
    out = fresh_dir(spark, "words")
    jobs.run_word_count(spark.createDataFrame([(" ".join(words),)], "line string"), out)
    assert {r["word"]: r["cnt"] for r in jobs.read_word_counts(spark, out).collect()} == dict.fromkeys(words, 1)


def test_lines_with_an_inner_carriage_return_stay_whole(spark):
    line = "a b c d e f\rg h i j k l www.lumenfield.test"
    lines = spark.createDataFrame([(line,)], "line string")
    out = fresh_dir(spark, "lines")
    jobs.run_log_clean(lines, f"{out}/clean")
    jobs.run_log_route(lines, f"{out}/routed")
    assert [r["line"] for r in read_lines(spark, f"{out}/clean", line_sep="\n").collect()] == [line]
    assert [r["line"] for r in jobs.read_routed(spark, f"{out}/routed").collect()] == [line]


def test_only_the_final_sum_can_overflow(spark):
    top = 2**63 - 1
    flows = lambda *ups: spark.createDataFrame([("p", u, 0) for u in ups], "phone string, up long, down long")
    assert flow_totals(flows(top, top, -top)).first()["up"] == top
    with pytest.raises(Exception, match="beyond 64 bits"):
        flow_totals(flows(top, 1)).collect()


def test_file_names_without_a_real_date_have_no_day(spark):
    names = spark.createDataFrame([("traffic/2026/03/02/00/c.log",), ("traffic/x.log",), ("traffic/2026/13/40/00/c.log",)], "file_name string")
    assert [str(r[0]) for r in names.select(file_day()).collect()] == ["2026-03-02", "None", "None"]


def test_traffic_commands_run_on_a_text_folder(spark):
    folder, out = tempfile.mkdtemp(prefix="run-", dir="/tmp"), fresh_dir(spark, "text_traffic")
    record = "1\t13600000001\t10.0.0.1\thost\t5\t7\t200"
    for name in ("a.log", "b.log"):
        with open(os.path.join(folder, name), "w", newline="") as f:
            f.write(f"{record}\r\n{record}\r\nbroken")
    lines = read_positioned_lines(spark, folder)
    jobs.run_traffic_totals(lines, f"{out}/totals", f"{out}/bad")
    assert [tuple(r) for r in jobs.read_totals(spark, f"{out}/totals").collect()] == [("13600000001", 20, 28, 48)]
    assert spark.read.parquet(f"{out}/bad").count() == 2
    assert jobs.run_traffic_sort(lines, f"{out}/sorted", f"{out}/bad_sorted").count() == 4
