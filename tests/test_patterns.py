"""Line templates and literal search on hand-made lines."""

from __future__ import annotations

import random

import pyarrow as pa

from rowmill.plans import patterns


def test_templates_keep_common_words_only(spark):
    lines = [f"GET /page/{i} from   host{i % 2}" for i in range(20)]  # both hosts are common, the page never is
    lines += [f" POST /x from host{i}" for i in range(9)]  # nine lines are too few for a fixed word
    lines += ["", "   ", "a b c d e f g"]
    found = patterns.line_templates(spark.createDataFrame([(t,) for t in lines], "line string"))
    assert sorted(tuple(r) for r in found.collect()) == [
        ("", 0, 2),
        ("* * * * * * *", 7, 1),
        ("* * from *", 4, 7),
        ("* * from host0", 4, 1),
        ("* * from host1", 4, 1),
        ("GET * from host0", 4, 10),
        ("GET * from host1", 4, 10),
    ]


def test_a_fixed_word_needs_its_share_of_all_lines(spark):
    lines = [f"word{min(i // 10, 19)}" for i in range(210)] + ["rare"] * 10
    found = {r["template"]: r["lines"] for r in patterns.line_templates(spark.createDataFrame([(t,) for t in lines], "line string")).collect()}
    # Ten lines of 220 are less than five percent; the twenty of word19 are enough.
    assert found == {"*": 200, "word19": 20}


def test_literals_are_found_as_plain_text(spark):
    rng = random.Random(1)
    literals = ["a", "b.c", "x|y", "日本語", "node.example.test", "example.test", "none.such", "(*", "Ab", "%_\\", "aaaaaaaaaa"]
    lines = ["".join(rng.choices([*literals, " ", "q", "\t", "a\n"], k=rng.randint(0, 12))) for _ in range(300)] + ["", "a" * 3000]
    found = patterns.literal_matches(
        spark.createDataFrame([(t,) for t in lines], "line string"), spark.createDataFrame([(t,) for t in literals], "literal string")
    )
    assert {tuple(r) for r in found.collect()} == {(p, sum(p in t for t in lines)) for p in literals}


def test_search_never_pairs_all_lines_with_all_literals(spark):
    lines, literals = spark.createDataFrame([("x y",)], "line string"), spark.createDataFrame([("x",)], "literal string")
    plan = patterns.literal_matches(lines, literals)._jdf.queryExecution().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_lines_list_only_runs_that_literals_have(spark):
    literals, lines = ["shop.example.test", "日本語"], [f"{i} nothing to see in this line" for i in range(200)] + ["at shop.example.test", "本語 日本語"]
    codes = lambda texts: patterns.byte_runs(pa.array(texts), [6])
    parts = spark.createDataFrame([(c,) for c in codes(literals).flatten().unique().to_pylist()], "part long")
    found = patterns.runs_in_lines(spark.createDataFrame([(t,) for t in lines], "line string"), parts, [6])
    wanted = set(codes(literals).flatten().to_pylist())
    expected = {(t, c) for t, own in zip(lines, codes(lines).to_pylist()) for c in own if c in wanted}
    got = [tuple(r) for r in found.collect()]
    assert expected <= set(got) and len(got) == len(set(got)) <= len(expected) + 20
