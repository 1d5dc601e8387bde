"""The corpus operators on small, made-up rows, with nulls, empty texts, copies and extra columns."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rowmill.llm import boilerplate, chat, licenses, merkle, mixing, near_duplicates, packing, quality, sharding, token_store
from rowmill.llm.tokens import text_encoder, tokenizer_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, row string"


def documents(spark, texts, source="s"):
    """Documents with two extra columns whose names the operators use themselves."""
    rows = [(i, t, "en", source, None if t is None else len(t), 7, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed: int, n: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(n))


def test_text_counts_match_their_definition():
    text = "a b c d e x a b c d e\n\nsame line\nsame line\n#$ ü"
    n_words, word_chars, symbols, dup_lines, repeated, *_ = quality.text_counts(text)
    assert (n_words, word_chars, symbols, dup_lines) == (17, len("".join(text.split())), 2, 1)
    assert repeated == 10
    assert quality.text_counts(None) == quality.text_counts("") == (0,) * len(quality.COUNTS)


def test_quality_rules_reject_outliers_and_keep_prose(spark):
    junk = [" ".join(f"{w}$$%%" for w in prose(1000 + i).split()) for i in range(10)]
    docs = documents(spark, [*(prose(i) for i in range(120)), *junk, None, "", "too short"])
    kept = {r["doc_id"] for r in quality.keep_sound(docs).collect()}
    assert kept == set(range(120))
    assert quality.keep_sound(docs).columns == docs.columns
    assert quality.keep_sound(docs.where("false")).count() == 0


def test_slot_map_is_even_and_growth_moves_few_slots():
    loads = {s: 100 + s % 7 for s in range(sharding.SLOTS)}
    first = sharding.edit_map({}, loads, 8)
    size = lambda m, n: [sum(loads[s] for s in m if m[s] == k) for k in range(n)]
    assert max(size(first, 8)) - min(size(first, 8)) <= 0.001 * np.mean(size(first, 8)) + 107
    grown = sharding.edit_map(first, loads, 9)
    moved = [s for s in first if grown[s] != first[s]]
    assert len(moved) <= 1.05 * sharding.SLOTS / 9
    assert sum(grown[s] == 8 for s in moved) >= 0.98 * len(moved)
    assert max(size(grown, 9)) - min(size(grown, 9)) <= 0.001 * np.mean(size(grown, 9)) + 107


def test_repaired_roles_cost_as_little_as_any_repair():
    def cheapest(roles, state=0):
        if not roles:
            return 0.0 if state in chat.FINAL else float("inf")
        return min((m[2] + cheapest(roles[1:], m[1]) for m in chat.moves(roles[0]) if m[0] == state), default=float("inf"))

    rng = random.Random(3)
    for _ in range(60):
        roles = [rng.choice([*chat.ROLES, None]) for _ in range(rng.randint(1, 6))]
        assert sum(m[2] for m in chat.repair(roles)) == pytest.approx(cheapest(roles))


def test_long_conversation_is_repaired_across_tasks(spark):
    roles = [random.Random(i).choice(["user", "assistant"]) for i in range(3000)]
    rows = [(1, i, r, f"t{i}") for i, r in enumerate(roles)] + [(2, 0, None, None), (2, 0, None, None), (None, None, "user", "x")]
    got = chat.repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    turns = sorted((r for r in got.collect() if r["conv_id"] == 1), key=lambda r: r["place"])
    assert [r["turn"] for r in turns] == list(range(3000)) == [r["place"] for r in turns]
    assert sum(r["cost"] for r in turns) == pytest.approx(sum(m[2] for m in chat.repair(roles)))
    assert "".join(r["piece"] for r in turns).count(chat.END) == sum(r["repair"] is None or "merge" not in r["repair"] for r in turns) + sum(
        "insert" in (r["repair"] or "") for r in turns
    )
    assert got.count() == 3002


def test_mix_comes_near_its_targets(spark):
    docs = documents(spark, [prose(i, 20 + i % 9) for i in range(300)]).withColumn(
        "source", F.when(F.col("doc_id") < 150, "a").when(F.col("doc_id") < 280, "b")
    )
    mixed = mixing.mix_documents(docs)
    sizes = {r[0]: r[1] for r in mixed.groupBy("source").agg(F.sum(mixing.count_words(F.col("text")))).collect()}
    own = {r[0]: r[1] for r in docs.groupBy("source").agg(F.sum(mixing.count_words(F.col("text")))).collect()}
    total = sum(own.values())
    # The last source may be taken three times; the others share the rest as 1 to 2.
    rest = total - 3 * own[None]
    assert sizes[None] == 3 * own[None]
    assert abs(sizes["a"] - rest / 3) <= 28 and abs(sizes["b"] - 2 * rest / 3) <= 28
    assert mixed.columns == docs.columns
    assert mixing.mix_documents(docs.where("false")).count() == 0


def test_packing_places_every_token_once(spark):
    texts = [prose(i, n) for i, n in enumerate([1, 5, 30, 200, 900, 1500, 3000] * 6)] + [None, ""]
    packed = packing.pack_documents(documents(spark, texts)).collect()
    encoder, end = text_encoder(tokenizer_path()), np.array([packing.END_ID], "<u4").tobytes()
    for i, text in enumerate(texts):
        pieces = sorted((p for p in packed if p["doc_id"] == i), key=lambda p: p["start"])
        assert b"".join(p["ids"] for p in pieces) == encoder.encode(text) + end
    sequences = {}
    for p in packed:
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    assert sorted(sequences) == list(range(len(sequences)))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= packing.WINDOW


def test_encoder_agrees_with_the_tokenizer():
    encoder = text_encoder(tokenizer_path())
    for text in ["It's 2026, élan's ÉTÉ!! naïve—yes", "<|endoftext|> x", "a\x1cb c d", "ﬁ ＡＢ 你好 Ⅷ", "don't   stop\n\n", ""]:
        ids = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text) == np.array(ids, "<u4").tobytes()


def test_store_gives_back_all_ids_and_single_documents(spark, work_dir):
    docs = documents(spark, [*(prose(i, 5 + i) for i in range(200)), None, ""])
    root = f"{work_dir}/token_store"
    token_store.write_store(docs, root, tokenizer_path())
    got = sorted(token_store.read_store(spark, root).collect(), key=lambda r: r["doc_id"])
    encoder, end, before = text_encoder(tokenizer_path()), np.array([2], "<u4").tobytes(), 0
    for row, doc in zip(got, docs.orderBy("doc_id").collect(), strict=True):
        assert (row["start"], bytes(row["ids"])) == (before, encoder.encode(doc["text"]) + end)
        before += len(row["ids"]) // 4
    assert [tuple(r) for r in token_store.read_store(spark, root, [17]).collect()] == [tuple(got[17])]


def test_common_lines_are_dropped_from_their_site_only(spark):
    texts = [f"menu\n{prose(i, 8)}\n" for i in range(40)]
    docs = documents(spark, texts, "a").union(documents(spark, ["menu\nother", None, ""], "b"))
    got = boilerplate.drop_common_lines(docs)
    assert sorted(r["text"] for r in got.where("source = 'a'").collect()) == sorted(t.removeprefix("menu\n") for t in texts)
    assert {r["text"] for r in got.where("source = 'b'").collect()} == {"menu\nother", None, ""}
    assert got.columns == docs.columns


def test_license_names_and_edited_notices_are_found(spark):
    notice = next(t for t, label in licenses.NOTICES.items() if label == "bsd")
    texts = ["Under the MIT License, or CC-BY; mit license.", notice.replace("source and", "source code and"), "in the of", None]
    spans = [r for r in licenses.license_spans(documents(spark, texts)).collect() if r["template"] is not None]
    assert sorted((r["doc_id"], r["start"], r["label"]) for r in spans if r["is_name"]) == [(0, 2, "mit"), (0, 5, "cc-by"), (0, 7, "mit")]
    assert {(r["doc_id"], r["label"]) for r in spans if not r["is_name"]} == {(1, "bsd")}
    whole = licenses.license_spans(documents(spark, [f"before {notice} after"])).where("not is_name").collect()
    assert [(r["start"], r["label"], r["cover"]) for r in whole] == [(1, "bsd", 1.0)]


def test_tree_locates_edits(spark):
    row = spark.createDataFrame([("a.\nb, c\n\nd\ne", "a.\nb, c\n\nd\nx")], "old string, new string")
    old, new = merkle.merkle_tree(F.col("old")), merkle.merkle_tree(F.col("new"))
    same, near, edits = row.select(merkle.root(old) == merkle.root(new), merkle.likeness(old, new), merkle.edited_paragraphs(old, new)).first()
    assert (same, near, [tuple(e) for e in edits]) == (False, 4 / 6, [(1, 1)])


def test_next_row_by_descending_key(spark):
    rows = spark.createDataFrame([(i * i,) for i in range(2000)], "k long")
    got = {r["k"]: r["after"]["v"] for r in merkle.with_next(rows, "k", F.struct(F.col("k").alias("v")), "after").collect()}
    assert got == {i * i: ((i - 1) % 2000) ** 2 for i in range(2000)}


def test_near_copies_are_grouped(spark):
    base = prose(1, 200).split()
    near = [" ".join([*base[:i], "EDIT", *base[i + 1 :]]) for i in range(0, 200, 10)]
    docs = documents(spark, [" ".join(base).upper(), *near, prose(2, 200), "one two", "ONE two", None, "", ""])
    for rule in (near_duplicates.SHORT_SHINGLES, near_duplicates.LONG_SHINGLES):
        got = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicate_groups(docs, rule).collect()}
        assert got == {**dict.fromkeys(range(21), 0), 21: 21, 22: 22, 23: 22, 24: 24, 25: 25, 26: 26}
    assert {r["doc_id"] for r in near_duplicates.keep_one_of_each(docs).collect()} == {0, 21, 22, 24, 25, 26}


def test_no_link_is_lost_in_a_family_of_related_texts(spark):
    rng = random.Random(5)
    parts = [prose(100 + i, 12) for i in range(40)]
    texts = [" ".join(parts[i] for i in sorted(rng.sample(range(40), 30))) for _ in range(600)]
    texts += [f"{t} {prose(5000 + i, 8)}" for i, t in enumerate(texts[:60])]
    rule = near_duplicates.SHORT_SHINGLES._replace(collections=4)
    sets = [set(near_duplicates.shingle_set(t, rule.words).tolist()) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if len(a & sets[j]) >= 0.85 * len(a | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert all(group[600 + i] == group[i] for i in range(60)) and len(set(group)) > 300
    got = near_duplicates.near_duplicate_groups(documents(spark, texts), rule).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == dict(enumerate(group))


def test_large_ids_stay_exact_beside_missing_ones(spark):
    rows = [(2**60 + 1, prose(1)), (2**60 + 3, prose(1)), (None, prose(1)), (2**60 + 5, prose(2))]
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), near_duplicates.LONG_SHINGLES)
    assert {(r["doc_id"], r["component_id"]) for r in got.collect()} == {
        (2**60 + 1, 2**60 + 1), (2**60 + 3, 2**60 + 1), (None, None), (2**60 + 5, 2**60 + 5)
    }


def test_sketches_never_overstate_a_difference():
    rng = np.random.default_rng(1)
    for n, m, shared in [(5, 5, 5), (50, 700, 40), (3000, 2900, 2500), (1, 4000, 1), (9000, 9000, 0)]:
        values = rng.integers(0, 2**63, n + m - shared, dtype=np.uint64)
        a, b = np.sort(values[:n]), np.sort(values[n - shared :])
        differing = near_duplicates.differing_bits(near_duplicates.fine_sketch(a), near_duplicates.fine_sketch(b))
        assert differing <= n + m - 2 * shared
