"""Short grant lines that name a version or a condition."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from rowmill.llm import licenses
from tests.llm.test_corpus_operators import documents, prose


def test_grant_lines_get_the_label_of_their_variant(spark):
    want = {
        "Licensed under the GNU General Public License, version 3.": {"gpl", "gpl-3"},
        "Licensed under the Apache License, Version 2.0.": {"apache", "apache-2.0"},
        "Licensed under CC BY-NC 4.0.": {"cc-by", "cc-by-nc"},
        "CC BY-NC-SA or CC BY-SA": {"cc-by", "cc-by-nc-sa", "cc-by-sa"},
        "Released under the MIT License.": {"mit"},
        "GNU General Public License": {"gpl"},
        "cc by and nc": {"cc-by"},
    }
    want |= {f"x {name} y": {label} for name, label in licenses.VARIANTS.items() if not name.startswith(tuple(licenses.NAMES))}
    found = {i: set() for i in range(len(want))}
    for r in licenses.license_spans(documents(spark, list(want))).where("template is not null").collect():
        found[r["doc_id"]].add(r["label"])
    assert [found[i] for i in range(len(want))] == list(want.values())


def test_name_places_equal_a_plain_search(spark):
    names = [*licenses.NAMES, "cc by nc", "CC-BY", "MIT\nLicense"]
    texts = [" ".join(names[(i * k) % 7] + ("" if k % 3 else " " + prose(k, 2)) for k in range(i % 9)) for i in range(40)]
    texts += [None, "", "mit license " * 20_000]
    want = set()
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        for name, label in licenses.NAMES.items():
            n = name.split()
            want |= {(i, at, label) for at in range(len(words)) if words[at : at + len(n)] == n}
    spans = licenses.license_spans(documents(spark, texts))
    assert {(r["doc_id"], r["start"], r["label"]) for r in spans.where("is_name").collect()} == want
    assert spans.select("doc_id").distinct().count() == len(texts)
    assert licenses.license_spans(documents(spark, texts).where(F.lit(False))).count() == 0
