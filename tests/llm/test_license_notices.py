"""License notices with an edited word."""

from __future__ import annotations

from rowmill.llm import licenses
from tests.llm.test_corpus_operators import documents


def test_one_inserted_word_hides_no_notice_and_changes_no_label(spark):
    texts, labels = [], []
    for notice, label in licenses.NOTICES.items():
        words = notice.split()
        for i in range(len(words)):
            texts.append(" ".join([*words[:i], "really", *words[i:]]))
            labels.append(label)
    spans = licenses.license_spans(documents(spark, texts)).where("not is_name").collect()
    found = {(r["doc_id"], r["label"]) for r in spans}
    assert found == set(enumerate(labels))
