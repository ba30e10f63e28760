from collections import defaultdict

import pytest

from lakeshore.llm import sampling


@pytest.mark.parametrize("parts", [1, 7])
def test_a_sample_is_bounded_for_each_label_and_does_not_depend_on_parts(spark, monkeypatch, parts):
    monkeypatch.setattr(sampling, "PARTS", parts)
    rows = [(i, f"text {i}", "hot" if i % 10 else "rare") for i in range(2000)] + [(1, "text 1", "hot"), (None, "x", "hot"), (5000, None, "hot"), (5001, "x", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = defaultdict(list)
    for text, label in sampling.labelled_sample(docs, "lang", 30):
        found[label].append(text)
    assert {k: len(set(v)) for k, v in found.items()} == {"hot": 30, "rare": 30}
    monkeypatch.setattr(sampling, "PARTS", 3)
    assert sorted(t for v in found.values() for t in v) == sorted(t for t, _ in sampling.labelled_sample(docs, "lang", 30))
