import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from lakeshore.llm import rules
from lakeshore.llm.rules import Measures


def brute(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    twice = {w for w, n in Counter(windows).items() if n > 1}
    inside = {i + k for i, w in enumerate(windows) if w in twice for k in range(3)}
    seen, lines = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            lines += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), lines, len(inside)


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="ab é\n\t\x0b#| \U0001f6cf", max_size=80))
def test_counts_match_plain_definitions(text):
    m = Measures(text)
    assert (m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words) == brute(text)


def test_cheap_selective_rules_come_first():
    slow = rules.Rule("slow", lambda m: sum(range(20_000)) < 0 or m.n_words < 3)
    fast = rules.Rule("fast", lambda m: m.n_words < 3)
    never = rules.Rule("never", lambda m: False)
    texts = ["one two", None, "a b c d"] * 5
    assert [r.name for r in rules.order_rules(texts, (never, slow, fast))][0] == "fast"
    assert rules.order_rules([], (never, slow)) == (never, slow)


def test_counts_that_are_there_anyway_cost_nothing():
    counted = rules.Rule("counted", lambda m: m.n_repeat_words > 0 or m.n_words < 3)
    asked = rules.Rule("asked", lambda m: sum(map(len, m.text)) < 0 or len(m.text.split()) < 3)
    texts = ["linen " * 3000 + "x", "one two"] * 20
    assert [r.name for r in rules.order_rules(texts, (asked, counted), ("n_words", "n_repeat_words"))][0] == "counted"


def test_table_of_counts_and_verdicts(spark, tmp_dir):
    prose = " ".join(f"word{'abcdefghij'[i % 10]}{'klmnopqrst'[i // 10]} rests" for i in range(60))
    numbers = " ".join(f"{i * i * 7919}" for i in range(100, 300))
    block = " ".join(f"{chr(97 + i % 26)}{chr(97 + i // 26)}n" for i in range(200))
    copied = " ".join(f"{block[i % 3:]} part{i}" for i in range(9))
    rows = [(1, prose), (1, prose), (2, None), (3, ""), (4, "a b a b a b " * 20), (5, numbers), (None, prose), (6, copied), (7, prose + " " + "x" * 300_000)]
    spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as kept").write.parquet(tmp_dir + "/documents.parquet")
    got = sorted(map(tuple, rules.document_quality_rules(spark, tmp_dir).collect()), key=lambda r: (r[0] or 0, r))
    texts = {i or 0: t or "" for i, t in rows}
    for doc_id, *counts, failed, kept in got:
        n, chars, symbols, lines, repeats = brute(texts[doc_id or 0])
        assert counts == [n, chars, symbols, lines, repeats]
        assert failed == (n < 50 or 100 * repeats > 50 * n)
    assert [r[0] for r in got if r[-1]] == [None, 1, 1] and len(got) == len(rows)


def test_filter_keeps_prose_and_columns(spark):
    prose = " ".join(f"word{i} rests" for i in range(60))
    rows = [(1, prose, "a"), (1, prose, "a"), (2, "short", "b"), (3, None, None), (4, "again and again " * 60, "c"),
            (5, " ".join(f"x{i}***" for i in range(80)), "d"), (None, prose.replace("word", "Wort"), "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    kept = rules.filter_by_rules(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 1]
    assert rules.filter_by_rules(docs.where("doc_id < 0")).count() == 0
