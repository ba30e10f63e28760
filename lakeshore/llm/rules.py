"""Quality rules in a short-circuit cascade whose order follows measured cost and selectivity."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property
from time import perf_counter
from typing import NamedTuple
from zlib import compress

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.session import read_table

WINDOW = 3
SYMBOLS = b"#*$%&|<>"
#: Rows on which the rules' cost and selectivity are estimated. It affects speed only, never a verdict.
SAMPLE_ROWS = 400
#: Longer texts are left out of that sample, so that it stays small.
SAMPLE_CHARS = 100_000
_SPACE = b" \t\n\x0b\x0c\r"
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


class Measures:
    """Counts over one whole text, each worked out when first asked for. A null text is empty."""

    def __init__(self, text: str | None):
        self.text = text or ""
        self.raw = self.text.encode("utf-8", "surrogatepass")

    @cached_property
    def words(self) -> list[bytes]:
        return self.raw.split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Code points inside words."""
        return len(self.text) - len(self.raw) + len(self.raw.translate(None, _SPACE))

    @cached_property
    def n_symbols(self) -> int:
        return len(self.raw) - len(self.raw.translate(None, SYMBOLS))

    @cached_property
    def lines(self) -> list[bytes]:
        """Lines that hold a word."""
        return [line for line in self.raw.split(b"\n") if line and not line.isspace()]

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside three-word windows that occur more than once.

        Windows are compared by 64-bit mixes of their words' hashes.
        """
        n = self.n_words - WINDOW + 1
        if n < 2:
            return 0
        hashes = np.fromiter(map(hash, self.words), np.int64, self.n_words).view(np.uint64)
        windows = np.zeros(n, np.uint64)
        for i, factor in enumerate(_MIX):
            windows = (windows ^ windows >> np.uint64(29)) * factor + hashes[i:i + n] * _MIX[0]
        order = np.argsort(windows)
        same = windows[order[1:]] == windows[order[:-1]]
        repeated = np.zeros(self.n_words, bool)
        for found in (order[1:][same], order[:-1][same]):
            for i in range(WINDOW):
                repeated[found + i] = True
        return int(repeated.sum())

    @cached_property
    def n_shouted(self) -> int:
        """Words in capitals only."""
        return sum(map(str.isupper, self.text.split()))

    @cached_property
    def n_letters(self) -> int:
        return sum(map(str.isalpha, self.text))

    @cached_property
    def packed_bytes(self) -> int:
        """Size after fast compression, which finds repeats of any length and place."""
        return len(compress(self.raw, 1))


class Rule(NamedTuple):
    name: str
    rejects: Callable[[Measures], bool]


#: Rejected by counts that every consumer can recompute.
BASE_RULES = (
    Rule("too few words", lambda m: m.n_words < 50),
    Rule("repeated passages", lambda m: 100 * m.n_repeat_words > 50 * m.n_words),
)
#: Rejected as junk of other kinds; prose stays far from these limits.
JUNK_RULES = (
    Rule("symbols instead of prose", lambda m: 4 * m.n_symbols > m.n_words),
    Rule("repeated lines", lambda m: 2 * m.n_dup_lines > len(m.lines)),
    Rule("many capitals", lambda m: 4 * m.n_shouted > m.n_words),
    Rule("few letters", lambda m: 2 * m.n_letters < len(m.text)),
    Rule("little of its own", lambda m: 10 * m.packed_bytes < len(m.raw)),
    Rule("word length", lambda m: not 2 * m.n_words <= m.word_chars <= 20 * m.n_words),
)


def order_rules(texts: list[str | None], rules: tuple[Rule, ...], counted: tuple[str, ...] = ()) -> tuple[Rule, ...]:
    """Order rules by rejections per second, as measured on ``texts``.

    The best rule comes first; the others are measured again on what it
    leaves, so a rule that only repeats another's rejections sinks. Measures
    named in ``counted`` are worked out for every text anyway and cost a rule
    nothing. Without texts the given order stays.
    """
    rest, ordered = list(rules), []
    texts = list(texts)
    while rest and texts:
        found = []
        for rule in rest:
            measures = [Measures(t) for t in texts]
            for m in measures:
                for name in counted:
                    getattr(m, name)
            began = perf_counter()
            rejected = [rule.rejects(m) for m in measures]
            found.append((sum(rejected) / max(perf_counter() - began, 1e-9), -len(found), rule, rejected))
        _, _, best, rejected = max(found)
        ordered.append(best)
        rest.remove(best)
        texts = [t for t, gone in zip(texts, rejected) if not gone]
    return (*ordered, *rest)


def sample_texts(docs: DataFrame, rows: int = SAMPLE_ROWS) -> list[str | None]:
    """At most ``rows`` texts for the estimates: the first rows of the table, without very long ones."""
    short = F.coalesce(F.length("text"), F.lit(0)) <= SAMPLE_CHARS
    return [r.text for r in docs.select("text").where(short).limit(rows).collect()]


def passes(text: Column, rules: tuple[Rule, ...]) -> Column:
    """True for texts that no rule rejects; a rejected text skips the rules that remain."""

    @F.pandas_udf("boolean")
    def judge(texts: pd.Series) -> pd.Series:
        return pd.Series([not _rejected(Measures(t), rules) for t in texts], dtype=bool)

    return judge(text)


def _rejected(measures: Measures, rules: tuple[Rule, ...]) -> bool:
    return any(rule.rejects(measures) for rule in rules)


def filter_by_rules(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + JUNK_RULES) -> DataFrame:
    """Keep the rows whose whole ``text`` passes every rule; all columns stay."""
    return docs.where(passes(docs["text"], order_rules(sample_texts(docs), rules)))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts over every whole text of ``documents`` and the cascade's verdict.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` and ``kept``. The junk
    rules only look at texts that the base rules leave.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    rules = order_rules(sample_texts(docs), JUNK_RULES, counts)

    @F.pandas_udf(f"{', '.join(f'{c} long' for c in counts)}, base_failed boolean, kept boolean")
    def judge(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for m in map(Measures, texts):
            failed = _rejected(m, BASE_RULES)
            rows.append((*(getattr(m, c) for c in counts), failed, not failed and not _rejected(m, rules)))
        return pd.DataFrame(rows, columns=[*counts, "base_failed", "kept"])

    return docs.select("doc_id", judge("text").alias("found")).select("doc_id", "found.*")
