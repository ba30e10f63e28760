"""Document quality grades, learned from graded ratings by ordinal regression on hashed text."""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm import ordinal
from lakeshore.llm.sampling import labelled_sample
from lakeshore.llm.words import WordTable, held
from lakeshore.session import read_table

BUCKETS = 1 << 18
#: The most rated documents per grade that training reads.
TRAINING_DOCUMENTS = 1500
#: Least probability of the best grade for a text to stay.
LEAST_TAIL = 0.6
_PUNCTUATION = b".,;:!?\"'()[]{}*#%$&|<>-_"
_REPEATED = BUCKETS - 1
#: Odd spellings and repetitions count by their share of the words, in tenths.
_SHARE = 10.0
_LEAST_WORDS = 20
#: Words count by how often they occur, in percent of a text taken as 50 words longer: one chance word tells little in a text of any length.
_PERCENT = 100.0
_MORE_WORDS = 50


def word_features(word: bytes) -> tuple[set[int], int]:
    """Hashed buckets of a word's letters and of its first five bytes; the bucket of an odd spelling, or -1.

    Capitals and signs other than one plain punctuation mark are odd.
    """
    core = word.strip(_PUNCTUATION)
    signs = word[len(core):][:3]
    odd = b"A" if len(core) > 1 and core.isupper() else b""
    if len(signs) > 1 or signs.strip(b".,;:!?\"')-"):
        odd += signs
    low = core.lower()
    return ({crc32(low) % _REPEATED, crc32(b"\1" + low[:5]) % _REPEATED} if low else set()), (crc32(b"\0" + odd) % _REPEATED if odd else -1)


def text_features(text: str) -> dict[int, float]:
    """Hashed features of a whole text: how often words, odd spellings and words said
    twice in a row occur, each for the text's length."""
    words = text.encode("utf-8", "surrogatepass").split()
    rate, share = _PERCENT / (len(words) + _MORE_WORDS), _SHARE / max(len(words), _LEAST_WORDS)
    features = Counter({_REPEATED: share * sum(a == b for a, b in zip(words, words[1:]))})
    for word, n in Counter(words).items():
        buckets, spelling = word_features(word)
        for bucket in buckets:
            features[bucket] += rate * n
        if spelling >= 0:
            features[spelling] += share * n
    return features


class GradeModel(NamedTuple):
    """Without ratings to learn from, ``regression`` is None and every text with a word gets ``best``."""

    best: int
    regression: ordinal.OrdinalModel | None


def train(rated: DataFrame, per_grade: int = TRAINING_DOCUMENTS) -> GradeModel:
    """Fit on a bounded sample of ``doc_id``, ``text`` and an integer ``grade`` from 0 (worst) on."""
    return fit_grades(labelled_sample(rated, "grade", per_grade))


def fit_grades(sample: list[tuple[str, int]]) -> GradeModel:
    """Fit on texts with their grades."""
    grades = np.array([g for _, g in sample], np.int64)
    if len(set(grades)) < 2:
        return GradeModel(int(grades.max(initial=0)), None)
    rows = [text_features(t) for t, _ in sample]
    sizes = [len(r) for r in rows]
    indices = np.fromiter((k for r in rows for k in r), np.int64, sum(sizes))
    values = np.fromiter((v for r in rows for v in r.values()), np.float64, sum(sizes))
    best = int(grades.max())
    return GradeModel(best, ordinal.fit(indices, values, np.cumsum([0, *sizes[:-1]]), grades, best + 1, BUCKETS))


class Grader:
    """Scores whole texts; what a word contributes is looked up once for each distinct word."""

    def __init__(self, model: GradeModel):
        self.model = model
        self._clear()

    def _clear(self) -> None:
        self.words, self.odd, self.plain = WordTable(), np.zeros(1 << 16), np.zeros(1 << 16)

    def _learn(self, words: list[bytes]) -> None:
        weights = self.model.regression.weights
        if len(self.words) > len(self.odd):
            self.odd, self.plain = (np.concatenate([x, np.zeros(len(self.words))]) for x in (self.odd, self.plain))
        for row, word in enumerate(words, len(self.words) - len(words)):
            buckets, spelling = word_features(word)
            self.plain[row] = sum(weights[b] for b in buckets)
            if spelling >= 0:
                self.odd[row] = weights[spelling]

    def grade(self, text: str | None) -> tuple[float, float]:
        """Expected grade, and probability of the best grade. Null texts and texts without words get 0, 0."""
        words = (text or "").encode("utf-8", "surrogatepass").split()
        if not words:
            return 0.0, 0.0
        if self.model.regression is None:
            return float(self.model.best), 1.0
        if self.words.full:
            self._clear()
        rows = self.words.rows(words)
        if self.words.new:
            self._learn(self.words.take_new())
        weights = self.model.regression.weights
        shares = self.odd[rows].sum() + weights[_REPEATED] * np.count_nonzero(rows[1:] == rows[:-1])
        score = _PERCENT * self.plain[rows].sum() / (len(words) + _MORE_WORDS) + _SHARE * shares / max(len(words), _LEAST_WORDS)
        tails = self.model.regression.tails(np.array([score]))[0]
        return float(tails.sum()), float(tails[-1])


def _grader(model: bytes) -> Grader:
    return Grader(pickle.loads(model))


def grade(text: Column, model: GradeModel) -> Column:
    """Grade of each row's whole text: ``struct<expected, best>``, the expected grade and the probability of the best one."""
    packed = pickle.dumps(model)

    @F.pandas_udf("expected double, best double")
    def grades(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        grader = held(_grader, packed)
        for texts in batches:
            yield pd.DataFrame([grader.grade(t) for t in texts], columns=["expected", "best"], dtype="float64")

    return grades(text)


def rate(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Join ``labels`` to documents as grades: 0 for poor text, 1 for good but toxic text, 2 for good clean text.

    Where a document is labelled more than once, the lowest grade counts;
    labels without a quality are left out.
    """
    grades = (labels.where("quality is not null")
              .select("doc_id", F.expr("case when quality < 1 then 0 when toxic >= 1 then 1 else 2 end").alias("grade")))
    return docs.select("doc_id", "text").join(grades.groupBy("doc_id").agg(F.min("grade").alias("grade")), "doc_id")


def keep_good_documents(docs: DataFrame, labels: DataFrame, least_tail: float = LEAST_TAIL) -> DataFrame:
    """Keep rows whose text probably has the best grade; all columns stay."""
    return docs.where(grade(docs["text"], train(rate(docs, labels)))["best"] >= least_tail)


def document_quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grades of all ``documents``: ``doc_id``, ``expected_grade``, ``best_grade_probability``, ``kept``."""
    docs = read_table(spark, data_dir, "documents")
    model = train(rate(docs, read_table(spark, data_dir, "labels")))
    found = docs.select("doc_id", grade(docs["text"], model).alias("found"))
    return found.select("doc_id", F.col("found.expected").alias("expected_grade"), F.col("found.best").alias("best_grade_probability"),
                        (F.col("found.best") >= LEAST_TAIL).alias("kept"))
