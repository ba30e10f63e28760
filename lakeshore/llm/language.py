"""Language of whole texts, by a bidirectional recurrent network that labels every byte."""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.gru import ByteTagger
from lakeshore.llm.sampling import labelled_sample
from lakeshore.llm.words import WordTable, held
from lakeshore.session import read_table

#: The most documents per language, and words drawn from them, that training reads.
TRAINING_DOCUMENTS = 200
TRAINING_WORDS = 20_000
#: Longer words are labelled in runs of so many bytes, each read with ``CONTEXT`` bytes on either side.
MAX_BYTES = 48
CONTEXT = 16
UNKNOWN = "und"
_LETTER = regex.compile(r"\p{L}")


class LanguageModel(NamedTuple):
    languages: list[str]
    tagger: ByteTagger


class Piece(NamedTuple):
    """Bytes that the network reads in one go, and where those that it labels start and end."""

    read: bytes
    start: int
    end: int


def _pieces(word: bytes) -> list[Piece]:
    """A word with the space before it, cut between characters if it is long, as in scripts without spaces."""
    word = b" " + word

    def border(at: int) -> int:
        while 0 < at < len(word) and word[at] & 0xC0 == 0x80:
            at -= 1
        return min(max(at, 0), len(word))

    cuts = [0]
    while len(word) - cuts[-1] > MAX_BYTES:
        cuts.append(border(cuts[-1] + MAX_BYTES))
    out = []
    for start, end in zip(cuts, [*cuts[1:], len(word)]):
        first = border(start - CONTEXT)
        out.append(Piece(word[first:border(end + CONTEXT)], start - first, end - first))
    return out


def train(docs: DataFrame, documents: int = TRAINING_DOCUMENTS, words: int = TRAINING_WORDS, seed: int = 7) -> LanguageModel:
    """Learn the values of ``lang`` from the texts of a bounded sample; without any labelled text, none."""
    sample = labelled_sample(docs, "lang", documents)
    languages = sorted({lang for _, lang in sample})
    rng = np.random.default_rng(seed)
    sequences, classes = [], []
    for i, language in enumerate(languages):
        own = [p.read for text, lang in sample if lang == language for w in text.encode().split() for p in _pieces(w)]
        if own:
            sequences += [own[j] for j in rng.integers(0, len(own), words)]
            classes += [i] * words
    tagger = ByteTagger(len(languages))
    return LanguageModel(languages, tagger.fit(sequences, np.array(classes)) if sequences else tagger)


class Scorer:
    """Pools position labels into document probabilities; every distinct word is labelled once."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self._clear()

    def _clear(self) -> None:
        self.words = WordTable()
        self.sums = np.zeros((1 << 16, len(self.model.languages)), np.float32)

    def _learn(self, words: list[bytes]) -> None:
        pieces = [_pieces(w) for w in words]
        starts = np.cumsum([0, *map(len, pieces[:-1])])
        flat = [p for own in pieces for p in own]
        bounds = np.array([(p.start, p.end) for p in flat])
        sums = np.add.reduceat(self.model.tagger.pool([p.read for p in flat], bounds), starts)
        if len(self.words) > len(self.sums):
            self.sums = np.concatenate([self.sums, np.zeros((len(self.words), self.sums.shape[1]), np.float32)])
        self.sums[len(self.words) - len(words):len(self.words)] = sums

    def probabilities(self, texts: list[str | None]) -> np.ndarray:
        """Mean class probabilities over all positions of each whole text; zero where there are none."""
        if self.words.full:
            self._clear()
        rows = [self.words.rows((t or "").encode("utf-8", "surrogatepass").split()) for t in texts]
        if self.words.new:
            self._learn(self.words.take_new())
        sums = np.array([self.sums[r].sum(0, dtype=np.float64) for r in rows]).reshape(len(texts), -1)
        return sums / np.maximum(sums.sum(1, keepdims=True), 1e-9)

    def predict(self, texts: list[str | None]) -> pd.DataFrame:
        if not self.model.languages:
            return pd.DataFrame({"lang": [UNKNOWN] * len(texts), "score": [0.0] * len(texts)})
        p = self.probabilities(texts)
        known = np.fromiter((bool(t and _LETTER.search(t)) for t in texts), bool, len(texts))
        names = np.array([*self.model.languages, UNKNOWN], object)
        return pd.DataFrame({"lang": names[np.where(known, p.argmax(1), len(names) - 1)],
                             "score": np.where(known, p.max(1), 0.0).clip(0, 1)})


def _scorer(model: bytes) -> Scorer:
    return Scorer(pickle.loads(model))


def predict(text: Column, model: LanguageModel) -> Column:
    """Language and score of each row's whole text, as ``struct<lang, score>``.

    ``score`` is the mean probability of that language over all positions.
    Null texts and texts without a letter are ``und`` with score 0.
    """
    packed = pickle.dumps(model)

    @F.pandas_udf("lang string, score double")
    def label(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = held(_scorer, packed)
        for texts in batches:
            yield pd.concat([scorer.predict(list(texts[i:i + 500])) for i in range(0, len(texts), 500)] or [scorer.predict([])])

    return label(text)


def label_positions(text: str, model: LanguageModel) -> list[tuple[int, int, str]]:
    """Runs of characters with the same language: start, end (exclusive), language.

    White space and the end of the text close a run; a character takes the
    label of its first byte.
    """
    runs: list[tuple[int, int, str]] = []
    for word in regex.finditer(r"[^\x20\x09-\x0D]+", text):
        pieces = _pieces(word[0].encode())
        labels = np.concatenate([model.tagger.label([p.read])[p.start:p.end] for p in pieces]).argmax(1)[1:]
        at = 0
        for i, char in enumerate(word[0], word.start()):
            name = model.languages[labels[at]]
            at += len(char.encode())
            if runs and runs[-1][1] == i and runs[-1][2] == name:
                runs[-1] = (runs[-1][0], i + 1, name)
            else:
                runs.append((i, i + 1, name))
    return runs


def held_out() -> Column:
    """A third of the documents, by their id, that training never sees."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def keep_clear_languages(docs: DataFrame, least_score: float = 0.5) -> DataFrame:
    """Keep rows whose text is mostly in one of the languages that ``lang`` names; all columns stay."""
    model = train(docs.where(~held_out()))
    found = predict(docs["text"], model)
    return docs.where((found["lang"] != UNKNOWN) & (found["score"] >= least_score))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of all ``documents``: ``doc_id``, ``held_out``, ``lang_pred``, ``score``."""
    docs = read_table(spark, data_dir, "documents")
    model = train(docs.where(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), predict(docs["text"], model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
