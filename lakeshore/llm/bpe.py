"""Token ids of whole texts by a ``tokenizers`` vocabulary file, with each distinct word encoded once.

The vocabulary drops white space and never joins across it, so a text's ids
are those of its white-space separated words in a row.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

from lakeshore.llm.words import Slices, WordTable, held

WORD_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
#: Words of lower-case letters (ASCII or Latin-1). The tokenizer neither changes nor splits them, so its merges alone give their ids.
_PLAIN = re.compile(rb"(?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])+")
#: Bytes of text whose new words are encoded in one call.
TOGETHER = 1 << 20
#: Punctuation after a lower-case letter (ASCII or Latin-1). No token spans the two unless an apostrophe is involved.
_AFTER_LETTER = re.compile(rb"""([-.,!?;:*#%$&|"()<>\[\]{}/+=@_~^`\\])(?:(?<=[a-z].)|(?<=\xc3[\x9f-\xb6\xb8-\xbf].))""")


def read_vocabulary(path: str | None = None) -> str:
    """The vocabulary file's text; without a path, the word vocabulary in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY), encoding="utf-8") as f:
        return f.read()


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: printable ones for themselves, the rest from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class TextEncoder:
    """Ids of whole texts, each closed by ``end_id``. A null text counts as empty."""

    def __init__(self, vocabulary: str, end_id: int = END_OF_DOCUMENT):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.merges, self.letters = self.tokenizer.model, {b: letter for letter, b in byte_letters().items()}
        self.end = np.array([end_id], np.uint32)
        self._clear()

    def _clear(self) -> None:
        self.words, self.ids = WordTable(600_000, 30_000_000), Slices(np.uint32)

    def _learn(self, words: list[bytes]) -> None:
        """Encode new words."""
        rest = [w.decode("utf-8", "surrogatepass") for w in words if not _PLAIN.fullmatch(w)]
        others = iter(self.tokenizer.encode_batch_fast(rest, add_special_tokens=False))
        found = [[t.id for t in self.merges.tokenize(w.decode("latin-1").translate(self.letters))] if _PLAIN.fullmatch(w) else next(others).ids
                 for w in words]
        self.ids.extend(np.fromiter(chain.from_iterable(found), np.uint32), np.fromiter(map(len, found), np.int64, len(found)))

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of one whole text and the end id, as unsigned 32-bit integers."""
        return next(self.encode_all([text]))

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The same for many texts; new words are encoded once for every ``TOGETHER`` bytes of text."""
        waiting, size = [], 0
        for text in texts:
            raw = (text or "").encode("utf-8", "surrogatepass")
            if b"<|" not in raw:  # names of special tokens stay as they are
                raw = _AFTER_LETTER.sub(rb" \1", raw.lower())
            waiting.append(raw.split())
            size += len(raw)
            if size >= TOGETHER:
                yield from self._encode_words(waiting)
                waiting, size = [], 0
        yield from self._encode_words(waiting)

    def _encode_words(self, texts: list[list[bytes]]) -> Iterator[np.ndarray]:
        if self.words.full:
            self._clear()
        rows = self.words.rows([*chain.from_iterable(texts)])
        if self.words.new:
            self._learn(self.words.take_new())
        ids = self.ids.gather(rows)
        ends = np.concatenate([[0], np.cumsum(self.ids.lengths(rows))])[np.cumsum([0, *map(len, texts)])]
        for start, end in zip(ends, ends[1:]):
            yield np.concatenate([ids[start:end], self.end])


def encoder(vocabulary: str) -> TextEncoder:
    """The worker's encoder; tasks that run in one Python worker share it."""
    return held(TextEncoder, vocabulary)
