"""SentencePiece encoding and decoding of whole texts.

An Aho-Corasick automaton over the vocabulary's pieces drives one pass over
the text. For a BPE model, the one piece is taken at each position that merging
leaves standing beside the piece before it: a segmentation is that of BPE just
when this holds for all neighbours. For other models, every piece that ends at
a position may improve the best score so far, which gives the segmentation of
greatest total score, as a unigram model defines it.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from lakeshore.llm.words import Slices, WordTable, held
from lakeshore.session import read_table

PIECE_VOCABULARY = "piece_bpe_32k.model"
SPACE = "▁"
#: How much worse an unknown character is than the worst piece.
UNKNOWN_PENALTY = 10.0
#: Neighbouring pieces that a BPE codec remembers.
PAIRS = 500_000
#: Documents whose ids leave a Python worker at once.
ROWS = 250


def read_model(path: str | None = None) -> bytes:
    """A model file's bytes; without a path, the piece vocabulary in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_VOCABULARY), "rb") as f:
        return f.read()


class PieceCodec:
    """Encodes and decodes whole texts; text is normalized as the model file says."""

    def __init__(self, model: bytes):
        self.model = SentencePieceProcessor(model_proto=model)
        self.by_merges = ModelProto.FromString(model).trainer_spec.model_type == TrainerSpec.BPE
        self.scores: dict[str, float] = {}
        n = self.model.get_piece_size()
        #: For each piece, whether it stands after the pieces met before it so far.
        self.after: list[dict[int | str, bool]] = [{} for _ in range(n)]
        self.known = 0
        self.pieces = [self.model.id_to_piece(i) for i in range(n)]
        self.automaton = ahocorasick.Automaton()
        self.unknown, self.bytes, worst, crossing = self.model.unk_id(), {}, 0.0, set()
        decoded = []
        for i, piece in enumerate(self.pieces):
            if self.model.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
                decoded.append(bytes([int(piece[3:5], 16)]))
            elif self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_unused(i):
                decoded.append(b"" if self.model.is_control(i) else " ⁇ ".encode())
            else:
                score = self.model.get_score(i)
                worst = min(worst, score)
                self.scores[piece] = score
                self.automaton.add_word(piece, (len(piece), score, i))
                decoded.append(piece.encode())
                crossing |= {"\n"} & set(piece) | ({SPACE} if SPACE in piece.lstrip(SPACE) else set())
        self.automaton.make_automaton()
        self.unknown_score = worst - UNKNOWN_PENALTY
        self.decoded = decoded
        # No piece spans these cuts, so the best segmentation is found unit by unit.
        self.units = re.compile(f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+" if not crossing else r"(?s).+")
        self._clear()

    def _clear(self) -> None:
        self.table, self.ids = WordTable(), Slices(np.int32)

    def _stands(self, left: str, right: str) -> bool:
        """Whether merging the characters of both, best score first, ends with these two."""
        parts, edge = [*left, *right], len(left)
        score = lambda i: self.scores.get(parts[i] + parts[i + 1], -np.inf)
        merges = [score(i) for i in range(len(parts) - 1)]
        while merges and (best := max(merges)) > -np.inf:
            at = merges.index(best)
            if at + 1 == edge:
                return False
            edge -= at < edge
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del merges[at]
            for i in range(max(at - 1, 0), min(at + 1, len(merges))):
                merges[i] = score(i)
        return edge == bool(left) and len(parts) == edge + 1

    def _merged(self, unit: str) -> Iterator[tuple[int, int, int]]:
        """Start, end and id of the pieces that merging leaves, last first."""
        if self.known > PAIRS:
            for after in self.after:
                after.clear()
            self.known = 0
        lasts: list[int | str] = ["", *unit]  # the last piece up to each position; where none ends, an unknown character stands for itself
        found = -1
        for end, (length, _, piece) in self.automaton.iter(unit):
            if end == found:
                continue
            left, after = lasts[end + 1 - length], self.after[piece]
            stands = after.get(left)
            if stands is None:
                stands = after[left] = self._stands(left if isinstance(left, str) else self.pieces[left], self.pieces[piece])
                self.known += 1
            if stands:
                found, lasts[end + 1] = end, piece
        at = len(unit)
        while at:
            piece = lasts[at]
            start, piece = (at - 1, self.unknown) if isinstance(piece, str) else (at - len(self.pieces[piece]), piece)
            yield start, at, piece
            at = start

    def _best(self, unit: str) -> Iterator[tuple[int, int, int]]:
        """The same for the greatest total score; ties go to the longer last piece."""
        best, come = [0.0] + [-np.inf] * len(unit), [(0, self.unknown)] * (len(unit) + 1)
        filled = 0  # positions up to here have their final score

        def fill(upto: int) -> None:
            """An unknown character bridges positions that no piece reaches."""
            nonlocal filled
            while filled < upto:
                filled += 1
                if filled not in single and best[filled - 1] + self.unknown_score > best[filled]:
                    best[filled], come[filled] = best[filled - 1] + self.unknown_score, (filled - 1, self.unknown)

        single: set[int] = set()
        for end, (length, score, piece) in self.automaton.iter(unit):
            end += 1
            fill(end - 1)
            if length == 1:
                single.add(end)
            if best[end - length] + score > best[end]:
                best[end], come[end] = best[end - length] + score, (end - length, piece)
        fill(len(unit))
        at = len(unit)
        while at:
            start, piece = come[at]
            yield start, at, piece
            at = start

    def segment(self, unit: str) -> list[int]:
        """Ids of the model's own segmentation."""
        ids = []
        for start, at, piece in self._merged(unit) if self.by_merges else self._best(unit):
            if piece != self.unknown:
                ids.append(piece)
            elif self.bytes:
                ids += [self.bytes[b] for b in reversed(unit[start:at].encode("utf-8", "surrogatepass"))]
            elif not ids or ids[-1] != piece:  # unknown characters in a row are one
                ids.append(piece)
        return ids[::-1]

    def normalize(self, text: str | None) -> str:
        return self.model.normalize(text) if text else ""

    def encode(self, normalized: str) -> np.ndarray:
        """Ids of a whole normalized text; each distinct unit is segmented once."""
        if self.table.full:
            self._clear()
        rows = self.table.rows(self.units.findall(normalized))
        if self.table.new:
            found = [self.segment(u) for u in self.table.take_new()]
            self.ids.extend(np.array([i for ids in found for i in ids], np.int32), np.array([len(ids) for ids in found]))
        ids = self.ids.gather(rows)
        if not self.bytes and len(ids):  # unknown characters may also meet where units do
            ids = ids[np.concatenate([[True], (ids[1:] != self.unknown) | (ids[:-1] != self.unknown)])]
        return ids

    def decode(self, ids: np.ndarray) -> str:
        """The normalized text of ids, with its white space still marked."""
        return b"".join(map(self.decoded.__getitem__, ids.tolist())).decode("utf-8", "replace")


def plain(normalized: str) -> str:
    """Normalized text as people write it: the space set before the first word goes."""
    return normalized.removeprefix(SPACE).replace(SPACE, " ")


def codec(model: bytes) -> PieceCodec:
    return held(PieceCodec, model)


def encode(text: Column, model: bytes) -> Column:
    """Piece ids of each row's whole text (``array<int>``); none for null and empty texts."""

    @F.pandas_udf("array<int>")
    def ids(texts: pd.Series) -> pd.Series:
        own = codec(model)
        return pd.Series([own.encode(own.normalize(t)) for t in texts], dtype=object)

    return ids(text)


def decode(ids: Column, model: bytes) -> Column:
    """The text that ids stand for; null for null."""

    @F.pandas_udf("string")
    def texts(rows: pd.Series) -> pd.Series:
        own = codec(model)
        return pd.Series([None if r is None else plain(own.decode(np.asarray(r))) for r in rows], dtype=object)

    return texts(ids)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all ``documents`` and decode them again.

    Returns ``doc_id``, ``ids``, ``n_ids`` and ``round_trip``: whether the ids
    decode to the normalized text.
    """
    model = read_model()

    @F.pandas_udf("ids array<int>, round_trip boolean")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = codec(model)
        for texts in batches:
            for i in range(0, len(texts), ROWS):  # ids take more room than text, so few rows wait for the rest of their batch
                normalized = [own.normalize(t) for t in texts.iloc[i:i + ROWS]]
                ids = [own.encode(t) for t in normalized]
                yield pd.DataFrame({"ids": pd.Series(ids, dtype=object), "round_trip": [own.decode(i) == t for i, t in zip(ids, normalized)]})

    found = read_table(spark, data_dir, "documents").select("doc_id", both("text").alias("found"))
    return found.select("doc_id", "found.ids", F.size("found.ids").cast("long").alias("n_ids"), "found.round_trip")
