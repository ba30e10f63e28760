"""Aligns the tokens of two tokenizers over the same texts.

Where a token of both ends at the same byte, the text is cut; the tokens
between two cuts form a group, and those of both sides are linked. Tasks work
on Arrow tables: lists of ids are flattened, ends come from running sums
within each document, and joins on document and end find the cuts. A block of
documents adds up its own id pairs, Spark merges the blocks' counts, and each
block gets back the merged counts of its own pairs.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lakeshore.llm.bpe import byte_letters, read_vocabulary
from lakeshore.llm.pieces import SPACE, read_model
from lakeshore.llm.words import Slices, WordTable, held
from lakeshore.session import cut_lineage, read_table

BYTE_VOCABULARY = "byte_bpe_50k.json"
#: Characters that are joined at once, and that share one table of id pairs.
SLICE, BLOCK = 1 << 19, 1 << 23
#: A space after a word. No token spans it, and both encoders set a space first, so what stands between is encoded on its own.
_CUT = re.compile(r"(?<=\S) (?!\Z)")
_B_BITS = 32

_DOCUMENT = [("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups_sha256", pa.string())]
_BLOCKS = pa.schema([("block", pa.int64()), ("doc_id", pa.int64()), *_DOCUMENT,
                     ("links", pa.list_(pa.int32())), ("times", pa.list_(pa.int32())),  # a document's id pairs, as places in the block's table
                     ("pairs", pa.list_(pa.int64())), ("held_by", pa.list_(pa.int32()))])  # the block's table: id pairs, and how many documents hold each
_COUNTED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


class Side:
    """One tokenizer: the ids of known words, the bytes of each id, and its number as text before each separator."""

    def __init__(self, encode, spelled: list[bytes], within: str, last: str):
        self.encode, self.words = encode, Slices(np.int32)
        self.bytes = pa.array(spelled, pa.binary())
        self.sizes = pc.binary_length(self.bytes).cast(pa.int64())
        self.text = [f"{i}{separator}" for separator in (within, last) for i in range(len(spelled))]

    def learn(self, words: list[str]) -> None:
        ids = self.encode(words)
        self.words.extend(np.fromiter(chain.from_iterable(ids), np.int32), np.fromiter(map(len, ids), np.int64, len(ids)))


class Tokens:
    """Ids of a slice of documents, flattened, with the document and the end in bytes of each token."""

    def __init__(self, side: Side, rows: np.ndarray, words: np.ndarray):
        """``rows``: the words of all documents in a row; ``words``: how many each document has."""
        documents, ends = len(words), np.concatenate([[0], np.cumsum(side.words.lengths(rows))])
        lists = pa.ListArray.from_arrays(pa.array(ends[np.concatenate([[0], np.cumsum(words)])], pa.int32()), pa.array(side.words.gather(rows)))
        self.ids, self.doc = pc.list_flatten(lists), pc.list_parent_indices(lists).cast(pa.int32())
        self.joined = pc.take(side.bytes, self.ids)
        sizes = pc.take(side.sizes, self.ids)
        self.totals = np.bincount(self.doc, sizes, documents).astype(np.int64)
        # the running sum within each document: all sizes so far, without those of earlier documents
        before = pa.array(np.cumsum(self.totals) - self.totals)
        self.end = pc.subtract(pc.cumulative_sum(sizes), pc.take(before, self.doc))

    def spelled(self) -> list[memoryview]:
        """Each document's joined bytes."""
        data, ends = memoryview(self.joined.buffers()[2] or b"").cast("B"), np.cumsum(self.totals)
        return [data[a:b] for a, b in zip(ends - self.totals, ends)]

    def keep(self, documents: np.ndarray) -> None:
        kept = pc.take(pa.array(documents), self.doc)
        self.ids, self.doc, self.end = (x.filter(kept) for x in (self.ids, self.doc, self.end))


class Aligner:
    """Groups and links of whole texts under a byte-level vocabulary (A) and a piece model that sets a space first (B)."""

    def __init__(self, models: tuple[str, bytes]):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        vocabulary, model = models
        by_bytes, by_pieces = Tokenizer.from_str(vocabulary), SentencePieceProcessor(model_proto=model)
        by_bytes.encode_special_tokens = True  # their names in a text are plain text
        letters = byte_letters()
        entries = [by_bytes.id_to_token(i) or "" for i in range(by_bytes.get_vocab_size())]
        pieces = [by_pieces.id_to_piece(i) for i in range(by_pieces.get_piece_size())]
        self.a = Side(lambda texts: [e.ids for e in by_bytes.encode_batch_fast([f" {t}" for t in texts], add_special_tokens=False)],
                      [bytes(letters[c] for c in e) for e in entries], ",", "|")
        self.b = Side(lambda texts: by_pieces.encode(texts, num_threads=1),
                      [bytes([int(p[3:5], 16)]) if by_pieces.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)], ",", ";")
        self.text = pa.array(self.a.text + self.b.text, pa.binary())
        crossing = any(SPACE in p.lstrip(SPACE) for p in pieces)
        self.split = (lambda text: [text]) if crossing else _CUT.split
        self._clear()

    def _clear(self) -> None:
        self.table = WordTable()
        self.a.words, self.b.words = Slices(np.int32), Slices(np.int32)

    def align(self, texts: list[str | None]) -> tuple[list[pa.Array], pa.Table]:
        """For each text the columns of ``_DOCUMENT``; and the table of links: ``doc`` (place of the text), ``pair``, ``times``."""
        n = len(texts)
        if self.table.full:
            self._clear()
        words = [self.split(t) if t else [] for t in texts]
        rows = self.table.rows([*chain.from_iterable(words)])
        if self.table.new:
            new = self.table.take_new()
            self.a.learn(new)
            self.b.learn(new)
        a, b = (Tokens(side, rows, np.array([*map(len, words)])) for side in (self.a, self.b))
        same = np.array([bool(t) and x == y == f" {t}".encode() for t, x, y in zip(texts, a.spelled(), b.spelled())], bool)
        a.keep(same)
        b.keep(same)

        at = lambda tokens, name: pa.table({"doc": tokens.doc, "end": tokens.end, name: np.arange(len(tokens.ids))})
        cuts = at(a, "a").join(at(b, "b"), ["doc", "end"], join_type="inner", use_threads=False).sort_by("a")
        last_a, last_b, doc = (cuts[c].to_numpy() for c in ("a", "b", "doc"))
        sizes_a, sizes_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        groups = np.arange(len(cuts))
        of = lambda tokens, sizes, name: pa.table({"group": np.repeat(groups, sizes), "doc": tokens.doc, name: tokens.ids.cast(pa.int64())})
        links = of(a, sizes_a, "a").join(of(b, sizes_b, "b").drop(["doc"]), "group", join_type="inner", use_threads=False)
        pair = pc.bit_wise_or(pc.shift_left(links["a"], _B_BITS), links["b"])
        counted = (pa.table({"doc": links["doc"], "pair": pair}).group_by(["doc", "pair"], use_threads=False)
                   .aggregate([([], "count_all")]).rename_columns(["doc", "pair", "times"]))

        count = lambda weights=None: np.bincount(doc, weights, n).astype(np.int64)
        n_a, n_b = count(sizes_a), count(sizes_b)
        digests = self._digests(a, b, sizes_a, sizes_b, last_a, last_b, n_a + n_b)
        return [pa.array(x) for x in (n_a, n_b, count(), count(sizes_a * sizes_b))] + [pa.array(digests, pa.string())], counted

    def _digests(self, a: Tokens, b: Tokens, sizes_a, sizes_b, last_a, last_b, lengths: np.ndarray) -> list[str]:
        """SHA-256 of each document's groups as text: its A ids, a bar, its B ids; groups are parted by semicolons."""
        order = np.empty(len(a.ids) + len(b.ids), np.int64)
        spelled_a, spelled_b = a.ids.to_numpy().astype(np.int64), b.ids.to_numpy() + len(self.a.text)
        spelled_a[last_a] += len(self.a.bytes)
        spelled_b[last_b] += len(self.b.bytes)
        order[np.arange(len(spelled_a)) + np.repeat(last_b + 1 - sizes_b, sizes_a)] = spelled_a
        order[np.arange(len(spelled_b)) + np.repeat(last_a + 1, sizes_b)] = spelled_b
        text = pc.take(self.text, pa.array(order))
        offsets, data = np.frombuffer(text.buffers()[1], np.int32, len(text) + 1), memoryview(text.buffers()[2] or b"")
        ends = np.cumsum(lengths)
        return [sha256(data[offsets[e - k]:offsets[e] - 1]).hexdigest() if k else "" for e, k in zip(ends, lengths)]


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, list[str | None]]]:
    """Rows of a batch, few enough at a time that their texts hold ``SLICE`` characters or are one."""
    texts, first, held_ = [], 0, 0
    for text in batch.column("text"):
        texts.append(text.as_py())
        held_ += len(texts[-1] or "")
        if held_ >= SLICE:
            yield batch.column("doc_id").slice(first, len(texts)), texts
            texts, first, held_ = [], first + len(texts), 0
    if texts:
        yield batch.column("doc_id").slice(first, len(texts)), texts


def _lists(values: pa.Array, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), values)


def _block(block: int, ids: list[pa.Array], columns: list[list[pa.Array]], links: list[pa.Table]) -> Iterator[pa.RecordBatch]:
    """One row for each document of a block, then one with the block's table of pairs."""
    table = pa.concat_tables(links).combine_chunks().sort_by("doc")
    places = table["pair"].combine_chunks().dictionary_encode()
    held_by = pa.table({"place": places.indices}).group_by("place", use_threads=False).aggregate([([], "count_all")]).sort_by("place")
    documents = [pa.concat_arrays(ids), *(pa.concat_arrays(c) for c in zip(*columns))]
    n = len(documents[0])
    each = np.bincount(table["doc"], minlength=n)
    rows = [pa.array(np.full(n, block)), *documents, _lists(places.indices, each), _lists(table["times"].combine_chunks().cast(pa.int32()), each)]
    yield pa.RecordBatch.from_arrays([*rows, pa.nulls(n, pa.list_(pa.int64())), pa.nulls(n, pa.list_(pa.int32()))], schema=_BLOCKS)
    own = [_lists(places.dictionary, [len(places.dictionary)]), _lists(held_by["count_all"].combine_chunks().cast(pa.int32()), [len(held_by)])]
    nothing = [pa.nulls(1, f.type) for f in list(_BLOCKS)[1:-2]]
    yield pa.RecordBatch.from_arrays([pa.array([block]), *nothing, *own], schema=_BLOCKS)


def aligned_blocks(docs: DataFrame, vocabulary: str, model: bytes) -> DataFrame:
    """Align every whole text; rows as ``_BLOCKS`` says. A text is never cut between blocks."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block = held(Aligner, (vocabulary, model)), TaskContext.get().partitionId() << 32
        ids, columns, links, documents, size = [], [], [], 0, 0
        for batch in batches:
            for own, texts in _slices(batch):
                found, counted = aligner.align(texts)
                ids.append(own)
                columns.append(found)
                links.append(counted.set_column(0, "doc", pc.add(counted["doc"], pa.scalar(documents, pa.int32()))))
                documents += len(texts)
                size += sum(len(t or "") for t in texts)
                if size >= BLOCK:
                    yield from _block(block, ids, columns, links)
                    ids, columns, links, documents, size, block = [], [], [], 0, 0, block + 1
        if ids:
            yield from _block(block, ids, columns, links)

    types = {pa.int64(): "long", pa.string(): "string", pa.list_(pa.int32()): "array<int>", pa.list_(pa.int64()): "array<long>"}
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(align, ", ".join(f"{f.name} {types[f.type]}" for f in _BLOCKS))


def pair_counts(blocks: DataFrame) -> DataFrame:
    """How many documents of all blocks hold each id pair linked (``count``), and whether no pair of its A id has more (``best``)."""
    partial = blocks.where("pairs is not null").select(F.explode(F.arrays_zip("pairs", "held_by")).alias("p"))
    counts = partial.groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.held_by").alias("count"))
    highest = F.max("count").over(Window.partitionBy(F.shiftright("pair", _B_BITS)))
    return counts.select("pair", "count", (F.col("count") == highest).alias("best"))


def _count_links(documents: pa.Table, counts: pa.Table) -> pa.Table:
    """Sums over the links of each document of one block, by the merged counts of the block's pairs."""
    documents, counts = documents.combine_chunks(), counts.sort_by("place")
    links, times = (pc.list_flatten(documents[c]).combine_chunks() for c in ("links", "times"))
    doc, n = pc.list_parent_indices(documents["links"]).combine_chunks(), len(documents)
    table = pa.table({"doc": doc, "count": pc.multiply(pc.take(counts["count"], links), times.cast(pa.int64())),
                      "best": pc.multiply(pc.take(counts["best"], links).cast(pa.int64()), times.cast(pa.int64()))})
    sums = table.group_by("doc", use_threads=False).aggregate([("best", "sum"), ("count", "sum")])
    totals = np.zeros((2, n), np.int64)
    totals[:, sums["doc"]] = sums["best_sum"], sums["count_sum"]
    columns = [documents[c] for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links")]
    return pa.table([*columns, pa.array(totals[0]), pa.array(totals[1]), documents["groups_sha256"]], [f.split()[0] for f in _COUNTED.split(", ")])


def align_documents(docs: DataFrame, vocabulary: str, model: bytes) -> DataFrame:
    """Tokens, groups and links of every document, one row for each row of ``docs``.

    ``n_best`` counts the links whose pair is held by as many documents as any
    pair of the same A id; ``count_sum`` adds up these document counts over all
    links. Null and empty texts, and texts that either tokenizer changes, have
    no tokens. A repeated row counts as another document. Columns other than
    ``doc_id`` and ``text`` are ignored.
    """
    blocks = cut_lineage(aligned_blocks(docs, vocabulary, model), docs.sparkSession, "alignment")
    own = blocks.where("pairs is not null").select("block", F.posexplode("pairs").alias("place", "pair"))
    merged = own.join(pair_counts(blocks), "pair").select(F.col("block").alias("of"), "place", "count", "best")
    documents = blocks.where("pairs is null").select("block", "doc_id", *(n for n, _ in _DOCUMENT), "links", "times")
    return documents.groupBy("block").cogroup(merged.groupBy("of")).applyInArrow(_count_links, _COUNTED)


def document_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` under the byte-level vocabulary and the piece model in ``$TOKENIZER_DIR``."""
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], BYTE_VOCABULARY))
    return align_documents(read_table(spark, data_dir, "documents"), vocabulary, read_model())
