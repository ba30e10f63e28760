"""Token-id files: raw id payloads in document order, each with a minimal perfect hash index of its documents.

A shard file is written through Spark's own writer, so it lands on any file
system that Spark can write to, and a task that runs again leaves no half
file. Its layout, all little-endian and in this order:

* header: eight unsigned 64-bit integers (see ``HEADER``);
* one signed 64-bit key for each document, then one byte that is 0 where the key is null;
* one unsigned 64-bit offset for each document and for the end, in ids;
* the index: a 32-bit displacement for each bucket, then for each slot a
  32-bit fingerprint of its key and the row of the key's first document;
* the ids, in 2 or 4 bytes each; and a line feed that closes the file.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.bpe import encoder, read_vocabulary
from lakeshore.session import read_table, work_dir

HEADER = ("magic", "part", "number", "documents", "keys", "buckets", "ids", "id_bytes")
MAGIC = 0x3153444954454B41
SHARD_IDS = 1 << 22
SHARD_DOCUMENTS = 1 << 16
_KEYS_PER_BUCKET = 4
_DIRECT = 1 << 31
_FINGERPRINT = 0


def _mix(keys: np.ndarray, seed) -> np.ndarray:
    """A 64-bit hash of each key for each seed."""
    x = keys.view(np.uint64) ^ (np.asarray(seed, np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def perfect_hash(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Displacements that send ``n`` distinct keys to ``n`` different slots, and each key's slot.

    Keys fall into buckets. From the fullest bucket down, the first seed that
    sends all its keys to free slots is kept; a bucket of one key names its
    slot directly.
    """
    n = len(keys)
    buckets = n // _KEYS_PER_BUCKET + 1
    bucket = (_mix(keys, 1) % np.uint64(buckets)).astype(np.int64)
    sizes = np.bincount(bucket, minlength=buckets)
    members = np.split(np.argsort(bucket, kind="stable"), np.cumsum(sizes)[:-1])
    displacement, slots, free = np.zeros(buckets, np.uint32), np.zeros(n, np.int64), np.ones(n, bool)
    for b in np.argsort(-sizes, kind="stable")[:np.count_nonzero(sizes > 1)]:
        own, first = keys[members[b]], 2
        while True:
            seeds = np.arange(first, first + 32)
            tried = (_mix(own, seeds[:, None]) % np.uint64(n)).astype(np.int64)
            ordered = np.sort(tried, axis=1)
            fits = free[tried].all(1) & (ordered[:, 1:] != ordered[:, :-1]).all(1)
            if fits.any():
                break
            first += 32
        chosen = int(fits.argmax())
        displacement[b], slots[members[b]] = seeds[chosen], tried[chosen]
        free[tried[chosen]] = False
    single = np.flatnonzero(sizes == 1)
    rest = np.flatnonzero(free)
    displacement[single] = _DIRECT | rest
    slots[[members[b][0] for b in single]] = rest
    return displacement, slots


def find_slots(keys: np.ndarray, displacement: np.ndarray, n: int) -> np.ndarray:
    """The slot that each key would have; constant time for a key."""
    d = displacement[(_mix(keys, 1) % np.uint64(len(displacement))).astype(np.int64)].astype(np.int64)
    return np.where(d & _DIRECT, d & ~_DIRECT, (_mix(keys, d) % np.uint64(n)).astype(np.int64))


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (_mix(keys, _FINGERPRINT) >> np.uint64(32)).astype(np.uint32)


def pack_shard(part: int, number: int, keys: list[int | None], documents: list[np.ndarray]) -> bytes:
    """One shard file's bytes, without the closing line feed. Equal keys must follow one another."""
    valid = np.array([k is not None for k in keys], np.uint8)
    numbers = np.array([k or 0 for k in keys], np.int64)
    rows = np.flatnonzero(valid)
    distinct, first = np.unique(numbers[rows], return_index=True)
    displacement, slots = perfect_hash(distinct)
    prints, firsts = np.zeros(len(distinct), np.uint32), np.zeros(len(distinct), np.uint32)
    prints[slots], firsts[slots] = _fingerprints(distinct), rows[first]
    ids = np.concatenate(documents)
    width = 2 if ids.max(initial=0) < 1 << 16 else 4
    header = np.array([MAGIC, part, number, len(keys), len(distinct), len(displacement), len(ids), width], np.uint64)
    offsets = np.cumsum([0, *map(len, documents)], dtype=np.uint64)
    return b"".join(x.tobytes() for x in (header, numbers, valid, offsets, displacement, prints, firsts, ids.astype(f"<u{width}")))


class Shard:
    """Reads one shard file's bytes."""

    def __init__(self, data: bytes):
        self.at, self.data = 0, data
        self.header = dict(zip(HEADER, map(int, self._take(np.uint64, len(HEADER)))))
        if self.header["magic"] != MAGIC:
            raise ValueError("not a token-id file")
        n, keys = self.header["documents"], self.header["keys"]
        self.keys, self.valid = self._take(np.int64, n), self._take(np.uint8, n).astype(bool)
        self.offsets = self._take(np.uint64, n + 1).astype(np.int64)
        self.displacement, self.prints, self.firsts = self._take(np.uint32, self.header["buckets"]), self._take(np.uint32, keys), self._take(np.uint32, keys)
        self.ids = self._take(f"<u{self.header['id_bytes']}", self.header["ids"])

    def _take(self, kind, count: int) -> np.ndarray:
        found = np.frombuffer(self.data, kind, count, self.at)
        self.at += found.nbytes
        return found

    def document(self, row: int) -> np.ndarray:
        return self.ids[self.offsets[row]:self.offsets[row + 1]].astype(np.uint32)

    def first_rows(self, keys: np.ndarray) -> np.ndarray:
        """The row of each key's first document by the index, -1 for unknown keys; constant time for a key."""
        if not len(self.prints):
            return np.full(len(keys), -1)
        slots = find_slots(keys, self.displacement, len(self.prints))
        return np.where(self.prints[slots] == _fingerprints(keys), self.firsts[slots].astype(np.int64), -1)

    def rows(self) -> np.ndarray:
        """The row of every document, looked up by its key. Documents of one key follow its first; those without a key come first of all."""
        own = self.keys[self.valid]
        _, first, which = np.unique(own, return_index=True, return_inverse=True)
        found = self.first_rows(own) + np.arange(len(own)) - first[which]
        return np.concatenate([np.flatnonzero(~self.valid), found])

    def find(self, key: int) -> list[np.ndarray]:
        """Ids of the documents with a key: one slot and one fingerprint are looked at, whatever the shard's size."""
        row, found = int(self.first_rows(np.array([key], np.int64))[0]), []
        while 0 <= row < len(self.keys) and self.valid[row] and self.keys[row] == key:
            found.append(self.document(row))
            row += 1
        return found


def write_token_files(docs: DataFrame, folder: str, vocabulary: str) -> None:
    """Encode every whole text and write the ids to ``folder`` in ascending ``doc_id`` order, null ids first.

    Null texts are empty documents, which hold the end id alone. Rows of one
    id may span shards and tasks, so a repeated id is no hot spot.
    """

    def shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, part, number = encoder(vocabulary).encode_all, TaskContext.get().partitionId(), 0
        keys, documents, size = [], [], 0
        for batch in batches:
            for key, ids in zip(batch["key"], encode(batch["text"])):
                keys.append(int(key) if key else None)
                documents.append(ids)
                size += len(documents[-1])
                if size >= SHARD_IDS or len(keys) >= SHARD_DOCUMENTS:
                    yield pd.DataFrame({"shard": [pack_shard(part, number, keys, documents)]})
                    keys, documents, size, number = [], [], 0, number + 1
        if keys:
            yield pd.DataFrame({"shard": [pack_shard(part, number, keys, documents)]})

    # ids travel as text: a null among pandas integers would turn them into inexact floats
    rows = docs.select("doc_id", "text").repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id")
    rows = rows.select(F.col("doc_id").cast("string").alias("key"), "text")
    packed = rows.mapInPandas(shards, "shard binary").select(F.col("shard").cast("string").alias("value"))
    packed.write.option("maxRecordsPerFile", 1).text(folder)


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a folder, each found by its key in its shard's hash index: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32``."""

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for data in batch["content"]:
                shard = Shard(data)
                rows = shard.rows()
                keys = pd.array(shard.keys[rows], "Int64")
                keys[~shard.valid[rows]] = None
                yield pd.DataFrame({
                    "part": shard.header["part"], "number": shard.header["number"],
                    "doc_id": keys, "start": shard.offsets[rows], "n_tokens": np.diff(shard.offsets)[rows],
                    "ids_crc32": np.fromiter((crc32(shard.document(r).astype("<u4").tobytes()) for r in rows), np.int64, len(rows))})

    found = _files(spark, folder).select("content").mapInPandas(
        documents, "part long, number long, doc_id long, start long, n_tokens long, ids_crc32 long")
    shards = shard_starts(spark, folder)
    return found.join(shards, ["part", "number"]).select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def shard_starts(spark: SparkSession, folder: str) -> DataFrame:
    """One small row per shard file: ``part``, ``number``, and the ids in all shards ``before`` it."""

    @F.pandas_udf("part long, number long, ids long")
    def header(data: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([np.frombuffer(d, np.uint64, len(HEADER)).astype(np.int64)[[1, 2, 6]] for d in data], columns=["part", "number", "ids"])

    headers = _files(spark, folder).select(header(F.substring("content", 1, 8 * len(HEADER))).alias("h")).select("h.*")
    return headers.selectExpr("part", "number", "sum(ids) over (order by part, number) - ids as before")


def read_documents(spark: SparkSession, folder: str, doc_ids: list[int]) -> DataFrame:
    """Ids of the named documents (``doc_id``, ``ids``), by each shard's hash index. Unknown ids give no row."""

    def lookup(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for data in batch["content"]:
                shard = Shard(data)
                rows = [(key, ids.tolist()) for key in doc_ids for ids in shard.find(key)]
                yield pd.DataFrame(rows, columns=["doc_id", "ids"])

    return _files(spark, folder).select("content").mapInPandas(lookup, "doc_id long, ids array<long>")


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all ``documents`` as token-id files in the shared folder and list what the files hold."""
    folder = work_dir(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), folder, read_vocabulary())
    return read_token_files(spark, folder)
