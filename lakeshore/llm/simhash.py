"""Near-duplicate documents by SimHash fingerprints, found through Golay-code fuzzy keys."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.components import components
from lakeshore.llm.golay import fuzzy_keys
from lakeshore.session import cut_lineage, read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
#: Fingerprints compared in one task; keys with more are dealt out as pairs of blocks.
BLOCK = 20_000
_HASHES = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a whole text, as a signed 64-bit integer.

    A-Z are lower-cased and words end at ASCII white space. A text with fewer
    words than a shingle counts as one shingle; one without words, or null,
    has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        words = [b" ".join(words)]
        shingles = iter(words)
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
        words = words[shingle_words - 1:]
    ones = np.zeros(64, np.int64)
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    for start in range(0, len(words), _HASHES):
        part = np.fromiter(hashes, np.uint64, min(_HASHES, len(words) - start))
        ones += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(words), bitorder="little").view(np.int64)[0])


def fingerprint_column(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of each row's text (BIGINT, never null)."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return texts.map(partial(fingerprint, shingle_words=shingle_words)).astype("int64")

    return fingerprints(text)


def _keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        prints = batch["fp"].to_numpy(np.int64)
        rows, keys = fuzzy_keys(prints)
        yield pd.DataFrame({"key": keys, "fp": prints[rows]})


def spanning_links(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links from the smallest fingerprint of each group that pairs within ``max_bits`` connect to the others in it."""
    rest, roots, found = np.sort(prints), [], []
    while len(rest):
        root, rest = rest[0], rest[1:]
        waiting = [root]
        while waiting and len(rest):
            near = np.bitwise_count(rest ^ waiting.pop()) <= max_bits
            if near.any():
                hit, rest = rest[near], rest[~near]
                waiting.extend(hit)
                found.append(hit)
                roots.append(np.full(len(hit), root))
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate(roots), np.concatenate(found)


def _links(batches: Iterator[pd.DataFrame], max_bits: int) -> Iterator[pd.DataFrame]:
    """Compare the fingerprints of each run of equal ``key`` and ``part``; rows come sorted by them."""
    held: list[pd.DataFrame] = []

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        group = (rows["key"].to_numpy(np.int64) << 32) | rows["part"].to_numpy(np.int64)
        prints = rows["fp"].to_numpy(np.int64)
        starts = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
        sizes = np.diff(np.append(starts, len(group)))
        a, b = [], []
        two = starts[sizes == 2]  # by far the most common case beside single rows
        near = np.bitwise_count(prints[two] ^ prints[two + 1]) <= max_bits
        a.append(prints[two[near]])
        b.append(prints[two[near] + 1])
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
            for out, found in zip((a, b), spanning_links(prints[start:start + size], max_bits)):
                out.append(found)
        return pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)})

    for batch in batches:
        if not len(batch):
            continue
        last = (batch["key"] == batch["key"].iat[-1]) & (batch["part"] == batch["part"].iat[-1])
        if last.all() and held and (held[0].iloc[0][["key", "part"]] == batch.iloc[0][["key", "part"]]).all():
            held.append(batch)
            continue
        yield compare(pd.concat([*held, batch[~last]]))
        held = [batch[last]]
    if held:
        yield compare(pd.concat(held))


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, block: int = BLOCK) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints ``fp`` at most ``max_bits`` (up to 3) apart.

    Fingerprints meet under their fuzzy keys and are verified bit by bit.
    A key with more than ``block`` of them is dealt out to tasks as pairs of
    blocks, so no task holds a whole hot key and every pair still meets.
    """
    if max_bits > 3:
        raise ValueError("the fuzzy keys find fingerprints up to 3 bits apart")
    keys = prints.select("fp").mapInPandas(_keys, "key long, fp long")
    hot = keys.groupBy("key").count().where(F.col("count") > block).select("key", F.ceil(F.col("count") / block).alias("blocks"))
    dealt = keys.join(hot, "key", "left").withColumn("own", F.expr("pmod(xxhash64(fp), coalesce(blocks, 1))"))
    dealt = dealt.select("key", "fp", "own", F.explode(F.expr("sequence(0L, coalesce(blocks, 1L) - 1)")).alias("other"))
    dealt = dealt.select("key", "fp", F.expr("greatest(own, other) * (greatest(own, other) + 1) div 2 + least(own, other)").alias("part"))
    dealt = dealt.repartition("key", "part").sortWithinPartitions("key", "part")
    return dealt.mapInPandas(partial(_links, max_bits=max_bits), "a long, b long")


def fingerprint_components(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Group the distinct fingerprints ``fp`` that links connect: ``node``, ``component`` (linked ones only)."""
    return components(near_links(prints, max_bits))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint and near-duplicate group of every row: ``doc_id``, ``fp``, ``component_id``.

    Texts with equal fingerprints, empty and null ones included, are one node,
    so copies never become pairs. ``component_id`` is the smallest ``doc_id``
    that links reach, and null only if the whole group has null ids. Repeated
    rows are returned as often as they occur; other columns are not read.
    """
    rows = cut_lineage(docs.select("doc_id", fingerprint_column(F.col("text"), shingle_words).alias("fp")),
                       docs.sparkSession, "fingerprints")
    smallest = rows.groupBy("fp").agg(F.min("doc_id").alias("doc"))
    groups = fingerprint_components(smallest, max_bits)
    labelled = smallest.join(groups, smallest.fp == groups.node, "left").select(
        "fp", "doc", F.coalesce("component", "fp").alias("component"))
    ids = labelled.groupBy("component").agg(F.min("doc").alias("component_id"))
    return rows.join(labelled.join(ids, "component").select("fp", "component_id"), "fp").select("doc_id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Keep one row of every near-duplicate group, the one with the smallest ``doc_id``; all columns stay.

    The rows are numbered in a written copy first, so exactly one of several
    equal rows stays, and a task that runs again decides alike.
    """
    spark, names = docs.sparkSession, docs.columns
    numbered = cut_lineage(docs.select(
        F.struct(*[docs[c] for c in names]).alias("doc"), F.monotonically_increasing_id().alias("row"),
        docs["doc_id"].alias("doc_id"), fingerprint_column(docs["text"], shingle_words).alias("fp")), spark, "numbered")
    first = numbered.groupBy("fp").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first"))
    groups = fingerprint_components(first, max_bits)
    kept = (first.join(groups, first.fp == groups.node, "left").groupBy(F.coalesce("component", "fp"))
            .agg(F.min("first").alias("first")).select(F.col("first.row").alias("row")))
    return numbered.join(kept, "row", "left_semi").select("doc.*")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``: ``doc_id``, ``fingerprint`` (hex), ``component_id``."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
