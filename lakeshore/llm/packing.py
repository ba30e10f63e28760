"""Packs tokenized documents into training sequences with little padding."""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.binpacking import Placement, pack
from lakeshore.llm.bpe import encoder, read_vocabulary
from lakeshore.session import cut_lineage, read_table

SEQUENCE_TOKENS = 4096
_PIECES = "array<struct<piece:int,start:long,length:long,ids_crc32:long,part:int,place:long>>"


def tokenized_pieces(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut every whole text's ids, end id included, into pieces of ``capacity`` tokens; the last may be shorter.

    ``part`` and ``place`` number the pieces of each length within a task.
    """

    @F.pandas_udf(_PIECES)
    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode, part, seen = encoder(vocabulary).encode_all, TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for texts in batches:
            rows = []
            for ids in encode(texts):
                row = []
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    own = ids[start:start + capacity]
                    row.append({"piece": piece, "start": start, "length": len(own), "ids_crc32": crc32(own.astype("<u4").tobytes()),
                                "part": part, "place": int(seen[len(own)])})
                    seen[len(own)] += 1
                rows.append(row)
            yield pd.Series(rows, dtype=object)

    return docs.select(docs["doc_id"], F.explode(cut(docs["text"])).alias("piece")).select("doc_id", "piece.*")


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a stored table of pieces; every sequence is gapless from 0.

    Only the histogram of lengths, at most ``capacity`` rows, comes to the
    driver. What goes back is a list of runs of equal pieces, whose size
    depends on the capacity alone, so it may be broadcast at any data size.
    """
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    runs = pieces.sparkSession.createDataFrame(
        [tuple(map(int, p)) for p in pack(counts)], ", ".join(f"{f} long" for f in Placement._fields))
    ahead = (pieces.groupBy("length", "part").agg((F.max("place") + 1).alias("held"))
             .selectExpr("length", "part", "sum(held) over (partition by length order by part) - held as ahead"))
    ranked = pieces.join(ahead, ["length", "part"]).withColumn("rank", F.col("ahead") + F.col("place")).alias("p")
    inside = (F.col("p.length") == F.col("r.length")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("first") + F.col("count"))
    return ranked.join(F.broadcast(runs.alias("r")), inside).selectExpr(
        "doc_id", "piece", "start", "p.length as length", "ids_crc32", "bin + (rank - first) div each as sequence_id",
        "offset + (rank - first) % each * p.length as offset")


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack all documents into sequences: one row for each piece of a document.

    Null texts are empty documents of one end id. Repeated rows are packed as
    often as they occur; other columns than ``doc_id`` and ``text`` are ignored.
    Texts are tokenized once: their pieces' lengths are stored before packing.
    """
    return pack_pieces(cut_lineage(tokenized_pieces(docs, vocabulary, capacity), docs.sparkSession, "pieces"), capacity)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` in sequences of at most 4096 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), read_vocabulary())
