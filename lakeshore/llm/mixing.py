"""Mixes document sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order, repeated as often
as its target needs. A document's virtual finish time is the number of words
its queue has given by then, divided by the queue's target. Sorted by finish
time over all sources, the mix holds every source in its target share at any
point, and ends where the budget is used up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.session import cut_lineage, read_table

#: Weights that the sources get in turn.
WEIGHTS = (5, 2, 1)
#: How often the mix may take a document, at most.
REPEATS = 3
#: Parts of a queue, and of the virtual time until all targets are met. One task sorts one part at a time.
PARTS = 4096
_WORD = r"[^\x20\x09-\x0D]+"


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size``, the words of the whole text; null texts have none."""
    words = F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long")
    # a text key for each queue, null after all others, so that joins and windows meet no null
    queue = F.coalesce(F.concat(F.lit("1"), F.col("source")), F.lit("2"))
    return docs.select("doc_id", "source", words.alias("size"), queue.alias("queue"))


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, repeats: int = REPEATS) -> DataFrame:
    """Words to take from each source: ``queue``, ``source_size``, ``target``, ``budget``.

    Sources in code-point order, null last, take ``weights`` in turn and share
    the words of all documents. No target exceeds ``repeats`` times its source's
    size; what is above goes to the others by weight. That fills all sources to
    one level of words for each weight, the highest that any number of
    full sources leaves to the rest. The table has one row for each source.
    """
    everywhere, by_name = Window.partitionBy(), Window.orderBy("queue")
    totals = sizes.groupBy("queue").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    shares = totals.select("*", F.sum("source_size").over(everywhere).alias("budget"), (F.col("source_size") * repeats).alias("most"),
                           F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")).alias("weight"))
    fullest_first = Window.orderBy(F.col("most") / F.col("weight"), "queue").rowsBetween(Window.unboundedPreceding, -1)
    full = lambda c: F.coalesce(F.sum(c).over(fullest_first), F.lit(0))
    level = (F.col("budget") - full("most")) / (F.sum("weight").over(everywhere) - full("weight"))
    levels = shares.withColumn("level", level)
    target = F.least(F.col("most").cast("double"), F.col("weight") * F.max("level").over(everywhere))
    return levels.select("queue", "source_size", target.alias("target"), "budget")


def _ahead(value: Column | str, window) -> Column:
    """Sum of ``value`` over the rows before this one."""
    return F.coalesce(F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def queue_documents(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Each document with the words that its shuffled queue gives before it (``start``).

    Queues are cut into parts by the shuffling hash. Only the parts' totals are
    added up along a queue, so a source with most of the documents is spread
    over as many tasks as any other rows.
    """
    hashed = sizes.withColumn("shuffled", F.xxhash64("doc_id", "size", F.lit("mix")))
    parts = hashed.withColumn("part", F.shiftright(F.shiftrightunsigned("shuffled", 32) * PARTS, 32))
    order = Window.partitionBy("queue", "part").orderBy("shuffled", "doc_id", "size")
    placed = parts.select("*", F.row_number().over(order).alias("place"), _ahead("size", order).alias("inside"))
    totals = parts.groupBy("queue", "part").agg(F.sum("size").alias("words"))
    before = totals.select("queue", "part", _ahead("words", Window.partitionBy("queue").orderBy("part")).alias("before"))
    return (placed.join(before.join(targets, "queue"), ["queue", "part"])
            .withColumn("start", F.col("before") + F.col("inside")).drop("shuffled", "before", "inside"))


def mix(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, repeats: int = REPEATS) -> DataFrame:
    """The mix as a queue of document copies: ``copy`` (from 0), virtual ``finish`` time, ``position`` and ``taken`` words.

    Sorted by ``position``, the copies with ``taken`` words are the mix. A
    document in which its source reaches its target counts up to there, so
    sources meet their targets to the word. Each document has at least one row;
    beyond the budget nothing is taken.
    """
    queued = queue_documents(sizes, source_targets(sizes, weights, repeats))
    goal = F.ceil("target")
    copies = F.greatest(F.lit(1), F.least(F.lit(repeats), F.ceil(F.try_divide(goal - F.col("start"), F.col("source_size"))))).cast("int")
    entries = (queued.withColumn("copy", F.explode(F.sequence(F.lit(0), F.coalesce(copies, F.lit(1)) - 1)))
               .withColumn("start", F.col("start") + F.col("copy") * F.col("source_size")))
    words = F.when(F.col("start") < goal, F.least("size", goal - F.col("start"))).otherwise(F.col("size"))
    entries = entries.withColumn("words", words)
    finish = F.coalesce(F.try_divide(F.col("start") + F.col("words"), goal), F.lit(0.0))
    timed = entries.withColumn("finish", finish).withColumn("span", F.floor(F.col("finish") * PARTS))
    # the global sort: ranges of time follow one another, and each is sorted on its own
    spans = timed.groupBy("span").agg(F.sum("words").alias("all"))
    before = spans.select("span", _ahead("all", Window.orderBy("span")).alias("before"))
    order = Window.partitionBy("span").orderBy("finish", "queue", "start", "part", "place")
    sorted_ = timed.withColumn("inside", _ahead("words", order)).join(before, "span")
    position = F.col("before") + F.col("inside")
    taken = F.greatest(F.lit(0), F.least("words", F.col("budget") - position))
    return sorted_.select("doc_id", "source", "size", "source_size", "target", "queue", "part", "place", "copy", "finish",
                          position.alias("position"), taken.cast("long").alias("taken"))


def mix_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, repeats: int = REPEATS) -> DataFrame:
    """How many words the mix takes of each document: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``.

    One row for each row of ``docs``, repeated rows included. A null source is
    one source, the last. Null and empty texts have size 0 and give nothing.
    Texts are read once, to count their words. Runs over the same rows agree.
    """
    sizes = cut_lineage(document_sizes(docs), docs.sparkSession, "sizes")
    row = ["queue", "part", "place", "doc_id", "size", "source_size", "target"]
    return mix(sizes, weights, repeats).groupBy(*row).agg(F.sum("taken").alias("taken")).select(*row[3:], "taken")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all ``documents``, whose sources weigh 5, 2 and 1 in turn."""
    return mix_documents(read_table(spark, data_dir, "documents"))
