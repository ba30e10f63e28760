"""The corpus pipeline: from raw documents to packed training sequences.

Every stage takes (spark, docs, data_dir) and returns a DataFrame. It is
written as Parquet before the next stage reads it, so a lost executor or a
restart costs one stage. All stages but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm import bpe, language, packing, quality, secrets, simhash
from lakeshore.session import read_table, work_dir


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, fitted on ``labels``, does not take for good and clean."""
    return quality.keep_good_documents(docs, read_table(spark, data_dir, "labels"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a clear language."""
    return language.keep_clear_languages(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask secrets in the text and count its characters anew."""
    masked = secrets.mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize what is left and pack it into sequences."""
    return packing.pack_documents(docs, bpe.read_vocabulary())


STAGES = [
    ("quality classifier", keep_good),
    ("language id", keep_known_languages),
    ("near-duplicates", drop_near_copies),
    ("secret scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written to the shared folder and read again."""
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{work_dir(spark, 'corpus')}/stage-{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
