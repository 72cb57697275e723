"""From raw documents to packed training sequences: filter, remove near-duplicates, mix and pack.

Every stage takes ``(spark, docs, tables_dir)`` and all that the stage before it
kept.  Stages other than the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexdex.llm.mixing import mix_sources, smoothed_weights
from lexdex.llm.near_duplicates import without_near_duplicates
from lexdex.llm.packing import pack_in_order
from lexdex.llm.quality import train_quality
from lexdex.llm.tokens import token_count, vocabulary_path
from lexdex.llm.toxicity import train_toxicity
from lexdex.llm.workers import import_from_here
from lexdex.session import scratch_dir
from lexdex.sources.tables import read_table

SEQUENCE_TOKENS = 2048


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that are toxic with a probability above one half; without labels, all stay."""
    import_from_here(spark)
    model = train_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(model.score(F.col("text")) <= 0.5)


def drop_poor(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that are good with a probability below one half; without labels, all stay."""
    import_from_here(spark)
    model = train_quality(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(model.score(F.col("text")) >= 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles agree by 80 % or more."""
    import_from_here(spark)
    return without_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put all documents in an order in which every stretch has the sources' target weights."""
    whole = docs.select(F.struct(*docs.columns).alias("document"))
    mixed = mix_sources(whole, smoothed_weights(docs), "document.source", "document.text")
    return mixed.orderBy("slot", "place").select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place of every piece of every document in sequences of 2048 tokens, which follow the documents' stored order.

    An end mark is counted with every document.
    """
    import_from_here(spark)
    tokens = docs.select("doc_id", (token_count(F.col("text"), vocabulary_path()) + 1).alias("n_tokens"))
    return pack_in_order(tokens, SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each stage's result is stored before the next reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        path = scratch_dir(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, tables_dir)
