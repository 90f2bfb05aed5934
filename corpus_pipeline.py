"""Prepare a folder of documents for language-model training, stage by stage.

Each stage takes what the one before kept.  ``run`` writes every stage as
Parquet under the shared checkpoint folder and reads it back, so a lost
executor repeats part of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm import mixing, near_duplicates, packing, personal_data, toxicity
from logsift.session import stage_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that are more likely toxic than not, by a model trained on the labelled ones."""
    labels = toxicity.labels_by_document(spark.read.parquet(f"{tables}/labels.parquet"))
    model = toxicity.train(docs, labels)
    return docs.where(toxicity.toxicity(spark, F.col("text"), model)["score"] < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each near-duplicate class."""
    return near_duplicates.keep_one_of_each(spark, docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace personal data, and terms that give it away, by the name of their kind."""
    clean = personal_data.redact_documents(docs)
    return clean.withColumn("n_chars", F.when(F.col("n_chars").isNotNull(), F.length("text").cast("long")))


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Repeat or leave out documents so that each source meets its target weight."""
    return mixing.mix_documents(spark, docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Fill training sequences of several lengths with the documents."""
    return packing.pack_documents(spark, docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, tables), f"corpus-{name}")
    return docs
