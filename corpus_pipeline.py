"""Prepare a table of documents for training: from raw texts to packed sequences.

Each stage takes what the one before it kept and returns a DataFrame, which is
written as a parquet table and read again, so a lost executor costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm import exact_dedup, jaccard_join, language_id, mixing, packing
from crashlens.llm.common import new_folder, table


def _with_rows(docs: DataFrame, *columns) -> DataFrame:
    """Each row as one column, ``row``, so that none of its columns clashes with those that a stage adds."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), *columns)


def in_a_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters; every other text is in the language that fits it best.

    Where too few documents are labelled to learn any language, all texts with letters stay.
    """
    model = language_id.training_model(docs)
    rows = _with_rows(docs, F.col("text").alias("text"))
    if not model.languages:
        return rows.where(language_id.has_letters("text")).select("row.*")
    guessed = language_id.predict_language(rows, "text", model)
    return guessed.where(F.col("lang_pred") != language_id.UNKNOWN).select("row.*")


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.without_copies(docs, exact_dedup.open_index(spark, new_folder(spark, "digests")))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of similar texts: 80 % of runs of five words."""
    groups = jaccard_join.similar_groups(docs, "doc_id", "text")
    others = groups.where("key != component_id").select("key").distinct()
    return _with_rows(docs, F.col("doc_id").alias("_id")).join(others, F.col("_id") == F.col("key"), "left_anti").select("row.*")


def mixed_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out or repeat documents so that each source has its share of the words."""
    sized = _with_rows(docs, F.col("doc_id").alias("id"), F.col("source").alias("origin"), mixing.word_count("text").alias("words"))
    mixed = mixing.mix_sources(sized, "origin", "words", "id")
    return mixed.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", in_a_known_language),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("source mix", mixed_to_weights),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
