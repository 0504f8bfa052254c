"""Exact duplicates against a persistent index of text digests.

The index is a table bucketed and sorted by digest, one row for each text ever
seen. A new batch is reduced to one row per digest and dealt to the index's
buckets; an anti join drops the digests that the index knows, and the rest is
appended. The index itself is read in place, never moved.
A batch that fails half way can be added again: what it had appended is known.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.common import new_folder, settle, shared_folder, table
from crashlens.operators.scratch import session_folder, stored

BUCKETS = 48


def text_digest(text: str) -> Column:
    """SHA-256, in lower-case hex, of a text column without its ASCII white space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", ""), 256)


def open_index(spark: SparkSession, path: str, key_type: str = "bigint", buckets: int = BUCKETS) -> str:
    """Name of the session's table for the digest index at ``path``, made there if it is new.

    An index keeps the number of buckets that it was made with.
    """
    name = "digest_index_" + path.rstrip("/").rpartition("/")[2].replace("-", "_")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS `{name}` (digest BINARY, keep_id {key_type}, length BIGINT) USING parquet "
        f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
    )
    return name


def beside_index(groups: DataFrame, index: str, how: str) -> DataFrame:
    """Join ``groups`` with ``index`` by digest; only ``groups`` moves, to the index's buckets.

    ``groups`` must be settled: next to the direct result of a shuffle, Spark may choose to move both.
    """
    known = groups.sparkSession.table(index).select("digest", "keep_id", F.col("length").alias("known_length"))
    return groups.join(known.hint("merge"), "digest", how)


def add_to_index(rows: DataFrame, index: str) -> DataFrame:
    """Add a batch of ``key, length, digest`` rows to ``index`` and tell what becomes of each.

    Returns ``key, digest, length, keep_id, group_size, kept``. Of the batch's
    rows with one digest, the longest stays, then the one with the smallest key,
    then a null key; texts of earlier batches stay before any of this one.
    ``group_size`` counts the rows of this batch. Rows alike in key, length and
    digest get the same verdict. ``rows`` is read more than once.
    """
    spark = rows.sparkSession
    best = F.min(F.struct((-F.col("length")).alias("shorter"), F.col("key").isNull().alias("no_key"), "key"))
    groups = settle(rows.groupBy("digest").agg(best.alias("best"), F.count(F.lit(1)).alias("group_size")))
    new = beside_index(groups, index, "left_anti")
    new.select("digest", F.col("best.key").alias("keep_id"), (-F.col("best.shorter")).alias("length")).write.insertInto(index)
    # Read back as a table, so that the join below can split a digest that many rows share.
    shared_folder(spark)
    verdicts = stored(
        beside_index(groups, index, "inner").select("digest", "group_size", "keep_id", F.col("known_length").alias("_length")),
        f"{session_folder(spark, 'verdicts')}/digests",
    )
    return rows.join(verdicts, "digest").select(
        "key", "digest", "length", "keep_id", "group_size",
        (F.col("key").eqNullSafe(F.col("keep_id")) & (F.col("length") == F.col("_length"))).alias("kept"),
    )


def judged_documents(docs: DataFrame, index: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The verdicts of :func:`add_to_index` on documents."""
    length = F.char_length(F.coalesce(text, F.lit(""))).cast("long")
    rows = docs.select(F.col(key).alias("key"), length.alias("length"), F.unhex(text_digest(text)).alias("digest"))
    return add_to_index(settle(rows), index)


def without_copies(docs: DataFrame, index: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that stay, one for each text, with their own columns.

    A text that ``index`` has from another document goes. Added again, a batch
    keeps the same documents. Rows alike in key and text count as one document. An empty table stays empty.
    """
    kept = judged_documents(docs, index, key, text).where("kept").select(
        F.col("key").alias("_key"), F.col("digest").alias("_of"), F.col("length").alias("_long")
    ).distinct()
    # The row travels as one column, so that no column of it can clash with those added here.
    marked = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.unhex(text_digest(text)).alias("_digest"),
        F.char_length(F.coalesce(text, F.lit(""))).cast("long").alias("_length"),
    )
    same = (F.col("_digest") == F.col("_of")) & F.col(f"row.{key}").eqNullSafe(F.col("_key")) & (F.col("_length") == F.col("_long"))
    return marked.join(kept, same, "left_semi").dropDuplicates(["_digest"]).select("row.*")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one that stays of those with its text.

    Returns doc_id, keep_id, group_size, kept and text_sha256. Texts are equal
    when they differ in white space only; the longest stays, then the smallest doc_id.
    """
    index = open_index(spark, new_folder(spark, "digests"))
    judged = judged_documents(table(spark, folder, "documents"), index)
    return judged.select(
        F.col("key").alias("doc_id"), "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )
