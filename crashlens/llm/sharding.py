"""Rendezvous hashing of stable record keys over weighted shards.

Every shard draws a number for every key, from a hash of both; the shard with
the best draw takes the record. A new shard only wins records for itself, and
when a shard goes, only its own records move. Weights scale the draws: a shard
of weight 2 takes twice the records of one of weight 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.common import hashed_blocks, running_total, table

SHARDS = 8


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, that takes ``key``; a null key goes where the text ``null`` would go.

    With draws u in (0, 1), the least -ln(u) / weight wins, so a shard's share
    of the keys is its share of the weights. Shards of weight 0 take nothing.
    """
    if not any(w > 0 for w in weights) or any(w < 0 for w in weights):
        raise ValueError("weights must not be negative, and one must be positive")
    key = F.coalesce(key.cast("string"), F.lit("null"))

    def draw(shard: int, weight: float) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11)
        chance = (bits.cast("double") + 0.5) / float(1 << 53)
        return F.struct((-F.log(chance) / F.lit(float(weight))).alias("cost"), F.lit(shard).alias("shard"))

    draws = [draw(i, w) for i, w in enumerate(weights) if w > 0]
    return (draws[0] if len(draws) == 1 else F.least(*draws))["shard"]


def assign_shards(df: DataFrame, key: str, weights: Sequence[float], shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Add each row's shard and its slot there: 0, 1, 2 and so on without gaps.

    The shard depends on ``key`` and the weights alone; rows with equal keys
    share a shard and take neighbouring slots. An empty table stays empty.
    Columns already named like the added ones are replaced.
    """
    placed = df.drop(shard, slot).withColumn(shard, rendezvous_shard(F.col(key), weights))
    blocks = hashed_blocks(F.col(key).cast("string"), placed.count())
    return running_total(placed, [shard], [F.col(key)], F.lit(1), slot, blocks)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard of every document among eight equal ones, and among nine.

    Returns doc_id, size (UTF-8 bytes and 1), text_crc32, law (``key``), shard,
    slot and grown_shard. A null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard(F.col("doc_id"), [1.0] * (SHARDS + 1)).alias("grown_shard"),
    )
    return assign_shards(docs, "doc_id", [1.0] * SHARDS).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )
