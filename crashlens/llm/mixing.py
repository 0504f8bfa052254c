"""Mix sources to target weights by systematic sampling.

Each source has a target number of words. Its documents are lined up, each as
long as the copies expected of it, and a ruler with marks one copy apart is laid
beside them at one random offset: a document is taken once for each mark on it.
So a source's copies never miss their expected number by more than one. The
documents are lined up by length, which keeps the words taken near the target
as well: neighbours on the line can stand in for each other.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.common import BLOCK_ROWS, running_total, table

#: Expected copies are summed as whole numbers of this part of a copy, so that sums are exact.
PARTS = 1 << 24
MAX_COPIES = 3
#: Weights of the sources in the order of their names, over and over.
WEIGHTS = (5, 2, 1)


def capped_shares(sizes: Mapping, weights: Mapping, total: float, cap: float) -> dict:
    """Share ``total`` by weight; no share passes ``cap`` times its size, and the rest share what it leaves."""
    shares: dict = {}
    free = {k for k in sizes if weights[k] > 0}
    while free:
        left = total - sum(shares.values())
        unit = left / sum(weights[k] for k in free)
        full = {k for k in free if weights[k] * unit > cap * sizes[k]}
        if not full:
            return {k: 0.0 for k in sizes} | shares | {k: weights[k] * unit for k in free}
        shares |= {k: float(cap * sizes[k]) for k in full}
        free -= full
    return {k: 0.0 for k in sizes} | shares


def word_count(text: str):
    """Words of a text column: runs of anything but ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mix_sources(
    docs: DataFrame, source: str, size: str, key: str, weights: Sequence[float] = WEIGHTS,
    max_copies: int = MAX_COPIES, seed: int = 7,
) -> DataFrame:
    """Add ``source_size``, ``target`` (both in units of ``size``) and ``copies``, the times the mix takes the row.

    Sources are ordered by name, null last, and weighed by ``weights`` in turn.
    The targets add up to the sizes of all rows. Rows of equal key and size may
    trade their copies; nothing else depends on the order of the input. Empty
    sources have target 0. The driver holds one number for each source. Columns
    already named like the added ones are replaced.
    """
    docs = docs.drop("source_size", "target", "copies")
    totals = {r[0]: (r[1] or 0, r[2]) for r in docs.groupBy(source).agg(F.sum(size), F.count(F.lit(1))).collect()}
    names = sorted((k for k in totals if k is not None), key=lambda k: str(k).encode("utf-32-be")) + [None] * (None in totals)
    sizes = {k: totals[k][0] for k in names}
    targets = capped_shares(sizes, {k: weights[i % len(weights)] for i, k in enumerate(names)}, sum(sizes.values()), max_copies)
    rates = [
        (k, i, sizes[k], float(targets[k]), min(max_copies * PARTS, round(PARTS * targets[k] / sizes[k])) if sizes[k] else 0)
        for i, k in enumerate(names)
    ]
    kind = docs.schema[source].dataType.simpleString()
    plan = docs.sparkSession.createDataFrame(
        rates, f"_source {kind}, _number int, source_size long, target double, _rate long"
    )
    placed = docs.join(plan, F.col(source).eqNullSafe(F.col("_source")))
    # A block holds documents of about the same length; long blocks are cut by a hash of the key.
    cut = max(1, -(-max([n for _, n in totals.values()], default=1) // (20 * BLOCK_ROWS)))
    level = F.floor(F.log2(F.col(size) + F.lit(1)) * 4)
    blocks = level * cut + F.pmod(F.xxhash64(F.col(key)), F.lit(cut))
    lined = running_total(placed, ["_number"], [F.col(size), F.col(key)], F.col("_rate"), "_before", blocks)
    offset = F.pmod(F.xxhash64(F.col("_number"), F.lit(seed)), F.lit(PARTS))

    def marks(end):
        return F.floor((end + offset) / F.lit(PARTS))

    copies = marks(F.col("_before") + F.col("_rate")) - marks(F.col("_before"))
    return lined.withColumn("copies", copies.cast("int")).drop("_source", "_number", "_rate", "_before")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of all documents takes: doc_id, size (words), source_size, target, taken (words)."""
    docs = table(spark, folder, "documents").select("doc_id", "source", word_count("text").alias("size"))
    mixed = mix_sources(docs, "source", "size", "doc_id")
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
