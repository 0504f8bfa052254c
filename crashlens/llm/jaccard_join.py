"""Exact join of texts whose word n-gram sets are similar, and the groups that the links form.

Two sets can only be similar if they share one of their first grams, with the
rare ones first. So each distinct set enters an index list for each of these.
Lists are sorted by set size and cut into blocks; a block is skipped as a whole
if no set in it is of a fitting size or has enough grams left behind the shared
one. A set takes over the answers of a highly similar neighbour in its list: once
both are linked, they are in one group, and each list is then only searched for
links out of the group that most of its sets are in. So a group of near copies
costs its size, not its square, and no link between groups is missed.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crashlens.llm.common import shared_folder, table
from crashlens.llm.shingles import mix, shingle_sets
from crashlens.operators.graph import connected_components
from crashlens.operators.scratch import remove_stored, session_folder, stored

#: Gram counts are kept in so many slots, which grams share; they only decide the order of grams.
SLOTS = 1 << 22
SLICES = 16
BLOCK_SETS = 64
FEW_ROWS = 500
#: Before lists are searched for all links between groups, sets are compared with so many of those
#: before them, in another order each turn; that puts most near copies in one group.
REACHES = (3, 3, 12, 48)
#: Between turns, a set takes the least label so many links away; whole groups are only worked out at the end.
LABEL_STEPS = 4
#: A set's profile counts its grams in so many bins.
BINS = 128
_U = np.uint64


def _slot(grams: np.ndarray) -> np.ndarray:
    return (grams >> _U(20)) & _U(SLOTS - 1)


def _gram_levels(texts: DataFrame, width: int) -> np.ndarray:
    """Logarithm of the number of texts with a gram of each slot, over all texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(SLOTS, np.int32)
        for batch in batches:
            held: list[np.ndarray] = []
            for grams in shingle_sets(batch["text"].tolist(), width):
                held.append(grams)
                if len(held) == 500:
                    np.add.at(counts, _slot(np.concatenate(held)), 1)
                    held = []
            if held:
                np.add.at(counts, _slot(np.concatenate(held)), 1)
        parts = np.split(counts, SLICES)
        yield pd.DataFrame({"slice": range(SLICES), "counts": [zlib.compress(p.tobytes(), 1) for p in parts]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch["slice"], batch["counts"], strict=True):
                sums[part] = sums.get(part, 0) + np.frombuffer(zlib.decompress(counts), np.int32).astype(np.int64)
        levels = [np.log2(s + 1).astype(np.uint8).tobytes() for s in sums.values()]
        yield pd.DataFrame({"slice": list(sums), "counts": levels})

    schema = "slice int, counts binary"
    parts = texts.mapInPandas(count, schema).repartition(SLICES, "slice").mapInPandas(add, schema).collect()
    levels = np.zeros((SLICES, SLOTS // SLICES), np.uint8)
    for part in parts:
        levels[part["slice"]] = np.frombuffer(part["counts"], np.uint8)
    return levels.reshape(-1)


def _ordered(grams: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """The grams as numbers that sort from rare to common."""
    return np.sort((levels[_slot(grams)].astype(_U) << _U(58)) | (mix(grams) >> _U(6)))


def _text_sets(texts: DataFrame, width: int, percent: int, levels) -> DataFrame:
    """Each text's set size, digest, first grams and profile."""

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, grams in zip(batch["key"].array, shingle_sets(batch["text"].tolist(), width), strict=True):
                grams, n = _ordered(grams, levels.value), len(grams)
                first = grams[: n - -(-percent * n // 100) + 1].view(np.int64)
                profile = np.minimum(np.bincount((grams & _U(BINS - 1)).astype(np.int64), minlength=BINS), 255)
                digest = hashlib.blake2b(grams.tobytes(), digest_size=16).digest()
                rows.append((key, n, digest, first, profile.astype(np.uint8).tobytes()))
            yield pd.DataFrame(rows, columns=["key", "n", "digest", "first", "profile"])

    return texts.mapInPandas(describe, "key long, n long, digest binary, first array<long>, profile binary")


def _common_at_least(n: Column, m: Column, percent: int) -> Column:
    """How many grams sets of ``n`` and ``m`` must share to be similar."""
    return F.ceil((n + m) * percent / F.lit(100 + percent))


def _may_match(a: Column, b: Column, percent: int) -> Column:
    """Whether sizes and the places of a shared gram leave room for enough shared grams."""
    n, m = a["n"], b["n"]
    rest = F.least(n - a["place"], m - b["place"])
    return (n * 100 >= m * percent) & (m * 100 >= n * percent) & (rest >= _common_at_least(n, m, percent))


def _near_profiles(pairs: DataFrame, profiles: DataFrame, percent: int) -> DataFrame:
    """Distinct ``src, dst`` of the pairs ``a, b`` whose profiles do not differ too much for similar sets."""

    def near(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            a, b = (np.frombuffer(b"".join(batch[c]), np.uint8).reshape(-1, BINS).astype(np.int16) for c in ("p", "q"))
            total = (batch["n"] + batch["m"]).to_numpy()
            most = total - 2 * -(-total * percent // (100 + percent))
            yield batch.loc[np.abs(a - b).sum(1) <= most, ["src", "dst"]]

    distinct = pairs.select(F.least("a.id", "b.id").alias("src"), F.greatest("a.id", "b.id").alias("dst")).distinct()
    left = profiles.select(F.col("id").alias("src"), "n", F.col("profile").alias("p"))
    right = profiles.select(F.col("id").alias("dst"), F.col("n").alias("m"), F.col("profile").alias("q"))
    return distinct.join(left, "src").join(right, "dst").mapInPandas(near, "src long, dst long")


def _similar(pairs: DataFrame, texts: DataFrame, width: int, percent: int, work: str) -> DataFrame:
    """The pairs ``src, dst`` whose whole sets are similar; ``work`` takes tables that the result reads."""
    pairs = stored(pairs, f"{work}/pairs")
    asked = pairs.select(F.col("src").alias("key")).unionByName(pairs.select(F.col("dst").alias("key"))).distinct()

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, FEW_ROWS):  # whole sets are large, so few are held at a time
                part = batch.slice(first, FEW_ROWS)
                sets = [s.tobytes() for s in shingle_sets(part.column("text").to_pylist(), width)]
                yield pa.record_batch({"key": part.column("key"), "grams": pa.array(sets, pa.binary())})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("p"), batch.column("q"), strict=True):
                both = np.concatenate((np.frombuffer(a.as_buffer(), _U), np.frombuffer(b.as_buffer(), _U)))
                both.sort()
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * common >= percent * (len(both) - common))
            yield batch.select(["src", "dst"]).filter(pa.array(keep, pa.bool_()))

    sets = stored(texts.select("key", "text").join(asked, "key", "left_semi").mapInArrow(whole, "key long, grams binary"), f"{work}/sets")
    left, right = (sets.select(F.col("key").alias(k), F.col("grams").alias(g)) for k, g in (("src", "p"), ("dst", "q")))
    return pairs.join(left, "src").join(right, "dst").select("src", "dst", "p", "q").mapInArrow(compare, "src long, dst long")


def _grouped(postings: DataFrame, groups: DataFrame | None) -> DataFrame:
    """``gram, posting, group`` of the index lists; without ``groups``, each set is one."""
    if groups is None:
        return postings.withColumn("group", F.col("posting.id"))
    known = postings.withColumn("node", F.col("posting.id")).join(groups, "node", "left")
    return known.select("gram", "posting", F.coalesce("component", "node").alias("group"))


def _labels(links: DataFrame, path: str) -> DataFrame:
    """``node, component``, written to ``path``: the least node within ``LABEL_STEPS`` links of each node.

    Nodes with the same label are connected, but a wide component may have several labels.
    """
    ends = [F.struct(F.col(a).alias("node"), F.col(b).alias("other")) for a in ("src", "dst") for b in ("src", "dst")]
    near = stored(links.select(F.inline(F.array(*ends))).distinct(), f"{path}-near")
    labels = near.groupBy("node").agg(F.min("other").alias("component"))
    for _ in range(LABEL_STEPS - 1):
        known = labels.select(F.col("node").alias("other"), "component")
        labels = near.join(known, "other").groupBy("node").agg(F.min("component").alias("component"))
    found = stored(labels, path)
    remove_stored(links.sparkSession, f"{path}-near")
    return found


def _neighbours(grouped: DataFrame, turn: int, percent: int) -> DataFrame:
    """Pairs of sets of different groups that stand close in an index list: by size, then in chance orders."""
    order = [F.col("posting.n")] if turn == 0 else [F.xxhash64("posting.id", F.lit(turn))]
    line = Window.partitionBy("gram").orderBy(*order, "posting.id").rowsBetween(-REACHES[turn], -1)
    near = grouped.withColumn("near", F.collect_list(F.struct("posting", "group")).over(line))
    fits = F.filter("near", lambda x: (x["group"] != F.col("group")) & _may_match(F.col("posting"), x["posting"], percent))
    return near.select(F.col("posting").alias("a"), F.explode(fits).alias("x")).select("a", F.col("x.posting").alias("b"))


def _across_groups(grouped: DataFrame, percent: int) -> DataFrame:
    """Pairs that share an index list but no group."""
    most = grouped.groupBy("gram", "group").count().groupBy("gram").agg(
        F.max_by("group", F.struct("count", "group")).alias("main"), F.count(F.lit(1)).alias("groups")
    ).where("groups > 1")
    mixed = grouped.join(most.select("gram", "main"), "gram")
    place = F.row_number().over(Window.partitionBy("gram").orderBy("posting.n", "posting.id"))
    blocks = mixed.withColumn("block", F.floor(place / BLOCK_SETS)).groupBy("gram", "block").agg(
        F.collect_list(F.struct("posting", "group")).alias("sets"), F.min("posting.n").alias("least"),
        F.max("posting.n").alias("greatest"), F.max(F.col("posting.n") - F.col("posting.place")).alias("rest"),
    )
    n = F.col("a.n")
    fits = (n * 100 >= F.col("least") * percent) & (F.col("greatest") * 100 >= n * percent)
    fits &= F.least(n - F.col("a.place"), F.col("rest")) >= _common_at_least(n, F.col("least"), percent)
    outside = mixed.where(F.col("group") != F.col("main")).select("gram", F.col("posting").alias("a"), F.col("group").alias("own"), "main")

    def may_link(x: Column) -> Column:
        once = (x["group"] == F.col("main")) | (F.col("a.id") < x["posting"]["id"])
        return (x["group"] != F.col("own")) & once & _may_match(F.col("a"), x["posting"], percent)

    found = outside.join(blocks, "gram").where(fits).select("a", F.explode(F.filter("sets", may_link)).alias("x"))
    return found.select("a", F.col("x.posting").alias("b"))


def similar_groups(docs: DataFrame, key: str, text: str, width: int = 5, percent: int = 80) -> DataFrame:
    """``key, n_shingles, component_id`` for every row of ``docs``.

    A text's set holds its distinct runs of ``width`` lower-cased words. Two
    texts are linked if the sets' intersection is ``percent`` of their union or
    more; ``component_id`` is the smallest key that links lead to, the row's own
    included. A text without words has an empty set and no link. Rows that share
    a key count as one document; rows with a null key have a null component.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    levels = spark.sparkContext.broadcast(_gram_levels(texts.select("text"), width))
    shared_folder(spark)
    run = session_folder(spark, "similar")
    whole = stored(_text_sets(texts, width, percent, levels), f"{run}/first-grams")
    described = stored(whole.drop("first"), f"{run}/texts")
    sets = whole.where("n > 0 and key is not null").groupBy("digest").agg(
        F.min("key").alias("id"), *[F.first(c).alias(c) for c in ("n", "first")]
    )
    profiles = described.where("n > 0 and key is not null").select(F.col("key").alias("id"), "n", "profile").dropDuplicates(["id"])
    listed = sets.select("id", "n", F.posexplode("first").alias("place", "gram"))
    listed = listed.select("gram", F.struct("id", "n", "place").alias("posting"))
    line = Window.partitionBy("gram").orderBy("posting.id")
    first, last = F.lag("posting.id").over(line).isNull(), F.lead("posting.id").over(line).isNull()
    postings = stored(listed.withColumn("alone", first & last).where(~F.col("alone")).drop("alone"), f"{run}/postings")
    remove_stored(spark, f"{run}/first-grams")
    groups = links = None
    for turn in range(len(REACHES) + 1):
        grouped = _grouped(postings, groups)
        pairs = _neighbours(grouped, turn, percent) if turn < len(REACHES) else _across_groups(grouped, percent)
        found = stored(_similar(_near_profiles(pairs, profiles, percent), texts, width, percent, f"{run}/turn"), f"{run}/links-{turn}")
        remove_stored(spark, f"{run}/turn")
        links = found if links is None else links.unionByName(found)
        if turn < len(REACHES):
            groups = _labels(links, f"{run}/labels-{turn}")
        if turn:
            remove_stored(spark, f"{run}/labels-{turn - 1}")
    remove_stored(spark, f"{run}/postings")
    groups = connected_components(links)
    heads = described.where("n > 0").groupBy("digest").agg(F.min("key").alias("node"))
    heads = heads.join(groups, "node", "left").select("digest", F.coalesce("component", "node").alias("component"))
    found = described.select("key", "n", "digest").join(heads, "digest", "left")
    own = F.when(F.col("key").isNotNull(), F.coalesce("component", "key"))
    return found.select("key", F.col("n").alias("n_shingles"), own.alias("component_id"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their runs of four words: doc_id, n_shingles, component_id."""
    found = similar_groups(table(spark, folder, "documents"), "doc_id", "text", width=4, percent=85)
    return found.withColumnRenamed("key", "doc_id")
