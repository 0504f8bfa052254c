"""Nearest vectors by inner product over navigable small-world graphs, one for each shard.

Vectors are hashed to shards. A shard's graph has layers, each a random
sixteenth of the one below. A vector's neighbours on a layer are ones at a small
angle that are not nearer to each other, those that chose it in turn, and the
ones with the largest inner products, which are often long vectors far away. The
former lead through every direction and the latter to the answers, whatever the
lengths of the vectors. A search walks down from the top and keeps a list of the
best candidates on the lowest layer.
Graphs are flat arrays of neighbour numbers, searched for many queries at once.
Every query asks every shard, and the shards' answers are merged.

Equal vectors enter the graph once. The mean of a graph's vectors is taken off its
points, which changes no order of inner products but tells points in one
direction from the origin apart.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crashlens.llm.common import settle, table

SHARD_VECTORS = 25_000
BLOCK_QUERIES = 1024
#: Queries that one task puts to its shard; beyond them, further tasks read the same graph.
TASK_QUERIES = 200_000
NEIGHBOURS = 16
CANDIDATES = 64
LAYER_SHARE = 16
#: Best vectors kept during a search, and how many of them are followed at a time.
BEAM = 192
STRIDE = 4


def usable(vector: str) -> Column:
    """Whether a vector is given, finite throughout and not zero."""
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(F.col(vector).isNotNull() & ~broken & F.exists(vector, lambda x: x != 0), F.lit(False))


def _directions(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1, or 0; very long and very short ones neither overflow nor vanish."""
    largest = np.abs(vectors).max(1, keepdims=True)
    vectors = vectors / np.where(largest > 0, largest, 1)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)).astype(np.float32)


def _layer(points: np.ndarray, directions: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Neighbour numbers of every point, filled up with -1; ``queries`` has what each would ask for as a query."""
    n, few = len(points), min(CANDIDATES, len(points) - 1)
    chosen = np.full((n, 3 * NEIGHBOURS), -1, np.int32)
    if few < 1:
        return chosen
    for first in range(0, n, 512):
        own = np.arange(first, min(n, first + 512))
        near, product = directions[own] @ directions.T, queries[own] @ points.T
        near[np.arange(len(own)), own] = product[np.arange(len(own)), own] = -np.inf
        largest = min(NEIGHBOURS, few)
        chosen[own, 2 * NEIGHBOURS: 2 * NEIGHBOURS + largest] = np.argpartition(-product, largest - 1, 1)[:, :largest]
        found = np.argpartition(-near, few - 1, 1)[:, :few]
        score = np.take_along_axis(near, found, 1)
        order = np.argsort(-score, 1)
        found, score = np.take_along_axis(found, order, 1), np.take_along_axis(score, order, 1)
        between = np.einsum("bid,bjd->bij", directions[found], directions[found], optimize=True)
        taken = np.zeros(found.shape, bool)
        for i in range(few):  # a candidate nearer to one taken before it is reached through that one
            taken[:, i] = ~(taken & (between[:, i] > score[:, i: i + 1])).any(1) & (taken.sum(1) < NEIGHBOURS)
        place = np.cumsum(taken, 1) - 1
        row, column = np.nonzero(taken)
        chosen[own[row], place[row, column]] = found[row, column]
    source, place = np.nonzero(chosen[:, :NEIGHBOURS] >= 0)
    target = chosen[source, place]
    order = np.lexsort((place, target))
    source, target = source[order], target[order]
    rank = np.arange(len(target)) - np.searchsorted(target, target)
    back = rank < NEIGHBOURS
    chosen[target[back], NEIGHBOURS + rank[back]] = source[back]
    return chosen


def build_graph(vectors: np.ndarray) -> dict[str, np.ndarray]:
    """The points and the layers of a graph over ``vectors``, which come in random order."""
    scaled = vectors / np.abs(vectors).max()
    scaled -= scaled.mean(0)
    points = (scaled / (np.abs(scaled).max() or 1)).astype(np.float32)
    directions, queries = _directions(scaled), _directions(vectors)
    graph, size, layer = {"points": points}, len(points), 0
    while size:  # a layer holds the first points of the one below
        graph[f"layer{layer}"] = _layer(points[:size], directions[:size], queries[:size])
        size, layer = (size // LAYER_SHARE, layer + 1) if size > LAYER_SHARE else (0, layer)
    return graph


def search_graph(graph: dict[str, np.ndarray], queries: np.ndarray, k: int) -> np.ndarray:
    """Numbers of about the ``k`` nearest points of each query, filled up with -1."""
    points, rows = graph["points"], np.arange(len(queries))[:, None]
    queries = _directions(queries)
    best = np.zeros((len(queries), 1), np.int64)
    for layer in range(len(graph) - 2, -1, -1):
        links = graph[f"layer{layer}"]
        beam = max(k, BEAM) if layer == 0 else NEIGHBOURS
        seen = np.zeros((len(queries), len(links) + 1), bool)
        seen[:, -1] = True  # where the filling points
        score = np.where(best >= 0, np.einsum("qd,qbd->qb", queries, points[best]), -np.inf)
        np.put_along_axis(seen, best, True, 1)
        fresh = best >= 0
        while fresh.any():
            order = np.argsort(-np.where(fresh, score, -np.inf), 1)[:, :STRIDE]
            start = np.where(np.take_along_axis(fresh, order, 1), np.take_along_axis(best, order, 1), -1)
            np.put_along_axis(fresh, order, False, 1)
            found = np.where((start >= 0)[:, :, None], links[start], -1).reshape(len(queries), -1)
            found = np.sort(found, 1)
            found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
            found[seen[rows, found]] = -1
            seen[rows, found] = True
            near = np.full(found.shape, -np.inf, np.float32)
            query, column = np.nonzero(found >= 0)
            near[query, column] = np.einsum("nd,nd->n", queries[query], points[found[query, column]])
            best, score = np.concatenate((best, found), 1), np.concatenate((score, near), 1)
            fresh = np.concatenate((fresh, found >= 0), 1)
            if best.shape[1] > beam:
                order = np.argpartition(-score, beam - 1, 1)[:, :beam]
                best, score, fresh = (np.take_along_axis(x, order, 1) for x in (best, score, fresh))
    return np.take_along_axis(best, np.argsort(-score, 1), 1)[:, :k]


def _answers(stored: dict[str, np.ndarray], own: np.ndarray, wanted: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` best keys of one shard for each query, with exact scores."""
    graph = {name: part for name, part in stored.items() if name not in ("ids", "ends", "exact")}
    ids, ends, exact = (stored[name] for name in ("ids", "ends", "exact"))
    near = search_graph(graph, wanted, 2 * k + 1)  # more than needed: single precision may swap close ones
    query, column = np.nonzero(near >= 0)
    near = near[query, column]
    score = (exact[near] * wanted[query]).sum(1)
    counts = ends[near] - np.where(near > 0, ends[near - 1], 0)
    place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    found = pd.DataFrame({
        "query_id": np.repeat(own[query], counts), "vec_id": ids[np.repeat(ends[near] - counts, counts) + place], "score": np.repeat(score, counts),
    })
    found = found[found["query_id"] != found["vec_id"]].sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    return found.groupby("query_id").head(k)


def nearest(vectors: DataFrame, queries: DataFrame, key: str, vector: str, k: int = 20) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each row of ``queries``, but for its own key.

    Returns query_id, rank (from 1), vec_id and score, in double precision; ties
    go to the smaller key. Vectors that :func:`usable` rejects take no part, and
    only vectors of equal length meet. Keys are whole numbers, not repeated.
    """
    def rows(df: DataFrame) -> DataFrame:
        return df.where(usable(vector)).select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))

    # Of equal vectors, only the k + 1 smallest keys can be among the answers.
    copies = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    distinct = settle(
        rows(vectors).withColumn("copy", copies).where(F.col("copy") <= k + 1)
        .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    )
    shards = max(1, -(-distinct.count() // SHARD_VECTORS))
    asked = settle(rows(queries))
    turns = max(1, -(-asked.count() // TASK_QUERIES))

    def build(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("order")
        packed = io.BytesIO()
        ids, exact = part["ids"].tolist(), np.stack(part["vector"])
        np.savez(packed, ids=np.concatenate(ids), ends=np.cumsum([len(i) for i in ids]), exact=exact, **build_graph(exact))
        return pd.DataFrame({"width": [exact.shape[1]], "shard": part["shard"].iloc[:1].tolist(), "graph": [packed.getvalue()]})

    order = F.xxhash64("vector")
    graphs = (
        distinct.select("*", F.size("vector").alias("width"), order.alias("order"), F.pmod(order, F.lit(shards)).alias("shard"))
        .groupBy("width", "shard").applyInPandas(build, "width int, shard long, graph binary")
    )
    # A task reads a graph and then the queries to it, a batch at a time.
    turn = F.pmod(F.xxhash64("id"), F.lit(turns))
    sent = asked.select(F.size("vector").alias("width"), F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), turn.alias("turn"), "id", "vector")
    read = graphs.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(turns - 1)))).unionByName(sent, allowMissingColumns=True)
    read = read.repartitionById(shards * turns, (F.col("shard") * turns + F.col("turn")).cast("int"))
    read = read.sortWithinPartitions("width", F.col("graph").isNull()).select("width", "graph", "id", "vector")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width, graph = None, None
        for batch in batches:
            widths = batch.column("width").to_numpy()
            starts = np.flatnonzero(np.append(True, widths[1:] != widths[:-1])) if len(widths) else []
            for first, end in zip(starts, [*starts[1:], len(widths)], strict=True):
                part = batch.slice(first, end - first)
                if part.column("graph")[0].is_valid:
                    width, graph = widths[first], dict(np.load(io.BytesIO(part.column("graph")[0].as_buffer())))
                    part = part.slice(1)
                if width != widths[first]:  # no vector of this shard is as long as these queries
                    continue
                for start in range(0, part.num_rows, BLOCK_QUERIES):
                    block = part.slice(start, BLOCK_QUERIES)
                    wanted = block.column("vector").flatten().to_numpy().reshape(-1, width)
                    yield pa.RecordBatch.from_pandas(_answers(graph, block.column("id").to_numpy(), wanted, k), preserve_index=False)

    answers = read.mapInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return answers.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every one whose vec_id is divisible by 20."""
    vectors = table(spark, folder, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"), "vec_id", "embedding")
