"""Near copies among vectors, by counting collisions of one-dimensional projections.

Vectors of length one are projected on many random lines. On each line, sorted,
a vector collides with those in the window around it. Similar vectors collide
on nearly all lines, others on fewer than half. Only pairs with enough collisions are
compared in full. How many are enough follows from the share of links to find.

A group of up to ``BLOCK`` vectors is one task. A larger one is cut into cells of
about that size by the sides of further random planes that vectors lie on, in as
many independent ways as that share needs, and a pair counts in the first way
that unites it. Cells that stay large, full of near copies, are cut by chance and each
two parts meet. So tasks are bounded, and only sums and a link or so for each vector
leave a task, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.common import settle, table
from crashlens.llm.nearest import usable
from crashlens.operators.graph import connected_components

BLOCK = 8192
LINES = 24
#: Half a window's width, in standard deviations of the distance between barely similar vectors on a line.
REACH = 2.0
#: Of barely similar pairs, so many may be missed by the count of collisions, and by the cells of large groups.
MISSED_BY_COUNT = 1e-4
MISSED_BY_CELLS = 2e-4
_TILE = 256


def least_collisions(missed: float = MISSED_BY_COUNT, lines: int = LINES) -> int:
    """The largest count that at most a share ``missed`` of barely similar pairs falls short of."""
    hit = math.erf(REACH / math.sqrt(2))
    short, count = 0.0, 0
    while (short := short + math.comb(lines, count) * hit**count * (1 - hit) ** (lines - count)) <= missed:
        count += 1
    return count


def _cuts(size: int, block: int, least: float) -> tuple[int, int]:
    """How many planes cut a group of ``size`` vectors, and in how many independent ways."""
    planes = max(0, math.ceil(math.log2(max(1, size) / block)))
    together = (1 - math.acos(least) / math.pi) ** planes
    return planes, 1 if planes == 0 else math.ceil(math.log(MISSED_BY_CELLS) / math.log(1 - together))


def _cells(units: np.ndarray, size: int, block: int, least: float) -> np.ndarray:
    """The cell of every vector, in each way to cut its group."""
    planes, ways = _cuts(size, block, least)
    normals = np.random.default_rng(7).normal(size=(ways, planes, units.shape[1]))
    return ((np.einsum("nd,wpd->nwp", units, normals) > 0) << np.arange(planes)).sum(2)


def _tile_links(units: np.ndarray, rows: np.ndarray, columns: np.ndarray, windows: list, enough: int, least: float) -> np.ndarray:
    """Which rows and columns are similar, of those that collide often enough."""
    hits = np.zeros((len(rows), len(columns)), np.uint8)
    for rank, start, width in windows:
        hits += (rank[columns] - start[rows, None]) < width[rows, None]
    near = hits >= enough
    asked = near.any(0)
    near[:, asked] &= units[rows] @ units[columns[asked]].T >= least
    return near


def _group_links(part: pd.DataFrame, block: int, least: float) -> pd.DataFrame:
    """For every vector with links in this task: how many, and the least vector that they lead to."""
    part = part.sort_values("id")
    ids, copies, size = part["id"].to_numpy(), part["copies"].to_numpy(), int(part["size"].iloc[0])
    units = np.frombuffer(b"".join(part["unit"]), float).reshape(len(part), -1)
    lines = np.random.default_rng(11).normal(size=(LINES, units.shape[1]))
    places = lines @ units.T
    reach = REACH * math.sqrt(2 - 2 * least)
    kind = np.uint16 if len(ids) < 1 << 16 else np.uint32  # differences below zero wrap round, out of the window
    windows = []
    for line in places:
        order = np.argsort(line)
        rank = np.empty(len(ids), kind)
        rank[order] = np.arange(len(ids))
        start = np.searchsorted(line[order], line - reach)
        width = np.searchsorted(line[order], line + reach, "right") - start
        windows.append((rank, start.astype(kind), width.astype(kind)))

    way, alike = int(part["way"].iloc[0]), part["low"].iloc[0] == part["high"].iloc[0]
    cells = _cells(units, size, block, least)[:, :way] if way else None
    first = np.flatnonzero(part["own"] == part["low"])
    second = first if alike else np.flatnonzero(part["own"] == part["high"])
    enough, links, root = least_collisions(), np.zeros(len(ids), np.int64), np.arange(len(ids))
    for begin in range(0, len(first), _TILE):
        rows, columns = first[begin: begin + _TILE], second[begin:] if alike else second
        found = _tile_links(units, rows, columns, windows, enough, least)
        if alike:
            found &= columns > rows[:, None]
        for earlier in range(way):  # the pair was counted where the earlier cut united it
            found &= cells[rows, earlier][:, None] != cells[columns, earlier]
        links[rows] += found @ copies[columns]
        links[columns] += copies[rows] @ found
        for row in np.flatnonzero(found.any(1)):
            met = np.unique(np.append(root[columns[found[row]]], root[rows[row]]))
            if len(met) > 1:
                root[np.isin(root, met)] = met[0]
    linked = links > 0
    return pd.DataFrame({"id": ids[linked], "links": links[linked], "least": ids[root[linked]]})


def linked_vectors(vectors: DataFrame, key: str, vector: str, group: str, least: float = 0.93, block: int = BLOCK) -> DataFrame:
    """``key, n_links, component_id`` for every row of ``vectors``.

    Two vectors are linked if their ``group`` is equal and not null and their
    cosine is ``least`` or more. ``n_links`` counts the other rows linked to one;
    ``component_id`` is the smallest key that links lead to, the row's own included.
    Vectors that are null, zero or hold null or non-finite entries link with
    nothing, and only vectors of one width meet. Equal vectors are compared once.
    Keys are whole numbers; vectors that share one share their links. An empty
    table gives no rows, and columns other than the three named do not matter.
    """
    given = vectors.select(F.col(key).cast("long").alias("key"), F.col(group).alias("group"), F.col(vector).cast("array<double>").alias("vector"))
    able = given.where(usable("vector") & F.col("group").isNotNull() & F.col("key").isNotNull())
    distinct = settle(able.groupBy("group", "vector").agg(F.min("key").alias("id"), F.count(F.lit(1)).alias("copies")))
    width = F.size("vector").alias("width")
    sizes = distinct.groupBy("group", width).agg(F.count(F.lit(1)).alias("size"))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (size, _), rows in batch.groupby(["size", "width"]):
                units = np.stack(rows["vector"])
                units = units / np.abs(units).max(1)[:, None]  # so that no square is too large or small
                units /= np.sqrt((units**2).sum(1))[:, None]
                packed = [u.tobytes() for u in units]
                for way, cell in enumerate(_cells(units, size, block, least).T):
                    yield rows[["group", "width", "size", "id", "copies"]].assign(way=way, cell=cell, unit=packed)

    columns = "width int, size long, id long, copies long, way int, cell long, unit binary"
    kind = given.schema["group"].dataType.simpleString()
    placed = distinct.withColumn("width", width).join(sizes, ["group", "width"]).mapInPandas(place, f"group {kind}, {columns}")
    cell = ["group", "width", "way", "cell"]
    parts = placed.groupBy(*cell).agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    met = placed.join(parts, cell).withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    met = met.select("*", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")).drop("parts", "other")
    found = settle(
        met.groupBy(*cell, "low", "high").applyInPandas(lambda part: _group_links(part, block, least), "id long, links long, least long")
    )
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("id").alias("src"), F.col("least").alias("dst")))
    answers = distinct.join(links, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "group", "vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"), F.coalesce("component", "id").alias("component")
    )
    return given.join(answers, ["group", "vector"], "left").select(
        "key", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("component", "key").alias("component_id")
    )


def near_copies_of_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings of one label with a cosine of 0.93 or more: vec_id, n_links, component_id and whether it is kept."""
    found = linked_vectors(table(spark, folder, "embeddings"), "vec_id", "embedding", "label")
    return found.withColumnRenamed("key", "vec_id").withColumn("kept", F.col("vec_id") == F.col("component_id"))
