"""Top-k, dense-rank bands and leaders per group.

None of these sorts or windows a whole table in one task:

* :func:`top_k` plans as ``TakeOrderedAndProject``: every partition keeps its
  own k best rows and one task merges ``k x partitions`` rows.
* :func:`dense_rank_band` ranks only the ``hi`` largest *distinct* metric
  values (a bounded top-k), then broadcasts that table of at most ``hi`` rows
  back onto the groups.
* :func:`with_dense_rank` ranks the distinct metric values.  Distinct positive
  counts that sum to at most N rows number at most sqrt(2N), so the single
  window sorts a table far smaller than its input; Spark broadcasts it back
  when its measured size is small and shuffles otherwise.
* :func:`leaders_per_group` and :func:`with_group_dense_rank` window rows that
  are already aggregated to one per (group, label), so a partition holds one
  group's labels, never its raw rows.  For the leaders, Spark inserts a
  partial ``WindowGroupLimit`` before the shuffle, so each map task sends only
  its rank-1 candidates.

Ties at a ``limit`` cut-off are broken by the label columns, ascending with
NULL last, so results are deterministic.  Dense ranks never use the label:
equal metrics share a rank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(metric: str, ties: Sequence[str]) -> list[Column]:
    return [F.col(metric).desc()] + [F.col(c).asc_nulls_last() for c in ties]


def top_k(df: DataFrame, metric: str, k: int, ties: Sequence[str] = ()) -> DataFrame:
    """The ``k`` rows with the largest ``metric``; ties broken by ``ties``."""
    if k < 0:
        raise ValueError("k must be non-negative")
    return df.orderBy(*_order(metric, ties)).limit(k)


def dense_rank_band(
    df: DataFrame, metric: str, lo: int, hi: int, rank_col: str = "rank"
) -> DataFrame:
    """Rows of ``df`` whose dense rank by ``metric`` (highest first) is in [lo, hi].

    Adds ``rank_col``.  Tied rows share a rank, so more than ``hi - lo + 1``
    rows may come back, and none when fewer than ``lo`` distinct values exist.
    """
    if lo < 1 or hi < lo:
        raise ValueError("need 1 <= lo <= hi")
    top_values = df.select(metric).distinct().orderBy(F.col(metric).desc()).limit(hi)
    ranks = top_values.withColumn(
        rank_col, F.dense_rank().over(Window.orderBy(F.col(metric).desc()))
    ).where(F.col(rank_col) >= lo)
    # At most ``hi`` rows: a proven bound, so broadcasting is safe.
    return df.join(F.broadcast(ranks), metric, "inner").select(*df.columns, rank_col)


def with_dense_rank(df: DataFrame, metric: str, rank_col: str = "rank") -> DataFrame:
    """``df`` with the dense rank of ``metric`` over all rows, highest first."""
    ranks = (
        df.select(metric)
        .distinct()
        .withColumn(rank_col, F.dense_rank().over(Window.orderBy(F.col(metric).desc())))
    )
    return df.join(ranks, metric, "inner").select(*df.columns, rank_col)


def with_group_dense_rank(
    df: DataFrame, groups: Sequence[str], metric: str, rank_col: str = "rank"
) -> DataFrame:
    """``df`` with the dense rank of ``metric`` within each group, highest first."""
    w = Window.partitionBy(*groups).orderBy(F.col(metric).desc())
    return df.withColumn(rank_col, F.dense_rank().over(w))


def leaders_per_group(df: DataFrame, groups: Sequence[str], metric: str) -> DataFrame:
    """Rows whose ``metric`` equals the largest of their group; ties kept.

    NULL group values form a group of their own.
    """
    w = Window.partitionBy(*groups).orderBy(F.col(metric).desc())
    return (
        df.withColumn("_rank", F.dense_rank().over(w))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )
