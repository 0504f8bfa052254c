"""Equi-joins on crash and unit keys.

Existence tests ("the unit has a licensed driver", "some charge mentions
speed") are written as semi joins, which never fan out, where an inner join
followed by a distinct would multiply rows first.

Sets that come out of a top-k are broadcast: their size is bounded by k.
Everything else is left to Spark, whose adaptive execution turns a shuffle
join into a broadcast when the side's measured size is small, and splits a key
that holds a large share of the rows.  It only splits where both sides are
shuffled for that join alone, so key sets are plain columns: an aggregate on the
key before the join would already be laid out by it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.model import UNIT_KEY


def _all_known(keys: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])


def keys_where(df: DataFrame, condition: Column | None = None, keys: Sequence[str] = UNIT_KEY) -> DataFrame:
    """Non-NULL ``keys`` of the rows of ``df`` that meet ``condition``, repeated as the rows repeat them."""
    if condition is not None:
        df = df.where(condition)
    return df.where(_all_known(keys)).select(*keys)


def semi_join(df: DataFrame, keys_df: DataFrame, on: Sequence[str] = UNIT_KEY) -> DataFrame:
    """Rows of ``df`` with at least one equal key in ``keys_df`` (NULL matches nothing)."""
    return df.join(keys_df, list(on), "left_semi")


def semi_join_top(df: DataFrame, top: DataFrame, on: str | Sequence[str], bound: int) -> DataFrame:
    """Rows of ``df`` whose ``on`` value is among the rows of a top-``bound`` result.

    ``top`` is cut to ``bound`` rows, which proves the broadcast small.  Plain
    equality: a NULL value in ``top`` matches no row.
    """
    on = [on] if isinstance(on, str) else list(on)
    return df.join(F.broadcast(top.select(*on).limit(bound)), on, "left_semi")


def full_outer_join(left: DataFrame, right: DataFrame, on: Sequence[str] = UNIT_KEY) -> DataFrame:
    """``left`` full outer join ``right`` on ``on``, key columns taken from either side.

    Written as ``left`` left-outer ``right``, plus the rows of ``right`` whose
    key ``left`` lacks (an anti join), plus the rows of ``right`` with a NULL
    key, which match nothing.  Adaptive execution can split a hot key on the
    preserved side of both joins, which it cannot do for a full outer join.
    """
    on = list(on)
    keyed = _all_known(on)
    with_matches = left.join(right, on, "left")
    right_only = right.where(keyed).join(left.select(*on), on, "left_anti")
    return (
        with_matches.unionByName(right_only, allowMissingColumns=True)
        .unionByName(right.where(~keyed), allowMissingColumns=True)
    )
