"""Predicate columns.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation and can be pushed to the scan where Spark allows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from crashlens.model import NOT_RECORDED


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_known(c: str | Column, placeholders: Iterable[str] = (NOT_RECORDED,)) -> Column:
    """True when the value is neither NULL nor one of ``placeholders``."""
    c = _col(c)
    return c.isNotNull() & ~c.isin(list(placeholders))


def any_in(cols: Iterable[str | Column], values: Iterable[str]) -> Column:
    """True when any of ``cols`` holds one of ``values`` exactly."""
    values = list(values)
    preds = [_col(c).isin(values) for c in cols]
    out = preds[0]
    for p in preds[1:]:
        out = out | p
    return F.coalesce(out, F.lit(False))


def mentions(c: str | Column, keyword: str) -> Column:
    """True when the upper-cased text contains ``keyword`` (upper-cased too).

    Upper-casing uses full Unicode case mapping, so the letter case of the text
    never matters; NULL text is false.  Full-width letters or words broken by a
    zero-width character are different text and do not match.
    """
    return F.coalesce(F.upper(_col(c)).contains(keyword.upper()), F.lit(False))
