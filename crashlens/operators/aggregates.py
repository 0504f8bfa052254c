"""De-duplication, distinct values and counts per group.

Two ways of counting distinct ids differ on NULL:

* :func:`count_entities_by` counts distinct id tuples, a NULL id being a value
  of its own (all NULL ids of a group count once);
* :func:`count_distinct_by` counts distinct non-NULL ids, as SQL's
  ``COUNT(DISTINCT id)`` does.

Both plan as a two-level aggregate: first on ``(group, id)`` with a map-side
partial aggregate, then on ``group`` over partial counts.  The first shuffle is
spread by id, so a group holding a third of all rows does not land in one
task, and repeated rows collapse before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedupe(df: DataFrame) -> DataFrame:
    """Exact duplicate rows removed; NULL equals NULL and text compares exactly."""
    return df.dropDuplicates()


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct combinations of ``cols``; NULL is a value of its own."""
    return df.select(*cols).distinct()


def count_rows_by(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Number of rows per group of ``keys`` (NULL is a group of its own)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def count_entities_by(
    df: DataFrame, keys: Sequence[str], ids: Sequence[str], name: str = "count"
) -> DataFrame:
    """Distinct ``ids`` tuples per group; a NULL id counts as one value."""
    return (
        df.select(*keys, *ids)
        .distinct()
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(name))
    )


def count_distinct_by(
    df: DataFrame, keys: Sequence[str], id_col: str, name: str = "count"
) -> DataFrame:
    """Distinct non-NULL ``id_col`` values per group of ``keys``."""
    return df.groupBy(*keys).agg(F.count_distinct(F.col(id_col)).alias(name))


def approx_count_distinct_by(
    df: DataFrame, keys: Sequence[str], id_col: str, name: str = "count", log2_size: int = 14
) -> DataFrame:
    """Estimated distinct non-NULL ``id_col`` values per group, as a double.

    Each group has one sketch, merged map-side, in place of the ``(group, id)``
    shuffle of an exact count. Small groups are counted almost exactly; large
    ones stray by about 0.8% (one standard deviation) at the default size.
    """
    sketch = F.hll_sketch_agg(F.col(id_col), F.lit(log2_size))
    return df.groupBy(*keys).agg(F.hll_sketch_estimate(sketch).cast("double").alias(name))


def raw_and_distinct_counts(df: DataFrame) -> DataFrame:
    """One row: ``raw_rows`` and ``distinct_rows`` of ``df``, in one aggregation.

    Groups by every column (NULL equal to NULL) with a map-side partial count,
    then sums the copies.
    """
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return copies.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("raw_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )
