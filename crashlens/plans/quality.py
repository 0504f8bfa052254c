"""Data-quality views: duplicate rows, unmatched unit keys, units per crash."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.model import CRASH, UNIT, UNIT_KEY, CrashTables
from crashlens.operators.aggregates import raw_and_distinct_counts


def dedupe_rows(tables: CrashTables) -> DataFrame:
    """Per crash table: ``raw_rows`` and ``distinct_rows`` (every column compared)."""
    parts = [
        raw_and_distinct_counts(df).select(F.lit(name).alias("table"), "raw_rows", "distinct_rows")
        for name, df in tables.by_name().items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unmatched_person_unit_keys(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Distinct unit keys found in both tables, only in persons, or only in units.

    Always three rows (``both``, ``person_only``, ``unit_only``).  A person key
    with NULL unit number matches nothing and counts once per crash.
    """
    p = persons.select(*UNIT_KEY).distinct().withColumn("_p", F.lit(True))
    u = units.select(*UNIT_KEY).distinct().withColumn("_u", F.lit(True))
    # Key columns are compared with plain equality, so NULL unit numbers stay
    # on the person side.
    joined = p.join(u, UNIT_KEY, "full")
    counts = joined.agg(
        F.count(F.when(F.col("_p") & F.col("_u"), 1)).alias("both"),
        F.count(F.when(F.col("_p") & F.col("_u").isNull(), 1)).alias("person_only"),
        F.count(F.when(F.col("_u") & F.col("_p").isNull(), 1)).alias("unit_only"),
    )
    return counts.select(
        F.expr("stack(3, 'both', both, 'person_only', person_only, 'unit_only', unit_only) AS (side, keys)")
    )


def units_per_crash_histogram(units: DataFrame) -> DataFrame:
    """Number of crashes per count of distinct unit numbers in the crash."""
    per_crash = units.groupBy(CRASH).agg(F.count_distinct(F.col(UNIT)).alias("n_units"))
    return per_crash.groupBy("n_units").agg(F.count(F.lit(1)).alias("crashes"))


# ---------------------------------------------------------------------------
# Expected results as SQL (DuckDB dialect).

DEDUPE_ROWS_SQL = """
SELECT 'crash_persons' AS "table", (SELECT count(*) FROM crash_persons) AS raw_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM crash_persons)) AS distinct_rows
UNION ALL
SELECT 'crash_units', (SELECT count(*) FROM crash_units),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM crash_units))
UNION ALL
SELECT 'crash_charges', (SELECT count(*) FROM crash_charges),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM crash_charges))
UNION ALL
SELECT 'crash_damages', (SELECT count(*) FROM crash_damages),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM crash_damages))
"""

UNMATCHED_PERSON_UNIT_KEYS_SQL = """
WITH p AS (SELECT DISTINCT CRASH_ID, UNIT_NBR FROM crash_persons),
     u AS (SELECT DISTINCT CRASH_ID, UNIT_NBR FROM crash_units)
SELECT 'both' AS side,
       (SELECT count(*) FROM p WHERE EXISTS (SELECT 1 FROM u WHERE u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR)) AS keys
UNION ALL
SELECT 'person_only',
       (SELECT count(*) FROM p WHERE NOT EXISTS (SELECT 1 FROM u WHERE u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR))
UNION ALL
SELECT 'unit_only',
       (SELECT count(*) FROM u WHERE NOT EXISTS (SELECT 1 FROM p WHERE u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR))
"""

UNITS_PER_CRASH_HISTOGRAM_SQL = """
SELECT n_units, count(*) AS crashes
FROM (SELECT CRASH_ID, count(DISTINCT UNIT_NBR) AS n_units FROM crash_units GROUP BY CRASH_ID) per_crash
GROUP BY n_units
"""
