"""Small summaries of single tables, one per reusable operator.

Each shows one operator of :mod:`crashlens.operators` on the columns of the
crash tables: distinct combinations, rows / entities / crashes per group, a
dense-rank band, leaders per group, top-k, a keyword filter and a semi join
against a top-k set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions import is_known, mentions
from crashlens.model import CRASH, SPEED_KEYWORD, UNIT_KEY
from crashlens.operators.aggregates import (
    count_distinct_by,
    count_entities_by,
    count_rows_by,
    dedupe,
    distinct_values,
)
from crashlens.operators.joins import semi_join_top
from crashlens.operators.ranking import dense_rank_band, leaders_per_group, top_k
from crashlens.plans.analyses import top_vehicle_colors


def body_style_make_pairs(units: DataFrame) -> DataFrame:
    """Distinct (body style, make) pairs; NULL is a value of its own."""
    return distinct_values(units, ["VEH_BODY_STYL_ID", "VEH_MAKE_ID"])


def unit_rows_by_colour(units: DataFrame) -> DataFrame:
    """De-duplicated unit rows per colour, NULL and 'NA' included."""
    return count_rows_by(dedupe(units), ["VEH_COLOR_ID"], "units")


def units_by_injury_severity(persons: DataFrame) -> DataFrame:
    """Distinct (crash, unit number) pairs per injury severity; a NULL unit counts once per crash."""
    return count_entities_by(persons, ["PRSN_INJRY_SEV_ID"], UNIT_KEY, "units")


def crashes_by_style_and_colour(units: DataFrame) -> DataFrame:
    """Distinct crashes per (body style, colour)."""
    return count_distinct_by(units, ["VEH_BODY_STYL_ID", "VEH_COLOR_ID"], CRASH, "crashes")


def state_rank_band(units: DataFrame, lo: int = 2, hi: int = 6) -> DataFrame:
    """Known registration states in dense ranks ``lo`` to ``hi`` by distinct crashes."""
    counts = count_distinct_by(units.where(is_known("VEH_LIC_STATE_ID")), ["VEH_LIC_STATE_ID"], CRASH, "crashes")
    return dense_rank_band(counts, "crashes", lo, hi)


def top_colour_per_style(units: DataFrame) -> DataFrame:
    """For each body style (NULL included), the colour or colours with most crashes."""
    return leaders_per_group(crashes_by_style_and_colour(units), ["VEH_BODY_STYL_ID"], "crashes")


def top_charges_by_rows(charges: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` charge texts with most de-duplicated charge rows."""
    counts = count_rows_by(dedupe(charges).where(F.col("CHARGE").isNotNull()), ["CHARGE"], "charges")
    return top_k(counts, "charges", k, ["CHARGE"])


def speeding_charges(charges: DataFrame, keyword: str = SPEED_KEYWORD) -> DataFrame:
    """Distinct charge rows whose text mentions ``keyword`` in any letter case."""
    return dedupe(charges.where(mentions("CHARGE", keyword)))


def units_in_top_colours(units: DataFrame, k: int = 10) -> DataFrame:
    """Distinct (crash, unit, colour, make) of units whose colour is among the top ``k``."""
    chosen = semi_join_top(units, top_vehicle_colors(units, k), "VEH_COLOR_ID", k)
    return chosen.select(*UNIT_KEY, "VEH_COLOR_ID", "VEH_MAKE_ID").distinct()


# ---------------------------------------------------------------------------
# Expected results as SQL (DuckDB dialect).

BODY_STYLE_MAKE_PAIRS_SQL = "SELECT DISTINCT VEH_BODY_STYL_ID, VEH_MAKE_ID FROM crash_units"

UNIT_ROWS_BY_COLOUR_SQL = """
SELECT VEH_COLOR_ID, count(*) AS units FROM (SELECT DISTINCT * FROM crash_units) d GROUP BY VEH_COLOR_ID
"""

UNITS_BY_INJURY_SEVERITY_SQL = """
SELECT PRSN_INJRY_SEV_ID, count(*) AS units
FROM (SELECT DISTINCT PRSN_INJRY_SEV_ID, CRASH_ID, UNIT_NBR FROM crash_persons) k
GROUP BY PRSN_INJRY_SEV_ID
"""

CRASHES_BY_STYLE_AND_COLOUR_SQL = """
SELECT VEH_BODY_STYL_ID, VEH_COLOR_ID, count(DISTINCT CRASH_ID) AS crashes
FROM crash_units GROUP BY VEH_BODY_STYL_ID, VEH_COLOR_ID
"""

STATE_RANK_BAND_SQL = """
WITH counts AS (
  SELECT VEH_LIC_STATE_ID, count(DISTINCT CRASH_ID) AS crashes FROM crash_units
  WHERE VEH_LIC_STATE_ID <> 'NA' GROUP BY VEH_LIC_STATE_ID),
ranked AS (
  SELECT *, CAST(dense_rank() OVER (ORDER BY crashes DESC) AS INTEGER) AS rank FROM counts)
SELECT * FROM ranked WHERE rank BETWEEN 2 AND 6
"""

TOP_COLOUR_PER_STYLE_SQL = f"""
WITH counts AS ({CRASHES_BY_STYLE_AND_COLOUR_SQL})
SELECT * FROM counts c
WHERE crashes = (SELECT max(crashes) FROM counts m
                 WHERE m.VEH_BODY_STYL_ID IS NOT DISTINCT FROM c.VEH_BODY_STYL_ID)
"""

TOP_CHARGES_BY_ROWS_SQL = """
SELECT CHARGE, count(*) AS charges FROM (SELECT DISTINCT * FROM crash_charges) d
WHERE CHARGE IS NOT NULL GROUP BY CHARGE
ORDER BY charges DESC, CHARGE ASC NULLS LAST LIMIT 10
"""

SPEEDING_CHARGES_SQL = """
SELECT DISTINCT * FROM crash_charges WHERE upper(CHARGE) LIKE '%SPEED%'
"""

UNITS_IN_TOP_COLOURS_SQL = """
WITH colours AS (
  SELECT VEH_COLOR_ID, count(*) AS units FROM (SELECT DISTINCT * FROM crash_units) d
  WHERE VEH_COLOR_ID <> 'NA' GROUP BY VEH_COLOR_ID
  ORDER BY units DESC, VEH_COLOR_ID ASC NULLS LAST LIMIT 10)
SELECT DISTINCT CRASH_ID, UNIT_NBR, VEH_COLOR_ID, VEH_MAKE_ID FROM crash_units
WHERE VEH_COLOR_ID IN (SELECT VEH_COLOR_ID FROM colours)
"""
