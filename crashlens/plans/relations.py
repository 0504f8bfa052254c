"""Row-level joins of the crash tables, each input de-duplicated first.

These return multisets of pairs, so unlike the counting analyses they need
the exact duplicates gone before joining: a distinct (map-side partial, then
one shuffle of the distinct rows) followed by the join's own shuffle on the
unit key.  Dropping copies before the join keeps a repeated row from
multiplying the join output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from crashlens.model import CRASH, SEVERE_DAMAGE, UNIT_KEY
from crashlens.operators.aggregates import dedupe
from crashlens.operators.joins import full_outer_join
from crashlens.plans.analyses import SEVERE_SQL, severe_damage

PERSON_UNIT_COLUMNS = ["CRASH_ID", "UNIT_NBR", "PRSN_NBR", "PRSN_INJRY_SEV_ID", "VEH_MAKE_ID", "VEH_BODY_STYL_ID"]


def join_person_unit(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Every (person row, unit row) pair with equal crash and unit number."""
    return dedupe(persons).join(dedupe(units), UNIT_KEY, "inner").select(*PERSON_UNIT_COLUMNS)


def join_person_unit_outer(persons: DataFrame, units: DataFrame) -> DataFrame:
    """:func:`join_person_unit` plus unmatched persons and unmatched units.

    Key columns come from whichever side is present.
    """
    return full_outer_join(dedupe(persons), dedupe(units)).select(*PERSON_UNIT_COLUMNS)


def join_unit_damage(
    units: DataFrame,
    damages: DataFrame,
    levels: Sequence[str] = SEVERE_DAMAGE,
) -> DataFrame:
    """Every pair of a severely damaged unit row and a damages row of its crash.

    The match is on the crash id alone, where one catch-all crash can hold a
    large share of all units.  Both sides are shuffled for this join, so
    adaptive execution splits such a crash.
    """
    pairs = dedupe(severe_damage(units, levels)).join(dedupe(damages), CRASH)
    return pairs.select("CRASH_ID", "UNIT_NBR", "VEH_BODY_STYL_ID", "FIN_RESP_TYPE_ID", "DAMAGED_PROPERTY")


def join_person_unit_charge(persons: DataFrame, units: DataFrame, charges: DataFrame) -> DataFrame:
    """Rows of :func:`join_person_unit_outer`, each paired with every charge on its unit key."""
    outer = full_outer_join(dedupe(persons), dedupe(units)).select(*UNIT_KEY, "DRVR_LIC_TYPE_ID", "VEH_MAKE_ID")
    return outer.join(dedupe(charges).select(*UNIT_KEY, "CHARGE"), UNIT_KEY, "inner").select(
        "CRASH_ID", "UNIT_NBR", "DRVR_LIC_TYPE_ID", "VEH_MAKE_ID", "CHARGE"
    )


# ---------------------------------------------------------------------------
# Expected results as SQL (DuckDB dialect).

JOIN_PERSON_UNIT_SQL = """
SELECT p.CRASH_ID, p.UNIT_NBR, p.PRSN_NBR, p.PRSN_INJRY_SEV_ID, u.VEH_MAKE_ID, u.VEH_BODY_STYL_ID
FROM (SELECT DISTINCT * FROM crash_persons) p
JOIN (SELECT DISTINCT * FROM crash_units) u ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
"""

JOIN_PERSON_UNIT_OUTER_SQL = """
SELECT coalesce(p.CRASH_ID, u.CRASH_ID) AS CRASH_ID, coalesce(p.UNIT_NBR, u.UNIT_NBR) AS UNIT_NBR,
       p.PRSN_NBR, p.PRSN_INJRY_SEV_ID, u.VEH_MAKE_ID, u.VEH_BODY_STYL_ID
FROM (SELECT DISTINCT * FROM crash_persons) p
FULL OUTER JOIN (SELECT DISTINCT * FROM crash_units) u
  ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
"""

JOIN_UNIT_DAMAGE_SQL = f"""
SELECT u.CRASH_ID, u.UNIT_NBR, u.VEH_BODY_STYL_ID, u.FIN_RESP_TYPE_ID, d.DAMAGED_PROPERTY
FROM (SELECT DISTINCT * FROM crash_units) u
JOIN (SELECT DISTINCT * FROM crash_damages) d ON u.CRASH_ID = d.CRASH_ID
WHERE u.VEH_DMAG_SCL_1_ID IN {SEVERE_SQL} OR u.VEH_DMAG_SCL_2_ID IN {SEVERE_SQL}
"""

JOIN_PERSON_UNIT_CHARGE_SQL = """
WITH outer_pairs AS (
  SELECT coalesce(p.CRASH_ID, u.CRASH_ID) AS CRASH_ID, coalesce(p.UNIT_NBR, u.UNIT_NBR) AS UNIT_NBR,
         p.DRVR_LIC_TYPE_ID, u.VEH_MAKE_ID
  FROM (SELECT DISTINCT * FROM crash_persons) p
  FULL OUTER JOIN (SELECT DISTINCT * FROM crash_units) u
    ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR)
SELECT o.CRASH_ID, o.UNIT_NBR, o.DRVR_LIC_TYPE_ID, o.VEH_MAKE_ID, c.CHARGE
FROM outer_pairs o
JOIN (SELECT DISTINCT * FROM crash_charges) c ON o.CRASH_ID = c.CRASH_ID AND o.UNIT_NBR = c.UNIT_NBR
"""
