"""Further crash breakdowns over the same tables: counts by style, make,
gender, state, licence type and text, and the crash sets behind them.

Same conventions as :mod:`crashlens.plans.analyses`: exact labels, NULL and
``'NA'`` ordinary groups unless a function says otherwise, semi joins against
key sets for existence tests, two-level distinct counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions import is_known, mentions
from crashlens.model import (
    CAR_STYLES,
    CRASH,
    KILLED,
    NO_DAMAGE_KEYWORD,
    NOT_RECORDED,
    SEVERE_DAMAGE,
    SPEED_KEYWORD,
    TWO_WHEELER_STYLES,
    UNIT_KEY,
    UNKNOWN_STYLES,
)
from crashlens.operators.aggregates import count_distinct_by, count_entities_by, dedupe
from crashlens.operators.joins import keys_where, semi_join
from crashlens.operators.ranking import leaders_per_group, top_k
from crashlens.plans.analyses import CARS_SQL, SEVERE_SQL, severe_damage, speeding_unit_keys, sql_list


def killed_unit_keys(persons: DataFrame, severity: str = KILLED) -> DataFrame:
    return keys_where(persons, F.col("PRSN_INJRY_SEV_ID") == severity)


def fatal_crashes_by_body_style(persons: DataFrame, units: DataFrame, severity: str = KILLED) -> DataFrame:
    """Distinct crashes with a killed person, per body style of that person's unit."""
    fatal_units = semi_join(units.select(*UNIT_KEY, "VEH_BODY_STYL_ID"), killed_unit_keys(persons, severity))
    return count_distinct_by(fatal_units, ["VEH_BODY_STYL_ID"], CRASH, "crashes")


def two_wheeler_fatal_crashes(
    persons: DataFrame, units: DataFrame, styles: Sequence[str] = TWO_WHEELER_STYLES, severity: str = KILLED
) -> DataFrame:
    """Distinct crashes where a person on a two-wheeler unit was killed."""
    two_wheeler_keys = keys_where(units, F.col("VEH_BODY_STYL_ID").isin(list(styles)))
    return semi_join(killed_unit_keys(persons, severity), two_wheeler_keys).select(CRASH).distinct()


def uninsured_severe_car_crashes(
    units: DataFrame, levels: Sequence[str] = SEVERE_DAMAGE, styles: Sequence[str] = CAR_STYLES
) -> DataFrame:
    """Distinct crashes with a severely damaged car showing no financial responsibility ('NA')."""
    return (
        severe_damage(units, levels)
        .where(F.col("VEH_BODY_STYL_ID").isin(list(styles)) & (F.col("FIN_RESP_TYPE_ID") == NOT_RECORDED))
        .select(CRASH)
        .distinct()
    )


def top_make_per_body_style(units: DataFrame, unknown_styles: Sequence[str] = UNKNOWN_STYLES) -> DataFrame:
    """For each known body style, the make or makes with most distinct crashes."""
    known = units.where(is_known("VEH_BODY_STYL_ID", unknown_styles) & is_known("VEH_MAKE_ID"))
    counts = count_distinct_by(known, ["VEH_BODY_STYL_ID", "VEH_MAKE_ID"], CRASH, "crashes")
    return leaders_per_group(counts, ["VEH_BODY_STYL_ID"], "crashes")


def injury_severity_by_gender(persons: DataFrame) -> DataFrame:
    """Distinct crashes per (gender, injury severity) of persons."""
    return count_distinct_by(persons, ["PRSN_GNDR_ID", "PRSN_INJRY_SEV_ID"], CRASH, "crashes")


def repeat_crash_vins(units: DataFrame, min_crashes: int = 2) -> DataFrame:
    """VINs seen in at least ``min_crashes`` distinct crashes, with the count."""
    counts = count_distinct_by(units.where(F.col("VIN").isNotNull()), ["VIN"], CRASH, "crashes")
    return counts.where(F.col("crashes") >= min_crashes)


def licence_vs_registration_state(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Distinct crashes per (driver licence state, vehicle registration state) pair."""
    # Distinct (unit key, state) on each side first: a unit key repeated many
    # times pairs its few states, never all of its rows.
    pairs = persons.select(*UNIT_KEY, "DRVR_LIC_STATE_ID").distinct().join(
        units.select(*UNIT_KEY, "VEH_LIC_STATE_ID").distinct(), UNIT_KEY, "inner"
    )
    return count_distinct_by(pairs, ["DRVR_LIC_STATE_ID", "VEH_LIC_STATE_ID"], CRASH, "crashes")


def speeding_units_by_licence_type(
    persons: DataFrame, charges: DataFrame, keyword: str = SPEED_KEYWORD
) -> DataFrame:
    """Distinct speeding unit keys per licence type held by the unit's persons."""
    speeding_persons = semi_join(persons.select(*UNIT_KEY, "DRVR_LIC_TYPE_ID"), speeding_unit_keys(charges, keyword))
    return count_entities_by(speeding_persons, ["DRVR_LIC_TYPE_ID"], UNIT_KEY, "units")


def no_damage_property_crashes(damages: DataFrame, keyword: str = NO_DAMAGE_KEYWORD) -> DataFrame:
    """Distinct crashes with a property entry whose text mentions no damage."""
    return damages.where(mentions("DAMAGED_PROPERTY", keyword)).select(CRASH).distinct()


def top_damaged_property_texts(damages: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` property texts reported for most distinct crashes."""
    counts = count_distinct_by(
        damages.where(F.col("DAMAGED_PROPERTY").isNotNull()), ["DAMAGED_PROPERTY"], CRASH, "crashes"
    )
    return top_k(counts, "crashes", k, ["DAMAGED_PROPERTY"])


def top_charge_texts(charges: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` charge texts filed against most distinct units (NULL unit: one per crash)."""
    counts = count_entities_by(charges.where(F.col("CHARGE").isNotNull()), ["CHARGE"], UNIT_KEY, "units")
    return top_k(counts, "units", k, ["CHARGE"])


def speeding_make_leader_by_state(units: DataFrame, charges: DataFrame, keyword: str = SPEED_KEYWORD) -> DataFrame:
    """For each registration state, the make or makes with most speeding-charged units."""
    speeding = semi_join(
        units.select(*UNIT_KEY, "VEH_LIC_STATE_ID", "VEH_MAKE_ID"), speeding_unit_keys(charges, keyword)
    )
    counts = count_entities_by(speeding, ["VEH_LIC_STATE_ID", "VEH_MAKE_ID"], UNIT_KEY, "units")
    return leaders_per_group(counts, ["VEH_LIC_STATE_ID"], "units")


def severe_damage_crashes_by_make(units: DataFrame, levels: Sequence[str] = SEVERE_DAMAGE) -> DataFrame:
    """Distinct crashes with a severely damaged vehicle, per make."""
    return count_distinct_by(severe_damage(units, levels), ["VEH_MAKE_ID"], CRASH, "crashes")


def killed_persons_by_make(persons: DataFrame, units: DataFrame, severity: str = KILLED) -> DataFrame:
    """Distinct killed persons (crash, unit, person number) per make of their unit.

    A unit key with rows of two makes counts its persons for both; a NULL
    person number is one value.
    """
    killed = persons.where(F.col("PRSN_INJRY_SEV_ID") == severity).select(*UNIT_KEY, "PRSN_NBR").distinct()
    makes = units.select(*UNIT_KEY, "VEH_MAKE_ID").distinct()
    pairs = killed.join(makes, UNIT_KEY, "inner")
    return count_entities_by(pairs, ["VEH_MAKE_ID"], [*UNIT_KEY, "PRSN_NBR"], "killed")


def top_contributing_factors(units: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` first contributing factors recorded on units of most distinct crashes ('NA' and NULL dropped)."""
    counts = count_distinct_by(units.where(is_known("CONTRIB_FACTR_1_ID")), ["CONTRIB_FACTR_1_ID"], CRASH, "crashes")
    return top_k(counts, "crashes", k, ["CONTRIB_FACTR_1_ID"])


def driver_age_band_fatalities(persons: DataFrame, band_years: int = 10, max_age: int = 120) -> DataFrame:
    """Drivers per age band (``band_years`` wide, from 0): persons, killed, and the killed share.

    Person rows are de-duplicated first; ages outside 0 to ``max_age`` (NULL,
    999) are left out.  ``age_band`` is the band's lowest age.
    """
    drivers = dedupe(persons).where(
        (F.col("PRSN_TYPE_ID") == "DRIVER") & F.col("PRSN_AGE").between(0, max_age)
    )
    banded = drivers.withColumn("age_band", (F.floor(F.col("PRSN_AGE") / band_years) * band_years).cast("int"))
    return banded.groupBy("age_band").agg(
        F.count(F.lit(1)).alias("drivers"),
        F.count(F.when(F.col("PRSN_INJRY_SEV_ID") == KILLED, 1)).alias("killed"),
    ).withColumn("killed_share", F.col("killed") / F.col("drivers"))


# ---------------------------------------------------------------------------
# Expected results as SQL (DuckDB dialect).

_TWO_WHEELERS_SQL = sql_list(TWO_WHEELER_STYLES)

FATAL_CRASHES_BY_BODY_STYLE_SQL = """
SELECT u.VEH_BODY_STYL_ID, count(DISTINCT p.CRASH_ID) AS crashes
FROM crash_persons p JOIN crash_units u ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
WHERE p.PRSN_INJRY_SEV_ID = 'KILLED'
GROUP BY u.VEH_BODY_STYL_ID
"""

TWO_WHEELER_FATAL_CRASHES_SQL = f"""
SELECT DISTINCT p.CRASH_ID
FROM crash_persons p JOIN crash_units u ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
WHERE p.PRSN_INJRY_SEV_ID = 'KILLED' AND u.VEH_BODY_STYL_ID IN {_TWO_WHEELERS_SQL}
"""

UNINSURED_SEVERE_CAR_CRASHES_SQL = f"""
SELECT DISTINCT CRASH_ID FROM crash_units
WHERE (VEH_DMAG_SCL_1_ID IN {SEVERE_SQL} OR VEH_DMAG_SCL_2_ID IN {SEVERE_SQL})
  AND VEH_BODY_STYL_ID IN {CARS_SQL} AND FIN_RESP_TYPE_ID = 'NA'
"""

TOP_MAKE_PER_BODY_STYLE_SQL = """
WITH counts AS (
  SELECT VEH_BODY_STYL_ID, VEH_MAKE_ID, count(DISTINCT CRASH_ID) AS crashes
  FROM crash_units
  WHERE VEH_BODY_STYL_ID NOT IN ('NA', 'UNKNOWN') AND VEH_MAKE_ID <> 'NA'
  GROUP BY VEH_BODY_STYL_ID, VEH_MAKE_ID)
SELECT VEH_BODY_STYL_ID, VEH_MAKE_ID, crashes FROM counts c
WHERE crashes = (SELECT max(crashes) FROM counts m WHERE m.VEH_BODY_STYL_ID = c.VEH_BODY_STYL_ID)
"""

INJURY_SEVERITY_BY_GENDER_SQL = """
SELECT PRSN_GNDR_ID, PRSN_INJRY_SEV_ID, count(DISTINCT CRASH_ID) AS crashes
FROM crash_persons GROUP BY PRSN_GNDR_ID, PRSN_INJRY_SEV_ID
"""

REPEAT_CRASH_VINS_SQL = """
SELECT VIN, count(DISTINCT CRASH_ID) AS crashes FROM crash_units
WHERE VIN IS NOT NULL GROUP BY VIN HAVING count(DISTINCT CRASH_ID) >= 2
"""

LICENCE_VS_REGISTRATION_STATE_SQL = """
SELECT p.DRVR_LIC_STATE_ID, u.VEH_LIC_STATE_ID, count(DISTINCT p.CRASH_ID) AS crashes
FROM crash_persons p JOIN crash_units u ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
GROUP BY p.DRVR_LIC_STATE_ID, u.VEH_LIC_STATE_ID
"""

SPEEDING_UNITS_BY_LICENCE_TYPE_SQL = """
WITH speeding AS (
  SELECT DISTINCT CRASH_ID, UNIT_NBR FROM crash_charges WHERE upper(CHARGE) LIKE '%SPEED%')
SELECT p.DRVR_LIC_TYPE_ID, count(*) AS units
FROM (SELECT DISTINCT p.DRVR_LIC_TYPE_ID, p.CRASH_ID, p.UNIT_NBR
      FROM crash_persons p JOIN speeding s ON p.CRASH_ID = s.CRASH_ID AND p.UNIT_NBR = s.UNIT_NBR) p
GROUP BY p.DRVR_LIC_TYPE_ID
"""

NO_DAMAGE_PROPERTY_CRASHES_SQL = """
SELECT DISTINCT CRASH_ID FROM crash_damages WHERE upper(DAMAGED_PROPERTY) LIKE '%NO DAMAGE%'
"""

TOP_DAMAGED_PROPERTY_TEXTS_SQL = """
SELECT DAMAGED_PROPERTY, count(DISTINCT CRASH_ID) AS crashes FROM crash_damages
WHERE DAMAGED_PROPERTY IS NOT NULL GROUP BY DAMAGED_PROPERTY
ORDER BY crashes DESC, DAMAGED_PROPERTY ASC NULLS LAST LIMIT 10
"""

TOP_CHARGE_TEXTS_SQL = """
SELECT CHARGE, count(*) AS units
FROM (SELECT DISTINCT CHARGE, CRASH_ID, UNIT_NBR FROM crash_charges WHERE CHARGE IS NOT NULL) keys
GROUP BY CHARGE ORDER BY units DESC, CHARGE ASC NULLS LAST LIMIT 20
"""

SPEEDING_MAKE_LEADER_BY_STATE_SQL = """
WITH speeding AS (
  SELECT DISTINCT u.VEH_LIC_STATE_ID, u.VEH_MAKE_ID, u.CRASH_ID, u.UNIT_NBR
  FROM crash_units u JOIN crash_charges c ON c.CRASH_ID = u.CRASH_ID AND c.UNIT_NBR = u.UNIT_NBR
  WHERE upper(c.CHARGE) LIKE '%SPEED%'),
counts AS (
  SELECT VEH_LIC_STATE_ID, VEH_MAKE_ID, count(*) AS units FROM speeding
  GROUP BY VEH_LIC_STATE_ID, VEH_MAKE_ID)
SELECT * FROM counts c
WHERE units = (SELECT max(units) FROM counts m
               WHERE m.VEH_LIC_STATE_ID IS NOT DISTINCT FROM c.VEH_LIC_STATE_ID)
"""

SEVERE_DAMAGE_CRASHES_BY_MAKE_SQL = f"""
SELECT VEH_MAKE_ID, count(DISTINCT CRASH_ID) AS crashes FROM crash_units
WHERE VEH_DMAG_SCL_1_ID IN {SEVERE_SQL} OR VEH_DMAG_SCL_2_ID IN {SEVERE_SQL}
GROUP BY VEH_MAKE_ID
"""

KILLED_PERSONS_BY_MAKE_SQL = """
SELECT VEH_MAKE_ID, count(*) AS killed
FROM (SELECT DISTINCT u.VEH_MAKE_ID, p.CRASH_ID, p.UNIT_NBR, p.PRSN_NBR
      FROM crash_persons p JOIN crash_units u ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
      WHERE p.PRSN_INJRY_SEV_ID = 'KILLED') killed
GROUP BY VEH_MAKE_ID
"""

TOP_CONTRIBUTING_FACTORS_SQL = """
SELECT CONTRIB_FACTR_1_ID, count(DISTINCT CRASH_ID) AS crashes FROM crash_units
WHERE CONTRIB_FACTR_1_ID <> 'NA' GROUP BY CONTRIB_FACTR_1_ID
ORDER BY crashes DESC, CONTRIB_FACTR_1_ID ASC NULLS LAST LIMIT 10
"""

DRIVER_AGE_BAND_FATALITIES_SQL = """
SELECT CAST(floor(PRSN_AGE / 10) * 10 AS INTEGER) AS age_band, count(*) AS drivers,
       count(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'KILLED') AS killed,
       count(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'KILLED') / count(*) AS killed_share
FROM (SELECT DISTINCT * FROM crash_persons) p
WHERE PRSN_TYPE_ID = 'DRIVER' AND PRSN_AGE BETWEEN 0 AND 120
GROUP BY 1
"""
