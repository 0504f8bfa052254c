"""The eight headline crash analyses and the lists they are built from.

Each function takes DataFrames and returns a lazy DataFrame; none runs a
Spark action.  Code lists, keywords, k and rank bounds are parameters whose
defaults are the standard lists of :mod:`crashlens.model`.

Where the question is "does the unit have such a person / charge", the plan
uses a semi join, which never fans out; where a result is a
top-k set reused as a filter, it is broadcast with its size bounded by k.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions import any_in, is_known, mentions
from crashlens.model import (
    ALCOHOL_POSITIVE,
    CAR_STYLES,
    CRASH,
    FEMALE,
    INJURY_SEVERITIES,
    KILLED,
    LICENSED_TYPES,
    MALE,
    NO_DAMAGE_KEYWORD,
    SEVERE_DAMAGE,
    SPEED_KEYWORD,
    TWO_WHEELER_STYLES,
    UNIT_KEY,
    UNKNOWN_STYLES,
)
from crashlens.operators.aggregates import count_distinct_by, count_entities_by, count_rows_by, dedupe
from crashlens.operators.joins import keys_where, semi_join, semi_join_top
from crashlens.operators.ranking import (
    dense_rank_band,
    leaders_per_group,
    top_k,
    with_dense_rank,
    with_group_dense_rank,
)

# ---------------------------------------------------------------------------
# Building blocks shared by several analyses.


def injured_unit_keys(persons: DataFrame, severities: Sequence[str] = INJURY_SEVERITIES) -> DataFrame:
    """Keys of units with a person whose injury severity is in ``severities``."""
    return keys_where(persons, F.col("PRSN_INJRY_SEV_ID").isin(list(severities)))


def licensed_unit_keys(persons: DataFrame, licence_types: Sequence[str] = LICENSED_TYPES) -> DataFrame:
    """Keys of units with a person holding one of ``licence_types``."""
    return keys_where(persons, F.col("DRVR_LIC_TYPE_ID").isin(list(licence_types)))


def speeding_unit_keys(charges: DataFrame, keyword: str = SPEED_KEYWORD) -> DataFrame:
    """Keys of units with a charge whose upper-cased text contains ``keyword``."""
    return keys_where(charges, mentions("CHARGE", keyword))


def severe_damage(units: DataFrame, levels: Sequence[str] = SEVERE_DAMAGE) -> DataFrame:
    """Unit rows with either damage scale in ``levels``."""
    return units.where(any_in(["VEH_DMAG_SCL_1_ID", "VEH_DMAG_SCL_2_ID"], levels))


def injury_crashes_by_make(
    persons: DataFrame, units: DataFrame, severities: Sequence[str] = INJURY_SEVERITIES
) -> DataFrame:
    """Distinct crashes per make among units with an injured or killed person.

    Columns ``VEH_MAKE_ID, crashes, rank``; NULL and ``'NA'`` makes dropped;
    ``rank`` is the dense rank by crashes, highest first.
    """
    return with_dense_rank(_injury_make_counts(persons, units, severities), "crashes")


def _injury_make_counts(persons: DataFrame, units: DataFrame, severities: Sequence[str]) -> DataFrame:
    injured_units = semi_join(
        units.where(is_known("VEH_MAKE_ID")).select(*UNIT_KEY, "VEH_MAKE_ID"),
        injured_unit_keys(persons, severities),
    )
    return count_distinct_by(injured_units, ["VEH_MAKE_ID"], CRASH, "crashes")


def female_crashes_by_state(persons: DataFrame, gender: str = FEMALE) -> DataFrame:
    """Distinct crashes with a person of ``gender`` per driver licence state."""
    return count_distinct_by(
        persons.where(F.col("PRSN_GNDR_ID") == gender), ["DRVR_LIC_STATE_ID"], CRASH, "crashes"
    )


def alcohol_positive_crashes_by_zip(
    persons: DataFrame,
    units: DataFrame,
    result: str = ALCOHOL_POSITIVE,
    styles: Sequence[str] = CAR_STYLES,
) -> DataFrame:
    """Distinct crashes per driver ZIP among alcohol-positive persons on car units."""
    drinkers = persons.where(
        (F.col("PRSN_ALC_RSLT_ID") == result) & F.col("DRVR_ZIP").isNotNull()
    ).select(*UNIT_KEY, "DRVR_ZIP")
    car_keys = keys_where(units, F.col("VEH_BODY_STYL_ID").isin(list(styles)))
    return count_distinct_by(semi_join(drinkers, car_keys), ["DRVR_ZIP"], CRASH, "crash_count")


def car_crash_counts_by_state(units: DataFrame, styles: Sequence[str] = CAR_STYLES) -> DataFrame:
    """Distinct car crashes per vehicle registration state (NULL and 'NA' are groups)."""
    return count_distinct_by(
        units.where(F.col("VEH_BODY_STYL_ID").isin(list(styles))), ["VEH_LIC_STATE_ID"], CRASH, "crashes"
    )


def ethnicity_by_body_style_counts(
    units: DataFrame, persons: DataFrame, unknown_styles: Sequence[str] = UNKNOWN_STYLES
) -> DataFrame:
    """Distinct crashes per (body style, ethnicity) with the dense rank within the style.

    Units keep their rows when no person matches (ethnicity NULL); persons
    without a unit play no part.
    """
    counts = _style_ethnicity_counts(units, persons, unknown_styles)
    return with_group_dense_rank(counts, ["VEH_BODY_STYL_ID"], "crash_count")


def _style_ethnicity_counts(units: DataFrame, persons: DataFrame, unknown_styles: Sequence[str]) -> DataFrame:
    # Persons are reduced to distinct (unit key, label) first, so each unit row meets
    # a few labels however often its key is repeated. Unit rows need no such step, which
    # would shuffle them once more; adaptive execution splits a key that holds many of them.
    styled = units.where(is_known("VEH_BODY_STYL_ID", unknown_styles)).select(*UNIT_KEY, "VEH_BODY_STYL_ID")
    ethnicities = persons.select(*UNIT_KEY, "PRSN_ETHNICITY_ID").distinct()
    pairs = styled.join(ethnicities, UNIT_KEY, "left")
    return count_distinct_by(pairs, ["VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID"], CRASH, "crash_count")


# ---------------------------------------------------------------------------
# The eight analyses.


def male_fatality_crashes(persons: DataFrame, severity: str = KILLED, gender: str = MALE) -> DataFrame:
    """Distinct crashes in which a person of ``gender`` had injury ``severity``."""
    return (
        persons.where((F.col("PRSN_INJRY_SEV_ID") == severity) & (F.col("PRSN_GNDR_ID") == gender))
        .select(CRASH)
        .distinct()
    )


def two_wheeler_vins(units: DataFrame, styles: Sequence[str] = TWO_WHEELER_STYLES) -> DataFrame:
    """Distinct non-NULL VINs of units with a two-wheeler body style."""
    return (
        units.where(F.col("VEH_BODY_STYL_ID").isin(list(styles)) & F.col("VIN").isNotNull())
        .select("VIN")
        .distinct()
    )


def top_state_female_crashes(persons: DataFrame, gender: str = FEMALE) -> DataFrame:
    """The licence state with most crashes involving a ``gender`` person, and the count."""
    counts = female_crashes_by_state(persons, gender)
    return top_k(counts, "crashes", 1, ["DRVR_LIC_STATE_ID"]).select(
        "DRVR_LIC_STATE_ID", F.col("crashes").alias("count")
    )


def injury_make_rank_band(
    persons: DataFrame,
    units: DataFrame,
    lo: int = 5,
    hi: int = 15,
    severities: Sequence[str] = INJURY_SEVERITIES,
    with_metrics: bool = False,
) -> DataFrame:
    """Makes in dense ranks ``lo`` to ``hi`` by injury crashes, ties kept."""
    band = dense_rank_band(_injury_make_counts(persons, units, severities), "crashes", lo, hi)
    band = band.orderBy("rank", F.col("VEH_MAKE_ID").asc_nulls_last())
    return band.select("VEH_MAKE_ID", "crashes", "rank") if with_metrics else band.select("VEH_MAKE_ID")


def top_ethnicity_by_body_style(
    units: DataFrame, persons: DataFrame, unknown_styles: Sequence[str] = UNKNOWN_STYLES
) -> DataFrame:
    """For each body style, the ethnicity or ethnicities with most crashes."""
    counts = _style_ethnicity_counts(units, persons, unknown_styles)
    return (
        leaders_per_group(counts, ["VEH_BODY_STYL_ID"], "crash_count")
        .select("VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID")
        .orderBy(F.col("VEH_BODY_STYL_ID").asc_nulls_first(), F.col("PRSN_ETHNICITY_ID").asc_nulls_first())
    )


def top_alcohol_zip_codes(
    persons: DataFrame,
    units: DataFrame,
    k: int = 5,
    result: str = ALCOHOL_POSITIVE,
    styles: Sequence[str] = CAR_STYLES,
) -> DataFrame:
    """The ``k`` driver ZIPs with most car crashes involving an alcohol-positive person."""
    return top_k(alcohol_positive_crashes_by_zip(persons, units, result, styles), "crash_count", k, ["DRVR_ZIP"])


def insured_severe_no_property_damage(
    units: DataFrame,
    damages: DataFrame,
    levels: Sequence[str] = SEVERE_DAMAGE,
    styles: Sequence[str] = CAR_STYLES,
    keyword: str = NO_DAMAGE_KEYWORD,
) -> DataFrame:
    """Crashes with a severely damaged, insured car and a property entry of no damage.

    Both sides are first reduced to distinct crash ids (partial aggregation
    collapses a catch-all crash map-side), so the final join on the crash id
    meets at most one row per crash on each side.
    """
    insured = severe_damage(units, levels).where(
        F.col("VEH_BODY_STYL_ID").isin(list(styles)) & is_known("FIN_RESP_TYPE_ID")
    )
    insured_crashes = insured.select(CRASH).distinct()
    no_damage_crashes = damages.where(mentions("DAMAGED_PROPERTY", keyword)).select(CRASH).distinct()
    return insured_crashes.join(no_damage_crashes, CRASH, "left_semi")


def top_vehicle_colors(units: DataFrame, k: int = 10, distinct_units: bool = False) -> DataFrame:
    """The ``k`` colours with most de-duplicated unit rows, NULL and 'NA' excluded.

    ``distinct_units`` says that ``units`` holds no exact duplicates, so that only the colour is read.
    """
    rows = units if distinct_units else dedupe(units)
    counts = count_rows_by(rows.where(is_known("VEH_COLOR_ID")), ["VEH_COLOR_ID"], "units")
    return top_k(counts, "units", k, ["VEH_COLOR_ID"])


def top_car_crash_states(units: DataFrame, k: int = 25, styles: Sequence[str] = CAR_STYLES) -> DataFrame:
    """The ``k`` registration states with most distinct car crashes."""
    return top_k(car_crash_counts_by_state(units, styles), "crashes", k, ["VEH_LIC_STATE_ID"])


def speeding_units_by_make(
    persons: DataFrame,
    units: DataFrame,
    charges: DataFrame,
    licence_types: Sequence[str] = LICENSED_TYPES,
    keyword: str = SPEED_KEYWORD,
) -> DataFrame:
    """Distinct units with a licensed driver and a speeding charge, per make."""
    candidates = units.select(*UNIT_KEY, "VEH_MAKE_ID")
    qualifying = _licensed_and_speeding(candidates, persons, charges, licence_types, keyword)
    return count_entities_by(qualifying, ["VEH_MAKE_ID"], UNIT_KEY, "units")


def _licensed_and_speeding(
    candidates: DataFrame,
    persons: DataFrame,
    charges: DataFrame,
    licence_types: Sequence[str],
    keyword: str,
) -> DataFrame:
    """Candidate unit rows with a licensed person and a speeding charge on their key.

    Both semi joins shuffle on the unit key; the second reuses the first one's
    partitioning for the candidates, and a distinct count on
    (label, unit key) afterwards needs no further shuffle of them.
    """
    licensed = semi_join(candidates, licensed_unit_keys(persons, licence_types))
    return semi_join(licensed, speeding_unit_keys(charges, keyword))


def top_speeding_makes(
    persons: DataFrame,
    units: DataFrame,
    charges: DataFrame,
    k: int = 5,
    colour_k: int = 10,
    state_k: int = 25,
    licence_types: Sequence[str] = LICENSED_TYPES,
    keyword: str = SPEED_KEYWORD,
    with_metrics: bool = False,
    distinct_units: bool = False,
) -> DataFrame:
    """Top ``k`` makes among licensed, speeding-charged units in common colours and states.

    Common colours are :func:`top_vehicle_colors`, high-crash states
    :func:`top_car_crash_states`; both are broadcast, bounded by their k, and
    applied first, as they need no shuffle of the units.  A NULL state in the
    top list matches no unit.
    """
    candidates = units.select(*UNIT_KEY, "VEH_MAKE_ID", "VEH_COLOR_ID", "VEH_LIC_STATE_ID")
    candidates = semi_join_top(candidates, top_vehicle_colors(units, colour_k, distinct_units), "VEH_COLOR_ID", colour_k)
    candidates = semi_join_top(candidates, top_car_crash_states(units, state_k), "VEH_LIC_STATE_ID", state_k)
    qualifying = _licensed_and_speeding(candidates, persons, charges, licence_types, keyword)
    counts = count_entities_by(qualifying, ["VEH_MAKE_ID"], UNIT_KEY, "units")
    top = top_k(counts, "units", k, ["VEH_MAKE_ID"])
    return top if with_metrics else top.select("VEH_MAKE_ID")


def headline_summary(persons: DataFrame, units: DataFrame, damages: DataFrame) -> DataFrame:
    """One row with the printed headline answers.

    ``male_fatality_crashes``, ``two_wheelers`` and ``insured_severe_crashes``
    are the row counts of those analyses; ``top_female_state`` is the state of
    :func:`top_state_female_crashes` (NULL when it is empty).  The four parts
    are unioned as tagged rows and folded into one row by a global aggregate,
    so no join is needed.
    """
    parts = [
        male_fatality_crashes(persons).agg(F.count(F.lit(1)).alias("n")).select(
            F.lit("male").alias("part"), "n", F.lit(None).cast("string").alias("state")
        ),
        two_wheeler_vins(units).agg(F.count(F.lit(1)).alias("n")).select(
            F.lit("two").alias("part"), "n", F.lit(None).cast("string").alias("state")
        ),
        top_state_female_crashes(persons).select(
            F.lit("state").alias("part"), F.lit(None).cast("bigint").alias("n"), F.col("DRVR_LIC_STATE_ID").alias("state")
        ),
        insured_severe_no_property_damage(units, damages).agg(F.count(F.lit(1)).alias("n")).select(
            F.lit("insured").alias("part"), "n", F.lit(None).cast("string").alias("state")
        ),
    ]
    tagged = parts[0]
    for p in parts[1:]:
        tagged = tagged.unionByName(p)
    return tagged.agg(
        F.max(F.when(F.col("part") == "male", F.col("n"))).alias("male_fatality_crashes"),
        F.max(F.when(F.col("part") == "two", F.col("n"))).alias("two_wheelers"),
        F.max(F.when(F.col("part") == "state", F.col("state"))).alias("top_female_state"),
        F.max(F.when(F.col("part") == "insured", F.col("n"))).alias("insured_severe_crashes"),
    )


# ---------------------------------------------------------------------------
# Expected results as SQL (DuckDB dialect, tables as views under their own names).
# Written in the plain join-then-filter shape, with full outer joins and IN
# subqueries where the question is phrased that way, so that comparing it
# with the plans above also checks the semi-join rewrites.  Ties at a limit
# are broken by the label, ascending with NULL last, as in the plans.


def sql_list(values: Sequence[str]) -> str:
    """A SQL IN list of string literals."""
    return "(" + ", ".join("'" + v.replace("'", "''") + "'" for v in values) + ")"


CARS_SQL = sql_list(CAR_STYLES)
SEVERE_SQL = sql_list(SEVERE_DAMAGE)
INJURIES_SQL = sql_list(INJURY_SEVERITIES)
LICENSED_SQL = sql_list(LICENSED_TYPES)

MALE_FATALITY_CRASHES_SQL = """
SELECT DISTINCT CRASH_ID FROM crash_persons
WHERE PRSN_INJRY_SEV_ID = 'KILLED' AND PRSN_GNDR_ID = 'MALE'
"""

TWO_WHEELER_VINS_SQL = """
SELECT DISTINCT VIN FROM crash_units
WHERE VEH_BODY_STYL_ID IN ('MOTORCYCLE', 'POLICE MOTORCYCLE') AND VIN IS NOT NULL
"""

TOP_STATE_FEMALE_CRASHES_SQL = """
SELECT DRVR_LIC_STATE_ID, count(DISTINCT CRASH_ID) AS count
FROM crash_persons WHERE PRSN_GNDR_ID = 'FEMALE'
GROUP BY DRVR_LIC_STATE_ID
ORDER BY count DESC, DRVR_LIC_STATE_ID ASC NULLS LAST
LIMIT 1
"""

INJURY_CRASHES_BY_MAKE_SQL = f"""
WITH counts AS (
  SELECT u.VEH_MAKE_ID, count(DISTINCT p.CRASH_ID) AS crashes
  FROM crash_persons p
  JOIN crash_units u ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
  WHERE p.PRSN_INJRY_SEV_ID IN {INJURIES_SQL} AND u.VEH_MAKE_ID <> 'NA'
  GROUP BY u.VEH_MAKE_ID)
SELECT VEH_MAKE_ID, crashes,
       CAST(dense_rank() OVER (ORDER BY crashes DESC) AS INTEGER) AS rank
FROM counts
"""

INJURY_MAKE_RANK_BAND_SQL = f"""
SELECT VEH_MAKE_ID FROM ({INJURY_CRASHES_BY_MAKE_SQL}) ranked
WHERE rank BETWEEN 5 AND 15
"""

ETHNICITY_BY_BODY_STYLE_COUNTS_SQL = """
WITH pairs AS (
  SELECT u.VEH_BODY_STYL_ID, p.PRSN_ETHNICITY_ID, coalesce(u.CRASH_ID, p.CRASH_ID) AS CRASH_ID
  FROM crash_units u
  FULL OUTER JOIN crash_persons p ON u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR
  WHERE u.VEH_BODY_STYL_ID NOT IN ('NA', 'UNKNOWN')),
counts AS (
  SELECT VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID, count(DISTINCT CRASH_ID) AS crash_count
  FROM pairs GROUP BY VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID)
SELECT VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID, crash_count,
       CAST(dense_rank() OVER (PARTITION BY VEH_BODY_STYL_ID ORDER BY crash_count DESC) AS INTEGER) AS rank
FROM counts
"""

TOP_ETHNICITY_BY_BODY_STYLE_SQL = f"""
SELECT VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID FROM ({ETHNICITY_BY_BODY_STYLE_COUNTS_SQL}) ranked
WHERE rank = 1
ORDER BY VEH_BODY_STYL_ID ASC NULLS FIRST, PRSN_ETHNICITY_ID ASC NULLS FIRST
"""

ALCOHOL_POSITIVE_CRASHES_BY_ZIP_SQL = f"""
SELECT p.DRVR_ZIP, count(DISTINCT p.CRASH_ID) AS crash_count
FROM crash_persons p
FULL OUTER JOIN crash_units u ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
WHERE p.PRSN_ALC_RSLT_ID = 'Positive' AND p.DRVR_ZIP IS NOT NULL
  AND u.VEH_BODY_STYL_ID IN {CARS_SQL}
GROUP BY p.DRVR_ZIP
"""

TOP_ALCOHOL_ZIP_CODES_SQL = f"""
SELECT * FROM ({ALCOHOL_POSITIVE_CRASHES_BY_ZIP_SQL}) counts
ORDER BY crash_count DESC, DRVR_ZIP ASC NULLS LAST
LIMIT 5
"""

INSURED_SEVERE_NO_PROPERTY_DAMAGE_SQL = f"""
SELECT DISTINCT u.CRASH_ID
FROM crash_units u JOIN crash_damages d ON u.CRASH_ID = d.CRASH_ID
WHERE (u.VEH_DMAG_SCL_1_ID IN {SEVERE_SQL} OR u.VEH_DMAG_SCL_2_ID IN {SEVERE_SQL})
  AND u.VEH_BODY_STYL_ID IN {CARS_SQL}
  AND u.FIN_RESP_TYPE_ID <> 'NA'
  AND upper(d.DAMAGED_PROPERTY) LIKE '%NO DAMAGE%'
"""

TOP_VEHICLE_COLORS_SQL = """
SELECT VEH_COLOR_ID, count(*) AS units
FROM (SELECT DISTINCT * FROM crash_units) deduped
WHERE VEH_COLOR_ID <> 'NA'
GROUP BY VEH_COLOR_ID
ORDER BY units DESC, VEH_COLOR_ID ASC NULLS LAST
LIMIT 10
"""

CAR_CRASH_COUNTS_BY_STATE_SQL = f"""
SELECT VEH_LIC_STATE_ID, count(DISTINCT CRASH_ID) AS crashes
FROM crash_units WHERE VEH_BODY_STYL_ID IN {CARS_SQL}
GROUP BY VEH_LIC_STATE_ID
"""

TOP_CAR_CRASH_STATES_SQL = f"""
SELECT * FROM ({CAR_CRASH_COUNTS_BY_STATE_SQL}) counts
ORDER BY crashes DESC, VEH_LIC_STATE_ID ASC NULLS LAST
LIMIT 25
"""

SPEEDING_UNITS_BY_MAKE_SQL = f"""
SELECT u.VEH_MAKE_ID, count(DISTINCT (u.CRASH_ID, u.UNIT_NBR)) AS units
FROM crash_units u
WHERE EXISTS (SELECT 1 FROM crash_persons p
              WHERE p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
                AND p.DRVR_LIC_TYPE_ID IN {LICENSED_SQL})
  AND EXISTS (SELECT 1 FROM crash_charges c
              WHERE c.CRASH_ID = u.CRASH_ID AND c.UNIT_NBR = u.UNIT_NBR
                AND upper(c.CHARGE) LIKE '%SPEED%')
GROUP BY u.VEH_MAKE_ID
"""

TOP_SPEEDING_MAKES_SQL = f"""
WITH joined AS (
  SELECT u.VEH_MAKE_ID, u.CRASH_ID, u.UNIT_NBR
  FROM crash_persons p
  FULL OUTER JOIN crash_units u ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
  JOIN crash_charges c ON c.CRASH_ID = u.CRASH_ID AND c.UNIT_NBR = u.UNIT_NBR
  WHERE upper(c.CHARGE) LIKE '%SPEED%'
    AND p.DRVR_LIC_TYPE_ID IN {LICENSED_SQL}
    AND u.VEH_COLOR_ID IN (SELECT VEH_COLOR_ID FROM ({TOP_VEHICLE_COLORS_SQL}) colours)
    AND u.VEH_LIC_STATE_ID IN (SELECT VEH_LIC_STATE_ID FROM ({TOP_CAR_CRASH_STATES_SQL}) states)),
counts AS (
  SELECT VEH_MAKE_ID, count(*) AS units
  FROM (SELECT DISTINCT VEH_MAKE_ID, CRASH_ID, UNIT_NBR FROM joined) units
  GROUP BY VEH_MAKE_ID)
SELECT VEH_MAKE_ID FROM counts
ORDER BY units DESC, VEH_MAKE_ID ASC NULLS LAST
LIMIT 5
"""

HEADLINE_SUMMARY_SQL = f"""
SELECT
  (SELECT count(*) FROM ({MALE_FATALITY_CRASHES_SQL}) a) AS male_fatality_crashes,
  (SELECT count(*) FROM ({TWO_WHEELER_VINS_SQL}) b) AS two_wheelers,
  (SELECT DRVR_LIC_STATE_ID FROM ({TOP_STATE_FEMALE_CRASHES_SQL}) c) AS top_female_state,
  (SELECT count(*) FROM ({INSURED_SEVERE_NO_PROPERTY_DAMAGE_SQL}) d) AS insured_severe_crashes
"""

FEMALE_CRASHES_BY_STATE_SQL = """
SELECT DRVR_LIC_STATE_ID, count(DISTINCT CRASH_ID) AS crashes
FROM crash_persons WHERE PRSN_GNDR_ID = 'FEMALE'
GROUP BY DRVR_LIC_STATE_ID
"""
