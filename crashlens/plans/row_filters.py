"""Row-level selections and orderings, one per predicate or sort the analyses use.

Each keeps whole rows (a multiset: repeated rows stay repeated) except the
projection, which keeps the named columns of every row.  The predicates are
the built-ins of :mod:`crashlens.functions`, pushed into the parquet scan
where Spark can.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions import any_in, is_known
from crashlens.model import CAR_STYLES, KILLED, MALE, NOT_RECORDED, SEVERE_DAMAGE
from crashlens.plans.analyses import CARS_SQL, SEVERE_SQL, car_crash_counts_by_state


def person_gender_columns(persons: DataFrame) -> DataFrame:
    """Every person row projected to crash, unit and gender."""
    return persons.select("CRASH_ID", "UNIT_NBR", "PRSN_GNDR_ID")


def killed_male_rows(persons: DataFrame) -> DataFrame:
    """Person rows with injury exactly 'KILLED' and gender exactly 'MALE'."""
    return persons.where((F.col("PRSN_INJRY_SEV_ID") == KILLED) & (F.col("PRSN_GNDR_ID") == MALE))


def known_make_rows(units: DataFrame) -> DataFrame:
    """Unit rows whose make is neither NULL nor 'NA'."""
    return units.where(is_known("VEH_MAKE_ID"))


def car_rows(units: DataFrame) -> DataFrame:
    """Unit rows whose body style is one of the car styles."""
    return units.where(F.col("VEH_BODY_STYL_ID").isin(list(CAR_STYLES)))


def insured_rows(units: DataFrame) -> DataFrame:
    """Unit rows whose financial-responsibility type is not 'NA'; NULL fails too."""
    return units.where(~F.col("FIN_RESP_TYPE_ID").isin([NOT_RECORDED]))


def rows_with_vin(units: DataFrame) -> DataFrame:
    """Unit rows with a non-NULL VIN."""
    return units.where(F.col("VIN").isNotNull())


def severe_damage_rows(units: DataFrame) -> DataFrame:
    """Unit rows with either damage scale severe."""
    return units.where(any_in(["VEH_DMAG_SCL_1_ID", "VEH_DMAG_SCL_2_ID"], SEVERE_DAMAGE))


def car_crash_states_by_count(units: DataFrame) -> DataFrame:
    """Distinct car crashes per registration state, largest first, then by state (NULL last)."""
    return car_crash_counts_by_state(units).orderBy(
        F.col("crashes").desc(), F.col("VEH_LIC_STATE_ID").asc_nulls_last()
    )


def style_make_pairs_sorted(units: DataFrame) -> DataFrame:
    """Distinct (body style, make) pairs sorted ascending by both, NULL first."""
    return (
        units.select("VEH_BODY_STYL_ID", "VEH_MAKE_ID")
        .distinct()
        .orderBy(F.col("VEH_BODY_STYL_ID").asc_nulls_first(), F.col("VEH_MAKE_ID").asc_nulls_first())
    )


# ---------------------------------------------------------------------------
# Expected results as SQL (DuckDB dialect).

PERSON_GENDER_COLUMNS_SQL = "SELECT CRASH_ID, UNIT_NBR, PRSN_GNDR_ID FROM crash_persons"
KILLED_MALE_ROWS_SQL = "SELECT * FROM crash_persons WHERE PRSN_INJRY_SEV_ID = 'KILLED' AND PRSN_GNDR_ID = 'MALE'"
KNOWN_MAKE_ROWS_SQL = "SELECT * FROM crash_units WHERE VEH_MAKE_ID <> 'NA'"
CAR_ROWS_SQL = f"SELECT * FROM crash_units WHERE VEH_BODY_STYL_ID IN {CARS_SQL}"
INSURED_ROWS_SQL = "SELECT * FROM crash_units WHERE FIN_RESP_TYPE_ID NOT IN ('NA')"
ROWS_WITH_VIN_SQL = "SELECT * FROM crash_units WHERE VIN IS NOT NULL"
SEVERE_DAMAGE_ROWS_SQL = (
    f"SELECT * FROM crash_units WHERE VEH_DMAG_SCL_1_ID IN {SEVERE_SQL} OR VEH_DMAG_SCL_2_ID IN {SEVERE_SQL}"
)
CAR_CRASH_STATES_BY_COUNT_SQL = f"""
SELECT VEH_LIC_STATE_ID, count(DISTINCT CRASH_ID) AS crashes FROM crash_units
WHERE VEH_BODY_STYL_ID IN {CARS_SQL} GROUP BY VEH_LIC_STATE_ID
ORDER BY crashes DESC, VEH_LIC_STATE_ID ASC NULLS LAST
"""
STYLE_MAKE_PAIRS_SORTED_SQL = """
SELECT DISTINCT VEH_BODY_STYL_ID, VEH_MAKE_ID FROM crash_units
ORDER BY VEH_BODY_STYL_ID ASC NULLS FIRST, VEH_MAKE_ID ASC NULLS FIRST
"""
