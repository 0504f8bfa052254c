"""Approximate distinct-crash counts for dashboards at scale.

Same groups as the exact counts, estimated with HyperLogLog sketches. Sketches
merge map-side, so each group costs one small sketch per partition in the
shuffle, instead of the ``(group, crash)`` shuffle of an exact distinct count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions import is_known
from crashlens.model import ALCOHOL_POSITIVE, CAR_STYLES, CRASH, FEMALE, UNIT_KEY
from crashlens.operators.aggregates import approx_count_distinct_by
from crashlens.operators.joins import keys_where, semi_join
from crashlens.plans.analyses import injured_unit_keys


def approx_female_crashes_by_state(persons: DataFrame) -> DataFrame:
    """Estimated distinct crashes with a female person per licence state."""
    return approx_count_distinct_by(
        persons.where(F.col("PRSN_GNDR_ID") == FEMALE), ["DRVR_LIC_STATE_ID"], CRASH, "crashes"
    )


def approx_injury_crashes_by_make(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Estimated distinct injury crashes per known make."""
    injured = semi_join(
        units.where(is_known("VEH_MAKE_ID")).select(*UNIT_KEY, "VEH_MAKE_ID"), injured_unit_keys(persons)
    )
    return approx_count_distinct_by(injured, ["VEH_MAKE_ID"], CRASH, "crashes")


def approx_alcohol_zip_crash_counts(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Estimated distinct alcohol-positive car crashes per driver ZIP."""
    drinkers = persons.where(
        (F.col("PRSN_ALC_RSLT_ID") == ALCOHOL_POSITIVE) & F.col("DRVR_ZIP").isNotNull()
    ).select(*UNIT_KEY, "DRVR_ZIP")
    cars = keys_where(units, F.col("VEH_BODY_STYL_ID").isin(list(CAR_STYLES)))
    return approx_count_distinct_by(semi_join(drinkers, cars), ["DRVR_ZIP"], CRASH, "crash_count")
