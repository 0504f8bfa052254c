"""Data model of the crash-record tables.

A crash exists only as a ``CRASH_ID`` value; a unit (vehicle, pedestrian,
cyclist, ...) is the pair ``(CRASH_ID, UNIT_NBR)``.  No key is unique in any
table and no foreign key is enforced, so every join here is many-to-many.

Category columns hold upper-case code labels.  ``'NA'`` is an ordinary label
("not applicable / not recorded") and is kept distinct from NULL; matching
against the code lists below is exact and case-sensitive.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Table names, as stored and as registered.
PERSONS = "crash_persons"
UNITS = "crash_units"
CHARGES = "crash_charges"
DAMAGES = "crash_damages"
TABLE_NAMES = (PERSONS, UNITS, CHARGES, DAMAGES)

# Join keys.
CRASH = "CRASH_ID"
UNIT = "UNIT_NBR"
UNIT_KEY = [CRASH, UNIT]

# Declared column types; every column is nullable.  Integer columns other
# than CRASH_ID are int, everything else is text.
SCHEMAS: dict[str, T.StructType] = {
    PERSONS: T.StructType(
        [
            T.StructField("CRASH_ID", T.LongType()),
            T.StructField("UNIT_NBR", T.IntegerType()),
            T.StructField("PRSN_NBR", T.IntegerType()),
            T.StructField("PRSN_TYPE_ID", T.StringType()),
            T.StructField("PRSN_INJRY_SEV_ID", T.StringType()),
            T.StructField("PRSN_AGE", T.IntegerType()),
            T.StructField("PRSN_ETHNICITY_ID", T.StringType()),
            T.StructField("PRSN_GNDR_ID", T.StringType()),
            T.StructField("PRSN_ALC_RSLT_ID", T.StringType()),
            T.StructField("DRVR_LIC_TYPE_ID", T.StringType()),
            T.StructField("DRVR_LIC_STATE_ID", T.StringType()),
            T.StructField("DRVR_ZIP", T.StringType()),
        ]
    ),
    UNITS: T.StructType(
        [
            T.StructField("CRASH_ID", T.LongType()),
            T.StructField("UNIT_NBR", T.IntegerType()),
            T.StructField("UNIT_DESC_ID", T.StringType()),
            T.StructField("VEH_LIC_STATE_ID", T.StringType()),
            T.StructField("VIN", T.StringType()),
            T.StructField("VEH_MOD_YEAR", T.IntegerType()),
            T.StructField("VEH_COLOR_ID", T.StringType()),
            T.StructField("VEH_MAKE_ID", T.StringType()),
            T.StructField("VEH_BODY_STYL_ID", T.StringType()),
            T.StructField("FIN_RESP_TYPE_ID", T.StringType()),
            T.StructField("VEH_DMAG_SCL_1_ID", T.StringType()),
            T.StructField("VEH_DMAG_SCL_2_ID", T.StringType()),
            T.StructField("CONTRIB_FACTR_1_ID", T.StringType()),
        ]
    ),
    CHARGES: T.StructType(
        [
            T.StructField("CRASH_ID", T.LongType()),
            T.StructField("UNIT_NBR", T.IntegerType()),
            T.StructField("PRSN_NBR", T.IntegerType()),
            T.StructField("CHARGE", T.StringType()),
            T.StructField("CITATION_NBR", T.StringType()),
        ]
    ),
    DAMAGES: T.StructType(
        [
            T.StructField("CRASH_ID", T.LongType()),
            T.StructField("DAMAGED_PROPERTY", T.StringType()),
        ]
    ),
}

# Code lists.  These are the exact labels the analyses match on; they must
# stay exactly as written (case and punctuation included).

# Body styles of two-wheelers.
TWO_WHEELER_STYLES = ("MOTORCYCLE", "POLICE MOTORCYCLE")

# Injury severities that count as an injury, death included.
INJURY_SEVERITIES = (
    "KILLED",
    "INCAPACITATING INJURY",
    "NON-INCAPACITATING INJURY",
    "POSSIBLE INJURY",
)

NOT_INJURED = "NOT INJURED"
KILLED = "KILLED"
MALE = "MALE"
FEMALE = "FEMALE"

# Body styles that count as a car.
CAR_STYLES = (
    "PASSENGER CAR, 2-DOOR",
    "PASSENGER CAR, 4-DOOR",
    "POLICE CAR/TRUCK",
    "SPORT UTILITY VEHICLE",
    "NEV-NEIGHBORHOOD ELECTRIC VEHICLE",
    "VAN",
)

# Vehicle damage-scale labels that count as severe damage.
SEVERE_DAMAGE = ("DAMAGED 5", "DAMAGED 6", "DAMAGED 7 HIGHEST")

# The "not recorded" label.  As FIN_RESP_TYPE_ID it means no proof of
# financial responsibility (no insurance) was shown.
NOT_RECORDED = "NA"

# Driver licence types that count as licensed.
LICENSED_TYPES = ("DRIVER LICENSE", "COMMERCIAL DRIVER LIC.", "OCCUPATIONAL")

# Body-style labels that carry no style.
UNKNOWN_STYLES = ("NA", "UNKNOWN")

# Alcohol test result that counts as positive; other spellings do not.
ALCOHOL_POSITIVE = "Positive"

# Keywords searched for, after upper-casing, in free text.
SPEED_KEYWORD = "SPEED"
NO_DAMAGE_KEYWORD = "NO DAMAGE"


@dataclass(frozen=True)
class CrashTables:
    """The four crash tables of one dataset; ``distinct_rows`` promises that none holds exact duplicates."""

    persons: DataFrame
    units: DataFrame
    charges: DataFrame
    damages: DataFrame
    distinct_rows: bool = False

    def by_name(self) -> dict[str, DataFrame]:
        return {
            PERSONS: self.persons,
            UNITS: self.units,
            CHARGES: self.charges,
            DAMAGES: self.damages,
        }
