"""Parquet source: a folder holding one ``<table>.parquet`` per crash table.

Tables are read with their declared schema (columns bound by name), so no
footer-reading job runs when a table is opened; the scan prunes columns and
pushes filters down, and nothing is read until an analysis runs an action.
Tables other than the crash tables and the rural ones are read with the schema they carry.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from crashlens.model import CHARGES, DAMAGES, PERSONS, SCHEMAS, UNITS, CrashTables


RURAL_SCHEMAS = {
    "rural_persons": """CRASH_ID bigint, UNIT_NBR bigint, PRSN_NBR bigint, PRSN_TYPE_ID string, PRSN_INJRY_SEV_ID string,
        PRSN_AGE int, PRSN_GNDR_ID string, PRSN_ALC_RSLT_ID string, DRVR_LIC_TYPE_ID string""",
    "rural_units": """CRASH_ID bigint, UNIT_NBR bigint, UNIT_DESC_ID string, VEH_MOD_YEAR int, VEH_MAKE_ID string,
        VEH_BODY_STYL_ID string, FIN_RESP_TYPE_ID string, VEH_DMAG_SCL_1_ID string, VEH_DMAG_SCL_2_ID string,
        CONTRIB_FACTR_1_ID string""",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazily read table ``name`` from ``folder``."""
    if not folder:
        raise ValueError("a folder is required")
    schema = SCHEMAS.get(name) or RURAL_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(os.path.join(folder, f"{name}.parquet"))


def load_tables(spark: SparkSession, folder: str) -> CrashTables:
    """The four crash tables stored under ``folder``, as lazy DataFrames."""
    return CrashTables(
        persons=read_table(spark, folder, PERSONS),
        units=read_table(spark, folder, UNITS),
        charges=read_table(spark, folder, CHARGES),
        damages=read_table(spark, folder, DAMAGES),
    )
