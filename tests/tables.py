"""Build tiny crash tables in tests: rows given as dicts, other columns NULL.

All values are made up for the tests.
"""

from __future__ import annotations

from crashlens.model import CHARGES, DAMAGES, PERSONS, SCHEMAS, UNITS, CrashTables


def table(spark, name: str, rows: list[dict]):
    schema = SCHEMAS[name]
    names = [f.name for f in schema.fields]
    for r in rows:
        unknown = set(r) - set(names)
        if unknown:
            raise KeyError(f"{name}: unknown columns {unknown}")
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def tables(spark, persons=(), units=(), charges=(), damages=()) -> CrashTables:
    return CrashTables(
        persons=table(spark, PERSONS, list(persons)),
        units=table(spark, UNITS, list(units)),
        charges=table(spark, CHARGES, list(charges)),
        damages=table(spark, DAMAGES, list(damages)),
    )


def person(crash, unit, **cols):
    return {"CRASH_ID": crash, "UNIT_NBR": unit, "PRSN_NBR": cols.pop("PRSN_NBR", 1), **cols}


def unit(crash, unit_nbr, **cols):
    return {"CRASH_ID": crash, "UNIT_NBR": unit_nbr, **cols}


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))
