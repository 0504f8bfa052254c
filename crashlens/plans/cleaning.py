"""Differences between extracts, spellings of one label, and misread vehicle numbers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from crashlens.model import CRASH, SCHEMAS, CrashTables
from crashlens.operators.joins import semi_join


def extract_changes(old: CrashTables, new: CrashTables) -> DataFrame:
    """Crashes whose rows differ between two extracts: CRASH_ID, change, rows_gone, rows_new.

    ``change`` is ``added``, ``removed`` or ``changed``. Rows are equal when all
    columns are, NULL equalling NULL; order and repeated rows do not matter. Each
    table's rows are counted by their whole content, which spreads large crashes.
    """
    parts = []
    for name, rows in old.by_name().items():
        columns = SCHEMAS[name].names
        both = rows.select(*columns, F.lit(1).alias("in_old"), F.lit(0).alias("in_new")).unionByName(
            new.by_name()[name].select(*columns, F.lit(0).alias("in_old"), F.lit(1).alias("in_new"))
        )
        distinct = both.groupBy(*columns).agg(F.max("in_old").alias("in_old"), F.max("in_new").alias("in_new"))
        parts.append(distinct.select(CRASH, "in_old", "in_new"))
    by_crash = reduce(DataFrame.unionByName, parts).groupBy(CRASH).agg(
        F.max("in_old").alias("in_old"), F.max("in_new").alias("in_new"),
        F.sum((F.col("in_new") == 0).cast("int")).alias("rows_gone"), F.sum((F.col("in_old") == 0).cast("int")).alias("rows_new"),
    )
    change = F.when(F.col("in_old") == 0, "added").when(F.col("in_new") == 0, "removed").otherwise("changed")
    return by_crash.where("rows_gone + rows_new > 0").select(CRASH, change.alias("change"), "rows_gone", "rows_new")


def delivery_of(changes: DataFrame, new: CrashTables) -> CrashTables:
    """All rows that the new extract has for the crashes in ``changes``; with their ids, a delivery of corrections."""
    found = [semi_join(df, changes.select(CRASH), [CRASH]).select(*df.columns) for df in new.by_name().values()]
    return CrashTables(*found, distinct_rows=new.distinct_rows)


def spelled_columns(table: str) -> list[str]:
    """Columns of ``table`` that hold labels or free text, where spellings can vary."""
    texts = [f.name for f in SCHEMAS[table].fields if isinstance(f.dataType, T.StringType)]
    return [c for c in texts if c.endswith("_ID") or c in ("CHARGE", "DAMAGED_PROPERTY")]


def _normal(text: str) -> Column:
    """``text`` in upper case, without outer spaces and with single inner ones."""
    return F.trim(F.regexp_replace(F.upper(text), " +", " "))


def label_variants(tables: CrashTables) -> DataFrame:
    """Values that another spelling replaces: table, attribute, value, replacement, rows.

    Spellings differ in letter case and spaces only. The one that most distinct rows
    hold replaces the others; on a tie, the smallest by code points.
    """
    parts = []
    for name, df in tables.by_name().items():
        rows = df if tables.distinct_rows else df.distinct()
        pairs = F.array(*[F.struct(F.lit(c).alias("attribute"), F.col(c).alias("value")) for c in spelled_columns(name)])
        parts.append(rows.select(F.lit(name).alias("table"), F.inline(pairs)))
    held = reduce(DataFrame.unionByName, parts).where("value is not null")
    counts = held.groupBy("table", "attribute", "value").agg(F.count(F.lit(1)).alias("rows"))
    alike = Window.partitionBy("table", "attribute", _normal("value"))
    best = F.min(F.struct(-F.col("rows"), "value")).over(alike)["value"]
    return counts.withColumn("replacement", best).where("value <> replacement").select("table", "attribute", "value", "replacement", "rows")


def with_replaced_labels(tables: CrashTables, variants: DataFrame) -> CrashTables:
    """``tables`` with every value that ``variants`` lists replaced, and all others unchanged."""
    cleaned = []
    for name, df in tables.by_name().items():
        rows = df if tables.distinct_rows else df.distinct()
        for column in spelled_columns(name):
            chosen = variants.where((F.col("table") == name) & (F.col("attribute") == column))
            chosen = chosen.select(F.col("value").alias("_value"), F.col("replacement").alias("_replacement"))
            rows = rows.join(chosen, F.col(column) == F.col("_value"), "left")
            rows = rows.withColumn(column, F.coalesce("_replacement", column)).drop("_value", "_replacement")
        cleaned.append(rows)
    return CrashTables(*cleaned)


def misread_vins(units: DataFrame) -> DataFrame:
    """Pairs of VINs that one replaced, added or missing character tells apart: vin, other_vin, crashes, other_crashes.

    Every distinct VIN is listed under itself and under what is left of it without
    each one of its characters; VINs that match share such a rest. Only two hashes
    are listed, to shuffle little, so the VINs that meet are compared at the end. A
    placeholder that fills many rows counts once.
    """
    vins = units.where(F.col("VIN").isNotNull()).groupBy(F.col("VIN").alias("vin")).agg(F.count_distinct(CRASH).alias("crashes"))
    vins = vins.withColumn("id", F.xxhash64("vin"))
    rest = F.expr("if(place = 0, vin, concat(substring(vin, 1, place - 1), substring(vin, place + 1)))")
    places = vins.select("vin", "id", F.explode(F.sequence(F.lit(0), F.length("vin"))).alias("place"))
    # Shuffled as single rows: hardly any two on one task share a rest that could be merged before.
    listed = places.select(F.xxhash64(rest).alias("rest"), "id").repartition("rest")
    met = listed.groupBy("rest").agg(F.collect_set("id").alias("all")).where(F.size("all") > 1)
    met = met.select("all", F.explode("all").alias("a")).select("a", F.explode(F.filter("all", lambda x: x > F.col("a"))).alias("b")).distinct()

    one, other = (vins.select(F.col("id").alias(key), F.struct("vin", "crashes").alias(f"{key}_vin")) for key in ("a", "b"))
    pairs = met.join(one, "a").join(other, "b").where(F.levenshtein("a_vin.vin", "b_vin.vin") == 1)
    pairs = pairs.select(F.least("a_vin", "b_vin").alias("a"), F.greatest("a_vin", "b_vin").alias("b"))
    return pairs.select(
        F.col("a.vin").alias("vin"), F.col("b.vin").alias("other_vin"), F.col("a.crashes").alias("crashes"), F.col("b.crashes").alias("other_crashes")
    )


# The expected result for the crash tables under their names.

LABEL_VARIANTS_SQL = """
WITH held AS (
""" + "\nUNION ALL ".join(
    f"SELECT '{t}' AS \"table\", '{c}' AS attribute, {c} AS value FROM (SELECT DISTINCT * FROM {t}) WHERE {c} IS NOT NULL"
    for t in SCHEMAS for c in spelled_columns(t)
) + """
), counts AS (
  SELECT "table", attribute, value, count(*) AS rows, trim(regexp_replace(upper(value), ' +', ' ', 'g'), ' ') AS normal FROM held GROUP BY ALL
), chosen AS (
  SELECT *, first_value(value) OVER (PARTITION BY "table", attribute, normal ORDER BY rows DESC, value) AS replacement FROM counts
)
SELECT "table", attribute, value, replacement, rows FROM chosen WHERE value <> replacement
"""
