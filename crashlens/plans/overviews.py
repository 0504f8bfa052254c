"""Overviews that bring persons, units, charges and damages together: a crash table, a cube and a risk profile.

The tables have different grains, so each is reduced to distinct entities before it
meets another. Those first steps are keyed by more than the crash, which spreads a
crash that holds a large share of all rows over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crashlens.functions import any_in, is_known, mentions
from crashlens.model import CRASH, INJURY_SEVERITIES, KILLED, SEVERE_DAMAGE, SPEED_KEYWORD, UNIT, UNIT_KEY, UNKNOWN_STYLES, CrashTables

PERSON_KEY = [*UNIT_KEY, "PRSN_NBR"]


def crash_case_table(tables: CrashTables) -> DataFrame:
    """One row per crash of any table, with what the four tables say about it.

    Counts are of distinct units, persons and rows; a NULL unit or person number
    is a value like any other. A crash that a table does not know has 0 and false there.
    """
    injury = F.col("PRSN_INJRY_SEV_ID")
    persons = tables.persons.groupBy(*PERSON_KEY).agg(
        F.max(F.coalesce(injury == KILLED, F.lit(False))).alias("killed"),
        F.max(F.coalesce(injury.isin(list(INJURY_SEVERITIES)), F.lit(False))).alias("hurt"),
    )
    units = tables.units.groupBy(*UNIT_KEY).agg(
        F.max(F.coalesce(any_in(["VEH_DMAG_SCL_1_ID", "VEH_DMAG_SCL_2_ID"], SEVERE_DAMAGE), F.lit(False))).alias("severe")
    )
    one = F.lit(1)
    parts = [
        units.select(CRASH, F.when(F.col(UNIT).isNotNull(), 1).alias("units"), F.col("severe").alias("severe_damage")),
        persons.select(
            CRASH, one.alias("persons"), F.col("killed").cast("int").alias("killed"), (F.col("hurt") & ~F.col("killed")).cast("int").alias("injured")
        ),
        tables.charges.distinct().select(CRASH, one.alias("charges"), F.coalesce(mentions("CHARGE", SPEED_KEYWORD), F.lit(False)).alias("speeding")),
        tables.damages.distinct().select(CRASH, one.alias("properties")),
    ]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    counts = ["units", "persons", "killed", "injured", "charges", "properties"]
    return together.groupBy(CRASH).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts],
        *[F.coalesce(F.max(c), F.lit(False)).alias(c) for c in ("speeding", "severe_damage")],
    )


CUBE_DIMENSIONS = ("VEH_LIC_STATE_ID", "VEH_BODY_STYL_ID", "VEH_MAKE_ID", "PRSN_INJRY_SEV_ID")


def _subtotals(pairs: DataFrame, entity: Sequence[str], dimensions: Sequence[str], name: str) -> DataFrame:
    """Distinct entities for every combination of labels and of totalled dimensions.

    Entities with the same set of labels are counted first. Only these few sets
    are then expanded, each to the distinct subtotals that it belongs to. Those are
    told apart as JSON text, which Spark hashes; structs it compares one by one, too
    slow for a crash with many thousand labels.
    """
    sets = pairs.groupBy(*entity).agg(F.collect_set(F.struct(*dimensions)).alias("labels"))
    alike = sets.groupBy(F.sort_array("labels").alias("labels")).agg(F.count(F.lit(1)).alias(name))

    def subtotals(totalled: int) -> Column:
        kept = [d for i, d in enumerate(dimensions) if not totalled >> (len(dimensions) - 1 - i) & 1]
        return F.array_distinct(F.transform("labels", lambda label: F.to_json(
            F.struct(F.lit(totalled).alias("totalled"), *[label[d].alias(d) for d in kept])
        )))

    every = F.flatten(F.array(*[subtotals(t) for t in range(1 << len(dimensions))]))
    counts = alike.select(name, F.explode(every).alias("subtotal")).groupBy("subtotal").agg(F.sum(name).alias(name))
    schema = "totalled bigint, " + ", ".join(f"{d} string" for d in dimensions)
    return counts.select(F.from_json("subtotal", schema).alias("key"), name).select("key.*", name)


def crash_cube(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Distinct crashes and units by state, body style, make and injury severity, with all subtotals.

    ``totalled`` adds up 8, 4, 2 and 1 for the dimensions, in this order, that a
    row sums over; a NULL elsewhere is a label. A unit without persons has the severity NULL.
    """
    labels = units.select(*UNIT_KEY, *CUBE_DIMENSIONS[:3]).distinct()
    pairs = labels.join(persons.select(*UNIT_KEY, CUBE_DIMENSIONS[3]).distinct(), UNIT_KEY, "left")
    key = ["totalled", *CUBE_DIMENSIONS]
    sides = _subtotals(pairs, [CRASH], CUBE_DIMENSIONS, "crashes").unionByName(
        _subtotals(pairs, UNIT_KEY, CUBE_DIMENSIONS, "units"), allowMissingColumns=True
    )
    return sides.groupBy(*key).agg(F.sum("crashes").alias("crashes"), F.sum("units").alias("units"))


PERSON_ATTRIBUTES = ("PRSN_TYPE_ID", "PRSN_GNDR_ID", "PRSN_ALC_RSLT_ID")
UNIT_ATTRIBUTES = ("VEH_BODY_STYL_ID", "VEH_DMAG_SCL_1_ID", "CONTRIB_FACTR_1_ID")


def _values(attributes: Sequence[str]) -> Column:
    """The distinct (attribute, value) pairs of a group's rows, NULL values included."""
    return F.flatten(F.array(*[F.collect_set(F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value"))) for a in attributes]))


def fatality_risk_profile(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Killed share and relative risk of the persons with each value of the main attributes.

    A person with two values of an attribute counts for both; one whose unit is
    missing has no value of the unit's attributes. ``relative_risk`` compares with
    all other persons, and is NULL if there are none or none of them was killed.
    """
    killed = F.max(F.coalesce(F.col("PRSN_INJRY_SEV_ID") == KILLED, F.lit(False))).cast("int").alias("killed")
    people = persons.groupBy(*PERSON_KEY).agg(killed, _values(PERSON_ATTRIBUTES).alias("own"))
    vehicles = units.groupBy(*UNIT_KEY).agg(_values(UNIT_ATTRIBUTES).alias("of_unit"))
    everyone = F.array(F.struct(F.lit("").alias("attribute"), F.lit(None).cast("string").alias("value")))
    given = people.join(vehicles, UNIT_KEY, "left").select(
        "killed", F.inline(F.concat(everyone, "own", F.coalesce("of_unit", F.array().cast("array<struct<attribute:string,value:string>>"))))
    )
    counts = given.groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("persons"), F.sum("killed").alias("killed"))
    whole = Window.partitionBy()  # one row per value
    for name in ("persons", "killed"):
        total = F.max(F.when(F.col("attribute") == "", F.col(name))).over(whole)
        counts = counts.withColumn(f"other_{name}", total - F.col(name))
    share = F.col("killed") / F.col("persons")
    others = F.when(F.col("other_killed") > 0, F.col("other_killed") / F.col("other_persons"))
    return counts.where("attribute <> ''").select(
        "attribute", "value", "persons", "killed", share.alias("killed_share"), (share / others).alias("relative_risk")
    )


def collision_partner_deaths(units: DataFrame, persons: DataFrame, unknown_styles: Sequence[str] = UNKNOWN_STYLES) -> DataFrame:
    """Crashes and deaths for every pairing of a unit's body style with that of another unit in the crash.

    Units never meet one by one. A unit meets a style if its crash has more units
    with that style than the unit itself, so each is compared with the styles in its
    crash, whose number is small however many units the crash has.
    """
    styled = units.where(is_known("VEH_BODY_STYL_ID", unknown_styles)).select(*UNIT_KEY, F.col("VEH_BODY_STYL_ID").alias("style")).distinct()
    dead = persons.where(F.col("PRSN_INJRY_SEV_ID") == KILLED).select(*PERSON_KEY).distinct()
    dead = dead.groupBy(*UNIT_KEY).agg(F.count(F.lit(1)).alias("deaths"))
    own = styled.groupBy(*UNIT_KEY).agg(F.sort_array(F.collect_set("style")).alias("own")).join(dead, UNIT_KEY, "left")
    # Units of a crash with the same styles are alike in whom they meet.
    alike = own.groupBy(CRASH, "own").agg(F.coalesce(F.sum("deaths"), F.lit(0)).alias("deaths"))
    in_crash = styled.groupBy(CRASH, "style").agg(F.count(F.lit(1)).alias("units"))
    met = alike.join(in_crash, CRASH).where(F.col("units") > F.array_contains("own", F.col("style")).cast("int"))
    pairs = met.select(CRASH, F.explode("own").alias("own_style"), F.col("style").alias("other_style"), "deaths")
    by_crash = pairs.groupBy("own_style", "other_style", CRASH).agg(F.sum("deaths").alias("deaths"))
    return by_crash.groupBy("own_style", "other_style").agg(F.count(F.lit(1)).alias("crashes"), F.sum("deaths").alias("deaths"))


# The expected results, for the tables under their names.

CRASH_CASE_TABLE_SQL = """
WITH p AS (
  SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, coalesce(bool_or(PRSN_INJRY_SEV_ID = 'KILLED'), false) AS killed,
    coalesce(bool_or(PRSN_INJRY_SEV_ID IN ('INCAPACITATING INJURY', 'NON-INCAPACITATING INJURY', 'POSSIBLE INJURY')), false) AS hurt
  FROM crash_persons GROUP BY ALL
), ids AS (
  SELECT CRASH_ID FROM crash_persons UNION SELECT CRASH_ID FROM crash_units
  UNION SELECT CRASH_ID FROM crash_charges UNION SELECT CRASH_ID FROM crash_damages
)
SELECT CRASH_ID, coalesce(u.units, 0) AS units, coalesce(p2.persons, 0) AS persons, coalesce(p2.killed, 0)::BIGINT AS killed,
  coalesce(p2.injured, 0)::BIGINT AS injured, coalesce(c.charges, 0) AS charges, coalesce(d.properties, 0) AS properties,
  coalesce(c.speeding, false) AS speeding, coalesce(u.severe, false) AS severe_damage
FROM ids
LEFT JOIN (SELECT CRASH_ID, count(DISTINCT UNIT_NBR) AS units,
  bool_or(VEH_DMAG_SCL_1_ID IN ('DAMAGED 5', 'DAMAGED 6', 'DAMAGED 7 HIGHEST')
          OR VEH_DMAG_SCL_2_ID IN ('DAMAGED 5', 'DAMAGED 6', 'DAMAGED 7 HIGHEST')) AS severe FROM crash_units GROUP BY 1) u USING (CRASH_ID)
LEFT JOIN (SELECT CRASH_ID, count(*) AS persons, count(*) FILTER (killed) AS killed, count(*) FILTER (hurt AND NOT killed) AS injured
  FROM p GROUP BY 1) p2 USING (CRASH_ID)
LEFT JOIN (SELECT CRASH_ID, count(*) AS charges, bool_or(contains(upper(CHARGE), 'SPEED')) AS speeding
  FROM (SELECT DISTINCT * FROM crash_charges) GROUP BY 1) c USING (CRASH_ID)
LEFT JOIN (SELECT CRASH_ID, count(*) AS properties FROM (SELECT DISTINCT * FROM crash_damages) GROUP BY 1) d USING (CRASH_ID)
"""

CRASH_CUBE_SQL = """
SELECT grouping(VEH_LIC_STATE_ID, VEH_BODY_STYL_ID, VEH_MAKE_ID, PRSN_INJRY_SEV_ID)::BIGINT AS totalled,
  VEH_LIC_STATE_ID, VEH_BODY_STYL_ID, VEH_MAKE_ID, PRSN_INJRY_SEV_ID,
  count(DISTINCT CRASH_ID) AS crashes, count(DISTINCT (CRASH_ID, UNIT_NBR)) AS units
FROM crash_units LEFT JOIN crash_persons USING (CRASH_ID, UNIT_NBR)
GROUP BY CUBE (VEH_LIC_STATE_ID, VEH_BODY_STYL_ID, VEH_MAKE_ID, PRSN_INJRY_SEV_ID)
"""

FATALITY_RISK_PROFILE_SQL = """
WITH p AS (
  SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, coalesce(bool_or(PRSN_INJRY_SEV_ID = 'KILLED'), false) AS killed FROM rural_persons GROUP BY ALL
), v AS (
""" + "\nUNION ".join(
    [f"SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, '{a}' AS attribute, {a} AS value FROM rural_persons" for a in PERSON_ATTRIBUTES]
    + [f"SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, '{a}', u.{a} FROM rural_persons JOIN rural_units u USING (CRASH_ID, UNIT_NBR)"
       for a in UNIT_ATTRIBUTES]
) + """
), c AS (
  SELECT attribute, value, count(*) AS persons, count(*) FILTER (killed) AS killed FROM v JOIN p USING (CRASH_ID, UNIT_NBR, PRSN_NBR) GROUP BY ALL
), t AS (SELECT count(*) AS persons, count(*) FILTER (killed) AS killed FROM p)
SELECT attribute, value, c.persons, c.killed, c.killed / c.persons AS killed_share,
  CASE WHEN t.killed > c.killed THEN (c.killed / c.persons) / ((t.killed - c.killed) / (t.persons - c.persons)) END AS relative_risk
FROM c, t
"""

COLLISION_PARTNER_DEATHS_SQL = """
WITH u AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, VEH_BODY_STYL_ID AS style FROM crash_units WHERE VEH_BODY_STYL_ID NOT IN ('NA', 'UNKNOWN')),
in_crash AS (SELECT CRASH_ID, style, count(*) AS n, min(UNIT_NBR) AS one FROM u GROUP BY ALL),
met AS (
  SELECT u.CRASH_ID, u.UNIT_NBR, u.style AS own_style, o.style AS other_style
  FROM u JOIN in_crash o ON u.CRASH_ID = o.CRASH_ID AND (o.n > 1 OR o.one <> u.UNIT_NBR)
), dead AS (SELECT CRASH_ID, UNIT_NBR, count(*) AS n FROM (
  SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR FROM crash_persons WHERE PRSN_INJRY_SEV_ID = 'KILLED') GROUP BY ALL)
SELECT own_style, other_style, count(DISTINCT CRASH_ID) AS crashes, coalesce(sum(dead.n), 0)::BIGINT AS deaths
FROM met LEFT JOIN dead USING (CRASH_ID, UNIT_NBR) GROUP BY ALL
"""
