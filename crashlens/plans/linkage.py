"""Crashes linked through vehicles: a VIN seen in several crashes joins them.

Linking is transitive, so a group is a connected component of the graph whose
nodes are crashes and whose edges join crashes sharing a VIN.  Rather than all
pairs of a VIN's crashes (quadratic in a placeholder VIN's crash count), each
VIN contributes a star from its smallest crash to the others, which has the
same components with one edge per (VIN, crash).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.model import CRASH
from crashlens.operators.graph import connected_components
from crashlens.operators.scratch import session_folder, stored


def vin_linked_crash_groups(units: DataFrame) -> DataFrame:
    """``(CRASH_ID, group_id, group_size)`` for every crash sharing a VIN with another.

    ``group_id`` is the group's smallest crash id and ``group_size`` its crash count.
    A placeholder VIN can hold a large share of all rows, and so can the group it
    makes.  What is joined on either is stored first, so that adaptive execution
    can split the join.
    """
    folder = session_folder(units.sparkSession, "vins")
    vins = units.where(F.col("VIN").isNotNull())
    first = stored(vins.groupBy("VIN").agg(F.min(CRASH).alias("first_crash")), f"{folder}/first")
    linked = vins.select("VIN", F.col(CRASH).alias("src")).join(first, "VIN").where(F.col("src") != F.col("first_crash"))
    components = connected_components(linked.select("src", F.col("first_crash").alias("dst")))
    sizes = stored(components.groupBy("component").agg(F.count(F.lit(1)).alias("group_size")), f"{folder}/sizes")
    return components.join(sizes, "component").select(
        F.col("node").alias(CRASH), F.col("component").alias("group_id"), "group_size"
    )


# Expected results as SQL (DuckDB dialect): reachability between crashes by a recursive
# query over all linked pairs; fine for tests, quadratic in a group's size.
VIN_LINKED_CRASH_GROUPS_SQL = """
WITH RECURSIVE pairs AS (
  SELECT DISTINCT VIN, CRASH_ID FROM crash_units WHERE VIN IS NOT NULL),
links AS (
  SELECT DISTINCT a.CRASH_ID AS src, b.CRASH_ID AS dst
  FROM pairs a JOIN pairs b ON a.VIN = b.VIN AND a.CRASH_ID <> b.CRASH_ID),
reach(src, dst) AS (
  SELECT src, dst FROM links
  UNION
  SELECT r.src, l.dst FROM reach r JOIN links l ON r.dst = l.src)
SELECT src AS CRASH_ID, min(dst) AS group_id, count(DISTINCT dst) AS group_size
FROM reach GROUP BY src
"""
