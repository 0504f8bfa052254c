"""Plan properties: building a report runs no Spark job, no plan evaluates
Python per row, and filters and column pruning reach the parquet scan."""

from __future__ import annotations

import os
from contextlib import contextmanager

import pytest

from crashlens import reports as R
from crashlens.operators.graph import large_star
from crashlens.operators.scratch import session_folder
from crashlens.plans import analyses as A
from crashlens.plans.relations import join_unit_damage
from tests.tables import person, table, unit

LAZY_REPORTS = [
    name
    for name in dir(R)
    if not name.startswith("_") and callable(getattr(R, name)) and getattr(R, name).__module__ == R.__name__
]
# Connected components checks convergence between rounds, and the models are
# fitted when built, so these run jobs.
EAGER = {"vin_linked_crash_groups", "fatal_unit_classifier", "injury_severity_model"}


def _job_count(spark):
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup("plan-check"))


@pytest.mark.parametrize("name", sorted(set(LAZY_REPORTS) - EAGER))
def test_building_runs_no_job_and_has_no_python_udf(spark, data_root, name):
    folder = os.path.join(data_root, "sf0.001")
    spark.sparkContext.setJobGroup("plan-check", name)
    before = _job_count(spark)
    df = getattr(R, name)(spark, folder)
    plan = df._jdf.queryExecution().executedPlan().toString()
    spark.sparkContext.setJobGroup("other", "")
    assert _job_count(spark) == before
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_scan_prunes_columns_and_pushes_filters(spark, data_root):
    df = R.male_fatality_crashes(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(PRSN_INJRY_SEV_ID), IsNotNull(PRSN_GNDR_ID), EqualTo(PRSN_INJRY_SEV_ID,KILLED)" in plan
    assert "ReadSchema: struct<CRASH_ID:bigint,PRSN_INJRY_SEV_ID:string,PRSN_GNDR_ID:string>" in plan


def test_top_k_sets_are_broadcast_and_key_sets_are_not_collected(spark, data_root):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = R.top_speeding_makes(spark, os.path.join(data_root, "sf0.001"))
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # Colours and states (bounded by k) are broadcast; the unit-key semi joins shuffle.
    assert plan.count("BroadcastHashJoin") == 2
    assert plan.count("SortMergeJoin") == 2
    assert "TakeOrderedAndProject(limit=10" in plan and "TakeOrderedAndProject(limit=25" in plan


@contextmanager
def small_skew_limits(spark):
    """Let adaptive execution split partitions of a few kilobytes, and broadcast nothing."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


def split_joins(df):
    """The joins of a collected frame that adaptive execution split, as plan lines."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "SortMergeJoin(skew=true)" in line]


def test_hot_unit_key_in_semi_join_is_split_by_adaptive_execution(spark):
    # Made-up rows: one unit key holds a third of all unit rows.
    units = [unit(7, 1, VEH_MAKE_ID=f"HOT{i * 7919 % 100003}") for i in range(3000)]
    units += [unit(c, 1, VEH_MAKE_ID=f"M{c % 7}") for c in range(8, 6008)]
    persons = [person(c, 1, PRSN_INJRY_SEV_ID="KILLED") for c in range(1, 6008)]
    with small_skew_limits(spark):
        df = A.injury_crashes_by_make(
            table(spark, "crash_persons", persons).repartition(4), table(spark, "crash_units", units).repartition(4)
        )
        got = {r.VEH_MAKE_ID: r.crashes for r in df.collect()}
        assert any("LeftSemi" in line for line in split_joins(df))
    assert got["HOT0"] == 1 and got["M1"] == len([c for c in range(8, 6008) if c % 7 == 1])


def test_units_are_shuffled_once_to_meet_their_persons(spark):
    # Made-up rows: one unit key holds a third of all unit rows.
    units = [unit(7, 1, VEH_BODY_STYL_ID=f"HOT{i * 7919 % 100003}") for i in range(3000)]
    units += [unit(c, 1, VEH_BODY_STYL_ID=f"S{c % 7}") for c in range(8, 6008)]
    persons = [person(c, 1, PRSN_ETHNICITY_ID=e) for c in range(1, 6000) for e in ("WHITE", "WHITE", None)]
    with small_skew_limits(spark):
        df = A.ethnicity_by_body_style_counts(
            table(spark, "crash_units", units).repartition(4), table(spark, "crash_persons", persons).repartition(4)
        )
        got = {(r.VEH_BODY_STYL_ID, r.PRSN_ETHNICITY_ID): r.crash_count for r in df.collect()}
        assert any("LeftOuter" in line for line in split_joins(df))
    assert got["HOT0", "WHITE"] == got["HOT0", None] == 1
    ones = [c for c in range(8, 6008) if c % 7 == 1]
    assert got["S1", None] == len(ones) and got["S1", "WHITE"] == len([c for c in ones if c < 6000])


def test_hot_crash_in_damage_join_is_split(spark):
    # Made-up rows: one crash holds a third of all damaged units.
    units = [unit(7, i, VIN=f"V{i * 7919 % 100003}", VEH_DMAG_SCL_1_ID="DAMAGED 6") for i in range(3000)]
    units += [unit(c, 1, VIN=f"W{c}", VEH_DMAG_SCL_1_ID="DAMAGED 6") for c in range(8, 6008)]
    damages = [{"CRASH_ID": c, "DAMAGED_PROPERTY": f"FENCE {c}"} for c in range(1, 6008)]
    with small_skew_limits(spark):
        df = join_unit_damage(
            table(spark, "crash_units", units).repartition(4), table(spark, "crash_damages", damages).repartition(4)
        )
        assert len(df.collect()) == 9000
        assert split_joins(df)


def test_hub_of_a_graph_is_split(spark):
    edges = [(1, i * 7919 % 1000003 + 10) for i in range(1, 6000)] + [(i, i + 1) for i in range(2_000_000, 2_003_000, 2)]
    with small_skew_limits(spark):
        df = large_star(
            spark.createDataFrame(edges, "src long, dst long").repartition(4), f"{session_folder(spark, 'test')}/least"
        )
        assert len(df.collect()) == len(edges)
        assert split_joins(df)


def test_recommended_settings_apply_at_runtime(spark):
    from crashlens.session import RECOMMENDED_CONF, apply_recommended_conf, checkpoint_dir

    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    try:
        apply_recommended_conf(spark)
        assert all(spark.conf.get(k) == v for k, v in RECOMMENDED_CONF.items())
    finally:
        spark.conf.set(key, before)
    assert checkpoint_dir(spark)
