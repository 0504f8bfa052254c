"""Models learn a planted signal on held-out rows, and score every unit / person.

The planted tables are made up for the test: killed persons concentrate on
motorcycles with an alcohol-positive rider, and the injury label follows the
person type.
"""

from __future__ import annotations

import os
import random

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from crashlens.plans import models as M
from crashlens.sources.parquet import load_tables
from tests.oracle import duck_rows
from tests.tables import person, table, unit


def _planted_units(spark, n=1500, seed=3):
    rng = random.Random(seed)
    units, persons = [], []
    for crash in range(1, n + 1):
        moto = rng.random() < 0.3
        drunk = rng.random() < 0.4
        risky = moto and drunk
        killed = rng.random() < (0.85 if risky else 0.03)
        units.append(unit(crash, 1, VEH_BODY_STYL_ID="MOTORCYCLE" if moto else "PASSENGER CAR, 4-DOOR",
                          VEH_MAKE_ID=rng.choice(["A", "B", "C"]), VEH_MOD_YEAR=rng.randrange(1995, 2024)))
        persons.append(person(crash, 1, PRSN_ALC_RSLT_ID="Positive" if drunk else "Negative",
                              PRSN_INJRY_SEV_ID="KILLED" if killed else "NOT INJURED",
                              PRSN_AGE=rng.randrange(16, 90), PRSN_TYPE_ID="DRIVER"))
    return table(spark, "crash_units", units), table(spark, "crash_persons", persons)


def test_fatal_classifier_learns_planted_signal(spark):
    units, persons = _planted_units(spark)
    data = M.fatal_unit_training_table(units, persons)
    train, test = data.randomSplit([0.7, 0.3], seed=11)
    model = M.fit_fatal_unit_classifier(train)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(
        model.transform(test)
    )
    assert auc > 0.85


def test_fatal_classifier_scores_every_unit(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    t = load_tables(spark, folder)
    scored = M.fatal_unit_classifier(t.units, t.persons)
    got = {(r.CRASH_ID, r.UNIT_NBR): (r.killed, r.fatal_probability) for r in scored.collect()}
    want = dict(
        ((c, u), k)
        for c, u, k in duck_rows(
            folder,
            """SELECT u.CRASH_ID, u.UNIT_NBR,
                      CAST(coalesce(max(CASE WHEN p.PRSN_INJRY_SEV_ID = 'KILLED' THEN 1 ELSE 0 END), 0) AS INT)
               FROM (SELECT DISTINCT CRASH_ID, UNIT_NBR FROM crash_units) u
               LEFT JOIN crash_persons p ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
               GROUP BY u.CRASH_ID, u.UNIT_NBR""",
        )
    )
    assert set(got) == set(want)
    assert all(got[k][0] == want[k] for k in want)
    assert all(0.0 <= p <= 1.0 for _, p in got.values())


def test_severity_model_learns_planted_signal(spark):
    rng = random.Random(8)
    outcome = {"PEDESTRIAN": "KILLED", "DRIVER": "NOT INJURED", "PASSENGER/OCCUPANT": "POSSIBLE INJURY"}
    persons, units, charges = [], [], []
    for crash in range(1, 1501):
        kind = rng.choice(sorted(outcome))
        label = outcome[kind] if rng.random() < 0.9 else rng.choice(sorted(outcome.values()))
        persons.append(person(crash, 1, PRSN_TYPE_ID=kind, PRSN_INJRY_SEV_ID=label, PRSN_AGE=rng.randrange(1, 99)))
        units.append(unit(crash, 1, VEH_BODY_STYL_ID="VAN"))
        if rng.random() < 0.5:
            charges.append({"CRASH_ID": crash, "UNIT_NBR": 1, "CHARGE": "SPEEDING"})
    data = M.injury_training_table(
        table(spark, "crash_persons", persons), table(spark, "crash_units", units), table(spark, "crash_charges", charges)
    )
    train, test = data.randomSplit([0.7, 0.3], seed=5)
    model = M.fit_injury_severity_model(train)
    predicted = M.predict_severity(model, test)
    accuracy = predicted.agg(F.avg((F.col("predicted_severity") == F.col("PRSN_INJRY_SEV_ID")).cast("double"))).first()[0]
    assert accuracy > 0.85


def test_severity_model_predicts_every_person_row(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    t = load_tables(spark, folder)
    out = M.injury_severity_model(t.persons, t.units, t.charges)
    n = out.count()
    (distinct_rows,) = duck_rows(
        folder,
        "SELECT count(*) FROM (SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR, PRSN_INJRY_SEV_ID, PRSN_AGE, "
        "PRSN_TYPE_ID, PRSN_GNDR_ID, PRSN_ALC_RSLT_ID, DRVR_LIC_TYPE_ID, PRSN_ETHNICITY_ID FROM crash_persons)",
    )[0]
    assert n == distinct_rows
    chances = [M.chance_column(c) for c in M.SEVERITY_CLASSES]
    for row in out.select("predicted_severity", *chances).collect():
        assert row.predicted_severity in M.SEVERITY_CLASSES
        assert abs(sum(row[c] for c in chances) - 1) < 1e-6


def test_no_row_is_scored_by_a_model_that_saw_it(spark):
    table_ = spark.range(40).select(F.col("id").alias("CRASH_ID"))
    seen = []

    def fit(rows):
        seen.append({r.CRASH_ID for r in rows.collect()})
        return len(seen) - 1

    def score(model, rows):
        return rows.withColumn("model", F.lit(model))

    scored = M.cross_scored(table_, fit, score).collect()
    assert sorted(r.CRASH_ID for r in scored) == list(range(40))
    assert all(r.CRASH_ID not in seen[r.model] for r in scored)
    one = M.cross_scored(table_.where("CRASH_ID = 3"), fit, score).collect()
    assert [r.CRASH_ID for r in one] == [3]


def test_features_are_computed_once_for_fits_and_scoring(spark):
    computed = spark.sparkContext.accumulator(0)

    def counted(rows):
        for row in rows:
            computed.add(1)
            yield row

    table_ = spark.createDataFrame(spark.range(40).rdd.mapPartitions(counted), "CRASH_ID long")
    scored = M.cross_scored(table_, lambda rows: rows.count(), lambda model, rows: rows.withColumn("model", F.lit(model)))
    assert scored.count() == len(scored.collect()) == 40
    assert computed.value == 40


def test_persons_are_shuffled_once_to_be_summed_up_by_unit(spark):
    persons = table(spark, "crash_persons", [person(1, 1), person(1, 1), person(1, None), person(1, 2)])
    summary = M.unit_person_summary(persons)
    assert sorted((r.UNIT_NBR, r.persons) for r in summary.collect()) == [(1, 1.0), (2, 1.0)]
    plan = summary._jdf.queryExecution().executedPlan().toString()
    assert plan.split("Initial Plan")[-1].count("Exchange hashpartitioning") == 1
