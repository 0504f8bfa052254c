"""Predictive models fitted with Spark ML on the crash tables.

* :func:`fatal_unit_classifier`: for every unit ``(CRASH_ID, UNIT_NBR)``, the
  probability that one of its persons was killed, from the vehicle's own
  attributes and a summary of the unit's persons (count, age, alcohol result,
  licence, person type) that leaves the injury itself out.
* :func:`injury_severity_model`: for every person row, the chance of each
  injury severity, from the person's attributes, the unit's vehicle attributes
  and the unit's charges (count, speeding).

No row is scored by a model that saw it: each half of the crashes is scored by
the model fitted on the other half.

Features are built with DataFrame aggregations over distinct rows (one row per
unit key, so many persons never multiply a unit), categorical labels
are one-hot encoded by ``StringIndexer`` and ``OneHotEncoder`` (unseen and
NULL labels get their own slot), and a logistic regression is fitted with
Spark's distributed optimiser.  Scoring is a plain projection of the fitted
pipeline, so it runs inside the executors like any other column expression.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, OneHotEncoder, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions import mentions
from crashlens.model import (
    ALCOHOL_POSITIVE,
    CRASH,
    INJURY_SEVERITIES,
    KILLED,
    LICENSED_TYPES,
    NOT_INJURED,
    SPEED_KEYWORD,
    UNIT_KEY,
)
from crashlens.operators.aggregates import dedupe
from crashlens.operators.scratch import session_folder, stored

UNIT_CATEGORIES = [
    "UNIT_DESC_ID",
    "VEH_BODY_STYL_ID",
    "VEH_MAKE_ID",
    "VEH_DMAG_SCL_1_ID",
    "VEH_DMAG_SCL_2_ID",
    "FIN_RESP_TYPE_ID",
    "CONTRIB_FACTR_1_ID",
]
PERSON_CATEGORIES = ["PRSN_TYPE_ID", "PRSN_GNDR_ID", "PRSN_ALC_RSLT_ID", "DRVR_LIC_TYPE_ID", "PRSN_ETHNICITY_ID"]

# The severities that are learnt and predicted; other labels say nothing about an injury.
SEVERITY_CLASSES = [NOT_INJURED, *INJURY_SEVERITIES]

# Ages outside this range (NULL, 999) are treated as unknown.
MAX_AGE = 120


def _valid_age(c: str = "PRSN_AGE"):
    return F.when((F.col(c) >= 0) & (F.col(c) <= MAX_AGE), F.col(c).cast("double"))


def _flag(condition):
    return F.max(F.when(condition, 1.0).otherwise(0.0))


def _distinct_by_unit(df: DataFrame) -> DataFrame:
    """Distinct rows of known units, brought together by unit: one shuffle serves this, summaries by unit and joins."""
    return dedupe(df.where(F.col("UNIT_NBR").isNotNull()).repartition(*UNIT_KEY))


def unit_vehicle_features(units: DataFrame) -> DataFrame:
    """One row per unit key: its vehicle labels (the largest label where resubmitted) and model year."""
    return units.groupBy(*UNIT_KEY).agg(
        *[F.max(c).alias(c) for c in UNIT_CATEGORIES],
        F.max(F.when(F.col("VEH_MOD_YEAR") > 0, F.col("VEH_MOD_YEAR").cast("double"))).alias("model_year"),
    )


def unit_person_summary(persons: DataFrame) -> DataFrame:
    """One row per unit key: person count, age, alcohol, licence and person-type flags, and ``killed``."""
    return _distinct_by_unit(persons).groupBy(*UNIT_KEY).agg(
        F.count(F.lit(1)).cast("double").alias("persons"),
        F.max(_valid_age()).alias("oldest_age"),
        F.min(_valid_age()).alias("youngest_age"),
        _flag(F.col("PRSN_ALC_RSLT_ID") == ALCOHOL_POSITIVE).alias("alcohol_positive"),
        _flag(F.col("DRVR_LIC_TYPE_ID").isin(list(LICENSED_TYPES))).alias("licensed"),
        _flag(F.col("PRSN_TYPE_ID") == "PEDESTRIAN").alias("pedestrian"),
        _flag(F.col("PRSN_TYPE_ID") == "PEDALCYCLIST").alias("cyclist"),
        _flag(F.col("PRSN_INJRY_SEV_ID") == KILLED).alias("killed"),
    )


def unit_charge_summary(charges: DataFrame, keyword: str = SPEED_KEYWORD) -> DataFrame:
    """One row per unit key with charges: charge count and a speeding flag."""
    return _distinct_by_unit(charges).groupBy(*UNIT_KEY).agg(
        F.count(F.lit(1)).cast("double").alias("charges"),
        _flag(mentions("CHARGE", keyword)).alias("speeding"),
    )


def _encoders(categories: Sequence[str]):
    indexed = [f"{c}_idx" for c in categories]
    encoded = [f"{c}_vec" for c in categories]
    return (
        [StringIndexer(inputCols=list(categories), outputCols=indexed, handleInvalid="keep"),
         OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep")],
        encoded,
    )


def _numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Numeric features with unknowns as 0 plus a known flag per column that can be NULL."""
    for c in cols:
        df = df.withColumn(f"{c}_known", F.col(c).isNotNull().cast("double")).withColumn(
            c, F.coalesce(F.col(c), F.lit(0.0))
        )
    return df


def cross_scored(
    table: DataFrame, fit: Callable[[DataFrame], PipelineModel], score: Callable[[PipelineModel, DataFrame], DataFrame]
) -> DataFrame:
    """Score each half of the crashes of ``table`` with a model fitted on the other half.

    The table is computed once and kept under the session's shared checkpoint
    folder until the session ends, for the fits and for the scoring.  If all rows
    fall into one half, that half is scored by a model fitted on itself.
    """
    half = F.coalesce(F.pmod(F.xxhash64(CRASH), F.lit(2)), F.lit(0))
    table = stored(table, f"{session_folder(table.sparkSession, 'features')}/table", "zstd")
    filled = [i for i in (0, 1) if not table.where(half == i).isEmpty()] or [0]
    models = {i: fit(table.where(half == i)) for i in filled}
    parts = [score(models.get(1 - i, models[filled[0]]), table.where(half == i)) for i in (0, 1)]
    return parts[0].unionByName(parts[1])


UNIT_NUMERIC = ["model_year", "persons", "oldest_age", "youngest_age", "alcohol_positive", "licensed",
                "pedestrian", "cyclist"]


def fatal_unit_training_table(units: DataFrame, persons: DataFrame) -> DataFrame:
    """One row per unit key of ``units``: features and ``label`` (1 when a person was killed)."""
    table = unit_vehicle_features(units).join(unit_person_summary(persons), UNIT_KEY, "left")
    table = table.withColumn("label", F.coalesce(F.col("killed"), F.lit(0.0))).drop("killed")
    table = table.withColumn("model_year", F.col("model_year") - F.lit(2000.0))
    return _numeric(table, UNIT_NUMERIC)


def fit_fatal_unit_classifier(training: DataFrame, reg_param: float = 0.01, max_iter: int = 50) -> PipelineModel:
    stages, encoded = _encoders(UNIT_CATEGORIES)
    numeric = UNIT_NUMERIC + [f"{c}_known" for c in UNIT_NUMERIC]
    assembler = VectorAssembler(inputCols=encoded + numeric, outputCol="features", handleInvalid="keep")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=max_iter)
    return Pipeline(stages=[*stages, assembler, lr]).fit(training)


def score_units(model: PipelineModel, table: DataFrame) -> DataFrame:
    """``(CRASH_ID, UNIT_NBR, killed, fatal_probability)`` for every row of ``table``."""
    return model.transform(table).select(
        *UNIT_KEY,
        F.col("label").cast("int").alias("killed"),
        vector_to_array("probability")[1].alias("fatal_probability"),
    )


def fatal_unit_classifier(units: DataFrame, persons: DataFrame) -> DataFrame:
    """For every unit, the chance that one of its persons was killed."""
    return cross_scored(fatal_unit_training_table(units, persons), fit_fatal_unit_classifier, score_units)


PERSON_NUMERIC = ["age", "model_year", "charges", "speeding"]


def injury_training_table(persons: DataFrame, units: DataFrame, charges: DataFrame) -> DataFrame:
    """Distinct person rows with person, unit and charge features and the severity label."""
    person_rows = persons.select(*UNIT_KEY, "PRSN_NBR", "PRSN_INJRY_SEV_ID", "PRSN_AGE", *PERSON_CATEGORIES).distinct()
    table = (
        person_rows.withColumn("age", _valid_age())
        .join(unit_vehicle_features(units), UNIT_KEY, "left")
        .join(unit_charge_summary(charges), UNIT_KEY, "left")
        .withColumn("model_year", F.col("model_year") - F.lit(2000.0))
    )
    return _numeric(table, PERSON_NUMERIC)


def fit_injury_severity_model(training: DataFrame, reg_param: float = 0.01, max_iter: int = 50) -> PipelineModel:
    """Fit on the rows whose severity is one of :data:`SEVERITY_CLASSES`."""
    categories = PERSON_CATEGORIES + UNIT_CATEGORIES
    stages, encoded = _encoders(categories)
    label = StringIndexerModel.from_labels(SEVERITY_CLASSES, "PRSN_INJRY_SEV_ID", "label", handleInvalid="skip")
    numeric = PERSON_NUMERIC + [f"{c}_known" for c in PERSON_NUMERIC]
    assembler = VectorAssembler(inputCols=encoded + numeric, outputCol="features", handleInvalid="keep")
    lr = LogisticRegression(
        featuresCol="features", labelCol="label", family="multinomial", regParam=reg_param, maxIter=max_iter
    )
    return Pipeline(stages=[label, *stages, assembler, lr]).fit(training)


def chance_column(severity: str) -> str:
    """The column that holds a severity's chance: ``chance_killed`` for KILLED."""
    return "chance_" + severity.lower().replace(" ", "_").replace("-", "_")


def predict_severity(model: PipelineModel, table: DataFrame) -> DataFrame:
    """The likeliest severity and the chance of each, per row.

    Columns ``CRASH_ID, UNIT_NBR, PRSN_NBR, PRSN_INJRY_SEV_ID,
    predicted_severity`` and one :func:`chance_column` per severity.
    """
    scoring = PipelineModel(stages=model.stages[1:])
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_severity", labels=SEVERITY_CLASSES)
    chances = vector_to_array("probability")
    return to_label.transform(scoring.transform(table)).select(
        *UNIT_KEY, "PRSN_NBR", "PRSN_INJRY_SEV_ID", "predicted_severity",
        *[F.coalesce(F.get(chances, F.lit(i)), F.lit(0.0)).alias(chance_column(c)) for i, c in enumerate(SEVERITY_CLASSES)],
    )


def injury_severity_model(persons: DataFrame, units: DataFrame, charges: DataFrame) -> DataFrame:
    """For every distinct person row, the chance of each severity."""
    return cross_scored(injury_training_table(persons, units, charges), fit_injury_severity_model, predict_severity)
