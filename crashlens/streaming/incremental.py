"""Analyses kept current as crash records arrive (Structured Streaming).

Two shapes:

* **Emit once** (:func:`stream_male_fatality_crashes`,
  :func:`stream_two_wheeler_vins`): filter, project the id, streaming
  ``dropDuplicates`` on the id, append through the exactly-once file sink.  An
  id is written in the micro-batch where it first appears and never again,
  across batches and restarts.
* **Running counts** (:func:`stream_female_crashes_by_state`,
  :func:`stream_speeding_units_by_make`, :func:`stream_injury_crashes_by_make`):
  the output keeps every ``(group, entity)`` pair counted so far beside the
  counts.  A batch is compared with them as a whole, by one aggregation, so each
  entity counts once per group however often it arrives.  Its new pairs and the
  counts that they raise become the next version of the output in one step;
  :func:`current_counts` reads the old counts or the new ones, always in
  whole.  A batch replayed after a restart brings no new pair and changes nothing.

Fixed tables joined to a stream (units and persons) are reduced to the small
lookup the stream needs and written once as a parquet table beside the
checkpoint, so every micro-batch reads that lookup instead of re-scanning the
fixed tables.  Progress lives in the checkpoint folder; it and the output must be
on storage shared by the cluster.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crashlens.functions import is_known, mentions
from crashlens.model import (
    CHARGES,
    CRASH,
    FEMALE,
    INJURY_SEVERITIES,
    KILLED,
    LICENSED_TYPES,
    MALE,
    PERSONS,
    SPEED_KEYWORD,
    TWO_WHEELER_STYLES,
    UNIT_KEY,
    UNITS,
)
from crashlens.operators.joins import keys_where, semi_join
from crashlens.sources.store import Version, latest_version, publish, stored_rows, with_table, write_rows
from crashlens.streaming.ingest import append_new_rows, read_arrivals

COUNTS = "counts"
COUNTED = "counted"
#: Each batch adds a folder of counted pairs. So many are merged into one, laid out by crash.
MOST_FOLDERS = 100


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def fixed_lookup(spark: SparkSession, build: Callable[[], DataFrame], path: str) -> DataFrame:
    """The lookup table at ``path``, written from ``build()`` the first time only.

    Written once per checkpoint, so restarts of the same stream join the same
    lookup.
    """
    if not _path_exists(spark, f"{path}/_SUCCESS"):
        build().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def add_to_counts(spark: SparkSession, output: str, group: str, name: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch handler that counts the batch's new pairs of a ``group`` and an entity into column ``name``."""

    def take_in(batch: DataFrame, batch_id: int) -> None:
        version = latest_version(spark, output) or Version(buckets=1)
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            changed, new = _with_new_pairs(spark, output, version, batch)
        finally:
            batch.unpersist()
        counts = new.groupBy(group).agg(F.count(F.lit(1)).alias(name))
        if COUNTS in version.folders:
            counts = stored_rows(spark, output, version, COUNTS).unionByName(counts)
            counts = counts.groupBy(group).agg(F.sum(name).alias(name))
        written = write_rows(version, output, COUNTS, counts, [group])
        publish(spark, output, with_table(changed, COUNTS, counts.schema, written))

    return take_in


def _with_new_pairs(spark: SparkSession, output: str, version: Version, batch: DataFrame) -> tuple[Version, DataFrame]:
    """``version`` with the pairs of ``batch`` that it lacks, and those pairs."""
    if COUNTED not in version.folders:
        version = with_table(version, COUNTED, batch.schema, {})
    # Crashes arrive more or less in order, so most folders of earlier batches hold none of these and are skipped.
    first, last = batch.agg(F.min(CRASH), F.max(CRASH)).first()
    counted = stored_rows(spark, output, version, COUNTED)
    near = counted.where(F.col(CRASH).between(first, last) | F.col(CRASH).isNull())
    both = near.withColumn("_new", F.lit(False)).unionByName(batch.withColumn("_new", F.lit(True)))
    new = both.groupBy(*batch.columns).agg(F.bool_and("_new").alias("_new")).where("_new").drop("_new")
    # There is one bucket, so rows can be written where they are.
    written = write_rows(version, output, COUNTED, new, [CRASH], "stored")
    changed = with_table(version, COUNTED, batch.schema, written, added=True)
    new = stored_rows(spark, output, with_table(version, COUNTED, batch.schema, written), COUNTED)
    if any(len(folders) > MOST_FOLDERS for folders in changed.folders[COUNTED].values()):
        merged = stored_rows(spark, output, changed, COUNTED).repartitionByRange(CRASH, *batch.columns)
        changed = with_table(changed, COUNTED, batch.schema, write_rows(version, output, COUNTED, merged, [CRASH], "stored"))
    return changed, new


def current_counts(spark: SparkSession, output: str) -> DataFrame:
    """The newest counts that a running-count stream has written to ``output``."""
    version = latest_version(spark, output)
    if version is None:
        raise ValueError(f"{output} holds no counts yet")
    return stored_rows(spark, output, version, COUNTS)


def _running_counts(
    pairs: DataFrame, group: str, counts: str, output: str, checkpoint: str, name: str, available_now: bool
) -> StreamingQuery:
    writer = (
        pairs.writeStream.option("checkpointLocation", checkpoint)
        .queryName(name)
        .foreachBatch(add_to_counts(pairs.sparkSession, output, group, counts))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def stream_male_fatality_crashes(
    spark: SparkSession, persons_source: str, output: str, checkpoint: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Append each crash id once, when its first killed male person row arrives."""
    persons = read_arrivals(spark, persons_source, PERSONS, max_files_per_trigger)
    ids = (
        persons.where((F.col("PRSN_INJRY_SEV_ID") == KILLED) & (F.col("PRSN_GNDR_ID") == MALE))
        .select(CRASH)
        .dropDuplicates([CRASH])
    )
    return append_new_rows(ids, output, checkpoint, "male_fatality_crashes", available_now)


def stream_two_wheeler_vins(
    spark: SparkSession, units_source: str, output: str, checkpoint: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Append each non-NULL two-wheeler VIN once, when first seen."""
    units = read_arrivals(spark, units_source, UNITS, max_files_per_trigger)
    vins = (
        units.where(F.col("VEH_BODY_STYL_ID").isin(list(TWO_WHEELER_STYLES)) & F.col("VIN").isNotNull())
        .select("VIN")
        .dropDuplicates(["VIN"])
    )
    return append_new_rows(vins, output, checkpoint, "two_wheeler_vins", available_now)


def stream_female_crashes_by_state(
    spark: SparkSession, persons_source: str, output: str, checkpoint: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Keep ``output`` holding distinct crashes with a female person per licence state."""
    persons = read_arrivals(spark, persons_source, PERSONS, max_files_per_trigger)
    pairs = persons.where(F.col("PRSN_GNDR_ID") == FEMALE).select("DRVR_LIC_STATE_ID", CRASH)
    return _running_counts(
        pairs, "DRVR_LIC_STATE_ID", "crashes", output, checkpoint, "female_crashes_by_state", available_now
    )


def stream_speeding_units_by_make(
    spark: SparkSession, charges_source: str, persons: DataFrame, units: DataFrame, output: str, checkpoint: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Keep ``output`` holding licensed-driver units with a speeding charge, per make.

    ``persons`` and ``units`` are fixed tables; charges arrive as a stream.
    """
    licensed_makes = fixed_lookup(
        spark,
        lambda: semi_join(
            units.select(*UNIT_KEY, "VEH_MAKE_ID"),
            keys_where(persons, F.col("DRVR_LIC_TYPE_ID").isin(list(LICENSED_TYPES))),
        ).distinct(),
        f"{checkpoint}/lookup",
    )
    charges = read_arrivals(spark, charges_source, CHARGES, max_files_per_trigger)
    speeding = charges.where(mentions("CHARGE", SPEED_KEYWORD)).select(*UNIT_KEY)
    pairs = speeding.join(licensed_makes, UNIT_KEY, "inner").select("VEH_MAKE_ID", *UNIT_KEY)
    return _running_counts(
        pairs, "VEH_MAKE_ID", "units", output, f"{checkpoint}/stream", "speeding_units_by_make", available_now
    )


def stream_injury_crashes_by_make(
    spark: SparkSession, persons_source: str, units: DataFrame, output: str, checkpoint: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Keep ``output`` holding distinct crashes with an injured or killed person, per make.

    ``units`` is a fixed table; persons arrive as a stream.
    """
    known_makes = fixed_lookup(
        spark,
        lambda: units.where(is_known("VEH_MAKE_ID")).select(*UNIT_KEY, "VEH_MAKE_ID").distinct(),
        f"{checkpoint}/lookup",
    )
    persons = read_arrivals(spark, persons_source, PERSONS, max_files_per_trigger)
    injured = persons.where(F.col("PRSN_INJRY_SEV_ID").isin(list(INJURY_SEVERITIES))).select(*UNIT_KEY)
    pairs = injured.join(known_makes, UNIT_KEY, "inner").select("VEH_MAKE_ID", CRASH)
    return _running_counts(
        pairs, "VEH_MAKE_ID", "crashes", output, f"{checkpoint}/stream", "injury_crashes_by_make", available_now
    )
