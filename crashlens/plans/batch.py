"""Manifest-driven batch job: four crash CSV extracts in, eight CSV result folders out.

The manifest is a mapping, or a JSON file of this layout on any file system that
the session reads.  Without one, the job takes the file whose name ends in
``configs.json`` from those shipped with it (``spark-submit --files``)::

    {"INPUT_FILE_PATH":  {"PRIMARY_PERSON_DATA_PATH": ..., "UNITS_DATA_PATH": ...,
                          "CHARGES_DATA_PATH": ..., "DAMAGES_DATA_PATH": ...},
     "OUTPUT_FILE_PATH": {"ANALYSIS_1": ..., ..., "ANALYSIS_8": ...},
     "STAGING_PATH": optional shared folder for intermediate tables}

Steps:

1. **Check** every manifest path before anything is read or written; a
   missing or empty one raises ``ValueError``.
2. **Extract**: read each CSV with columns bound by header name, remove exact
   duplicate rows, and write the typed table once as parquet to a staging
   folder.  The CSV text is parsed twice, first to find out which rows are
   repeated, so that only those are shuffled; every analysis then reads only
   the parquet columns it needs, with filters pushed into the scan, and the
   lineage back to the CSV is cut.
3. **Transform**: the eight analyses, each computed once and kept
   (memory and disk, recomputable from the staged tables) while its rows are
   counted and written.  Independent jobs (the four stagings, the eight
   results, the eight writes) are submitted side by side from a few threads.
4. **Publish**: only after all eight succeeded, each result folder is
   replaced by a CSV with a header (one part file by default).  A run that
   stops before this step leaves every output folder as it was; a rerun
   replaces every folder's contents, so the eight folders always end as one
   consistent set.

The staging folder is ``STAGING_PATH`` or a fresh folder under the session's
``spark.checkpoint.dir``; the job removes the run folder it created when it
finishes.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark import SparkFiles, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.model import CHARGES, DAMAGES, PERSONS, UNITS, CrashTables
from crashlens.operators.scratch import stored_distinct
from crashlens.plans import analyses as A
from crashlens.session import checkpoint_dir
from crashlens.sources.csv import read_crash_csv, write_csv_folder
from crashlens.sources.files import read_text

INPUT_KEYS = {
    PERSONS: "PRIMARY_PERSON_DATA_PATH",
    UNITS: "UNITS_DATA_PATH",
    CHARGES: "CHARGES_DATA_PATH",
    DAMAGES: "DAMAGES_DATA_PATH",
}
SHORT_NAMES = {PERSONS: "persons", UNITS: "units", CHARGES: "charges", DAMAGES: "damages"}
MANIFEST_ENDING = "configs.json"
OUTPUT_KEYS = tuple(f"ANALYSIS_{i}" for i in range(1, 9))

# The analysis written under each output key.
ANALYSES: dict[str, Callable[[CrashTables], DataFrame]] = {
    "ANALYSIS_1": lambda t: A.male_fatality_crashes(t.persons),
    "ANALYSIS_2": lambda t: A.two_wheeler_vins(t.units),
    "ANALYSIS_3": lambda t: A.top_state_female_crashes(t.persons),
    "ANALYSIS_4": lambda t: A.injury_make_rank_band(t.persons, t.units),
    "ANALYSIS_5": lambda t: A.top_ethnicity_by_body_style(t.units, t.persons),
    "ANALYSIS_6": lambda t: A.top_alcohol_zip_codes(t.persons, t.units),
    "ANALYSIS_7": lambda t: A.insured_severe_no_property_damage(t.units, t.damages),
    "ANALYSIS_8": lambda t: A.top_speeding_makes(t.persons, t.units, t.charges, distinct_units=t.distinct_rows),
}


def transform(tables: CrashTables) -> dict[str, DataFrame]:
    """The eight analyses of ``tables`` as lazy DataFrames, keyed ANALYSIS_1 to ANALYSIS_8."""
    return {key: ANALYSES[key](tables) for key in OUTPUT_KEYS}


def publish(
    results: Mapping[str, DataFrame],
    outputs: Mapping[str, str],
    num_partitions: int | None = 1,
    workers: int = 8,
) -> None:
    """Replace each output folder with its result as CSV (header, ``num_partitions`` part files)."""
    missing = [key for key in results if not outputs.get(key)]
    if missing:
        raise ValueError(f"no output path for {missing}")
    _in_parallel(lambda key: write_csv_folder(results[key], outputs[key], num_partitions), list(results), workers)


def shipped_manifest(spark: SparkSession) -> str:
    """The text of the manifest among the files shipped with the job; of several, the one shipped last."""
    names = {unquote(uri.rstrip("/").rpartition("/")[2]) for uri in spark.sparkContext.listFiles}
    found = [SparkFiles.get(name) for name in names if name.endswith(MANIFEST_ENDING)]
    if not found:
        raise ValueError(f"no manifest was given, and no shipped file's name ends in {MANIFEST_ENDING}")
    with open(max(found, key=os.path.getmtime), encoding="utf-8") as file:
        return file.read()


def load_manifest(manifest: Mapping | str | None, spark: SparkSession) -> dict:
    """The manifest as a dict; a string is the path or URI of a JSON file, None stands for the shipped one."""
    if isinstance(manifest, Mapping):
        return dict(manifest)
    if manifest is not None and not isinstance(manifest, str):
        raise ValueError("the manifest must be a mapping or the path of a JSON file")
    found = json.loads(shipped_manifest(spark) if manifest is None else read_text(spark, manifest))
    if not isinstance(found, dict):
        raise ValueError("the manifest file must hold a JSON object")
    return found


def _section(manifest: Mapping, name: str, keys) -> dict[str, str]:
    section = manifest.get(name)
    if not isinstance(section, Mapping):
        raise ValueError(f"manifest has no {name} section")
    out = {}
    for key in keys:
        value = section.get(key)
        if not isinstance(value, str) or not value.strip():
            raise ValueError(f"manifest {name}.{key} is missing or empty")
        out[key] = value
    return out


def check_manifest(manifest: Mapping) -> tuple[dict[str, str], dict[str, str]]:
    """The input and output path sections, after checking every path is present."""
    inputs = _section(manifest, "INPUT_FILE_PATH", INPUT_KEYS.values())
    outputs = _section(manifest, "OUTPUT_FILE_PATH", OUTPUT_KEYS)
    return inputs, outputs


def read_extracts(spark: SparkSession, inputs: Mapping[str, str], dedupe: bool = True) -> CrashTables:
    """The four CSV extracts as typed tables (lazy), duplicates removed by default."""
    frames = {t: read_crash_csv(spark, inputs[key], t, dedupe=dedupe) for t, key in INPUT_KEYS.items()}
    return CrashTables(frames[PERSONS], frames[UNITS], frames[CHARGES], frames[DAMAGES], distinct_rows=dedupe)


def _in_parallel(fn, items, workers: int):
    """``[fn(item) for item in items]``, submitting the Spark jobs from ``workers`` threads.

    The jobs are independent and small next to the cluster, so running them
    side by side keeps executors busy instead of waiting on one job's tail.
    Any failure is raised once every job has ended.
    """
    with ThreadPoolExecutor(max_workers=max(1, workers)) as pool:
        return list(pool.map(fn, items))


def stage_distinct_tables(tables: CrashTables, folder: str, workers: int = 4) -> CrashTables:
    """Write the distinct rows of each table as parquet under the new ``folder``; return the parquet-backed tables."""
    named = list(tables.by_name().items())
    staged = _in_parallel(lambda item: stored_distinct(item[1], f"{folder}/{item[0]}"), named, workers)
    return CrashTables(*staged, distinct_rows=True)


def stage_tables(spark: SparkSession, tables: CrashTables, folder: str, workers: int = 4) -> CrashTables:
    """Write each table as parquet under ``folder`` and return the parquet-backed tables."""
    named = list(tables.by_name().items())

    def write(item):
        name, df = item
        df.write.mode("overwrite").parquet(f"{folder}/{name}")
        return name

    _in_parallel(write, named, workers)
    staged = {name: spark.read.schema(df.schema).parquet(f"{folder}/{name}") for name, df in named}
    return CrashTables(staged[PERSONS], staged[UNITS], staged[CHARGES], staged[DAMAGES], tables.distinct_rows)


def _staging_root(spark: SparkSession, manifest: Mapping) -> str:
    root = manifest.get("STAGING_PATH") or checkpoint_dir(spark)
    return f"{str(root).rstrip('/')}/crashlens-run-{uuid.uuid4().hex}"


def _remove_own_folder(spark: SparkSession, folder: str) -> None:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def extract_tables(spark: SparkSession, manifest: Mapping | str | None = None) -> DataFrame:
    """Distinct rows loaded per table: ``(table, rows)`` for persons, units, charges, damages.

    Lazy: one aggregate per table, unioned; nothing runs until an action.
    """
    manifest = load_manifest(manifest, spark)
    inputs = _section(manifest, "INPUT_FILE_PATH", INPUT_KEYS.values())
    tables = read_extracts(spark, inputs)
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(SHORT_NAMES[name]).alias("table"), "rows")
        for name, df in tables.by_name().items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_batch_job(
    spark: SparkSession,
    manifest: Mapping | str | None = None,
    num_partitions: int | None = 1,
    workers: int = 8,
) -> DataFrame:
    """Run extract, the eight analyses and publish; ``(analysis, rows)`` written per key.

    ``workers`` is how many independent Spark jobs (table stagings, results,
    result writes) are submitted at once.
    """
    manifest = load_manifest(manifest, spark)
    inputs, outputs = check_manifest(manifest)
    run_folder = _staging_root(spark, manifest)
    results: dict[str, DataFrame] = {}
    try:
        tables = stage_distinct_tables(read_extracts(spark, inputs, dedupe=False), f"{run_folder}/tables", workers)

        planned = transform(tables)

        def compute(key):
            result = planned[key].persist(StorageLevel.MEMORY_AND_DISK)
            results[key] = result
            return key, result.count()

        counts = _in_parallel(compute, OUTPUT_KEYS, workers)
        publish(results, outputs, num_partitions, workers)
    finally:
        for result in results.values():
            result.unpersist()
        _remove_own_folder(spark, run_folder)
    schema = T.StructType([T.StructField("analysis", T.StringType()), T.StructField("rows", T.LongType())])
    return spark.createDataFrame(counts, schema)
