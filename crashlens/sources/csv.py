"""CSV extracts in, CSV result folders out.

Reading binds columns by header name, never by position: every field is read
as text and each declared column is then cast by name, so column order and
extra columns in a file do not matter (extra columns are left out, also when
duplicates are removed).  No schema inference pass runs.  ``'NA'``,
``'99'``, leading zeros and spaces inside quotes stay text; an empty field is
NULL.  Quotes follow RFC 4180 (a quote inside a value is doubled).

Writing produces a folder with a header line, replacing whatever the folder
held, with one part file by default.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.model import CRASH, SCHEMAS

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "false"}


def _bind_by_name(raw: DataFrame, schema: T.StructType, where: str, strict: bool = True) -> DataFrame:
    present = set(raw.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"{where}: missing columns {missing}")

    def typed(field: T.StructField):
        text = F.col(f"`{field.name}`")
        value = text.try_cast(field.dataType)
        if strict:  # also where the session lets casts fail silently
            broken = F.concat(F.lit(f"{where}: {field.name} cannot hold "), text)
            failed = F.raise_error(broken).cast(field.dataType)
            value = F.when(text.isNotNull() & value.isNull(), failed).otherwise(value)
        return value.alias(field.name)

    return raw.select(*[typed(f) for f in schema.fields])


def read_csv_folder(spark: SparkSession, path: str, schema: T.StructType, strict: bool = True) -> DataFrame:
    """Read a CSV file or folder with a header, binding ``schema`` by column name.

    With ``strict`` a value that does not fit its declared type (say, letters in
    an integer column) fails the read; otherwise it becomes NULL.
    """
    if not path:
        raise ValueError("an input path is required")
    raw = spark.read.options(**CSV_OPTIONS).option("inferSchema", "false").csv(path)
    return _bind_by_name(raw, schema, path, strict)


def read_crash_csv(
    spark: SparkSession, path: str, table: str, dedupe: bool = True, strict: bool = True
) -> DataFrame:
    """Read one crash extract as typed table ``table`` with exact duplicates removed."""
    if table not in SCHEMAS:
        raise ValueError(f"unknown table {table!r}")
    df = read_csv_folder(spark, path, SCHEMAS[table], strict)
    return df.dropDuplicates() if dedupe else df


def sort_out_crash_csv(spark: SparkSession, path: str, table: str, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read one crash extract even if some of its records are broken: the typed, distinct rows, and the broken records.

    Records without a crash id (``missing_key``), or with text that is no whole
    number in such a column (``unreadable``), are set aside with their ``reason`` and
    all their fields as the file has them, repeated ones each time.  The file is
    parsed once: its records go to the new folder ``folder``, under ``reason=loaded``
    and one such folder for each reason.
    """
    if not path:
        raise ValueError("an input path is required")
    schema = SCHEMAS[table]
    raw = spark.read.options(**CSV_OPTIONS).option("inferSchema", "false").csv(path)
    typed = _bind_by_name(raw, schema, path, strict=False)  # says which columns are missing
    values = [F.col(f"`{f.name}`").try_cast(f.dataType) for f in schema.fields]
    broken = [F.col(f"`{f.name}`").isNotNull() & v.isNull() for f, v in zip(schema.fields, values, strict=True)]
    no_key = F.col(f"`{CRASH}`").isNull() | (F.trim(F.col(f"`{CRASH}`")) == "")
    reason = F.when(no_key, "missing_key").when(reduce(lambda a, b: a | b, broken), "unreadable").otherwise("loaded")
    record = F.struct(*[F.col(f"`{c}`") for c in raw.columns])
    sorted_out = raw.select(
        reason.alias("reason"), F.when(reason != "loaded", record).alias("record"),
        *[v.alias(f.name) for f, v in zip(schema.fields, values, strict=True)],
    )
    sorted_out.write.partitionBy("reason").parquet(folder)
    stored = spark.read.schema(sorted_out.schema).parquet(folder)
    good = stored.where("reason = 'loaded'").select(*typed.columns).dropDuplicates()
    return good, stored.where("reason <> 'loaded'").select("reason", "record.*")


def write_csv_folder(df: DataFrame, path: str, num_partitions: int | None = 1) -> None:
    """Write ``df`` to folder ``path`` as CSV with a header, replacing its contents.

    ``num_partitions`` part files are written (one by default, for a result a
    person opens); ``None`` keeps the frame's own partitioning, for results
    that grow with the input.  An empty frame writes a header-only file.

    With a number of part files the rows are computed in parallel and cached
    first, in order, so that the few writing tasks only write.
    """
    if df is None:
        raise ValueError("a DataFrame is required")
    if not path:
        raise ValueError("an output path is required")
    if num_partitions is None:
        df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
        return
    cached_by_caller = df.storageLevel.useMemory or df.storageLevel.useDisk
    if not cached_by_caller:
        df.persist(StorageLevel.MEMORY_AND_DISK).count()
    try:
        df.coalesce(num_partitions).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    finally:
        if not cached_by_caller:
            df.unpersist()
