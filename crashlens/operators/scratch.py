"""Tables that a computation writes for itself, in a shared folder with an owner.

They lie under the session's shared checkpoint folder, so every executor sees
them and a lost one recomputes only what comes after.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.session import checkpoint_dir

#: Rows are told apart by so many bits of their hash when repeated ones are searched for.
HASH_BITS = 40
#: What is known of repeated hashes fits into so many words of 64 bits, however large the table is.
WORDS = 1 << 20


def _hadoop_path(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def session_folder(spark: SparkSession, label: str) -> str:
    """A new folder under the shared checkpoint folder that is removed when the session's JVM ends."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/crashlens-{label}-{uuid.uuid4().hex}"
    p, fs = _hadoop_path(spark, path)
    fs.mkdirs(p)
    fs.deleteOnExit(p)
    return path


def stored(df: DataFrame, path: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` as parquet to the new folder ``path`` and read it back."""
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_distinct(df: DataFrame, path: str) -> DataFrame:
    """Write the distinct rows of ``df`` as parquet to the new folder ``path`` and read them back.

    Equal rows have equal hashes, so only hashes are shuffled at first. A row whose hash
    occurs once is written where it was read; the others, copies and the few rows that
    share a mark with one, are then compared in full. ``df`` is computed twice.
    """
    spark, names = df.sparkSession, df.columns
    hashed = F.xxhash64(*names).bitwiseAND(F.lit((1 << HASH_BITS) - 1))
    repeated = df.select(hashed.alias("_hash")).groupBy("_hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    word, mask = f"_hash % {WORDS}", f"shiftleft(1L, cast(_hash div {WORDS} % 64 AS int))"
    marks = repeated.groupBy(F.expr(word).alias("_word")).agg(F.bit_or(F.expr(mask)).alias("_marks"))
    # At most WORDS rows: a proven bound, so broadcasting is safe.
    looked_up = df.withColumn("_hash", hashed).withColumn("_word", F.expr(word)).join(F.broadcast(marks), "_word", "left")
    marked = looked_up.select(*names, F.expr(f"coalesce(_marks & {mask}, 0L) <> 0").alias("_marked"))
    read = stored(marked, f"{path}/read", "zstd")
    distinct = read.where("_marked").dropDuplicates().withColumn("_marked", F.lit(False))
    stored(distinct, f"{path}/compared", "zstd")
    both = spark.read.schema(read.schema).parquet(f"{path}/read", f"{path}/compared")
    return both.where("NOT _marked").select(*names)


def remove_stored(spark: SparkSession, path: str) -> None:
    """Remove a folder that :func:`stored` wrote in this run."""
    p, fs = _hadoop_path(spark, path)
    fs.delete(p, True)
