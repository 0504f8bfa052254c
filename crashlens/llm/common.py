"""Helpers shared by the operators: shared folders, lineage cuts, numbering and prefix sums."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Rows that one block of a prefix sum holds on average.
BLOCK_ROWS = 50_000


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of parquet tables, with the columns it carries."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, registered for checkpoints.

    A session on one machine that names none gets a new temporary folder; on a
    cluster the setting is required, since executors must see the files.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="run-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_folder(spark: SparkSession, label: str) -> str:
    """A path under the shared folder that no other run uses; nothing is created yet."""
    return f"{shared_folder(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def settle(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared folder, so that lost executors cost no rerun."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def among_first(order: Column, share: Column) -> Column:
    """Whether ``order``, a 64-bit hash, lies in the lowest ``share`` of all hashes."""
    return order.cast("double") <= F.lit(-(2.0**63)) + F.lit(2.0**64) * share


def running_total(
    df: DataFrame, groups: Sequence[str], order: Sequence[Column], amount: Column, name: str, blocks: Column
) -> DataFrame:
    """Add ``name``: the sum of ``amount`` (whole numbers) over the rows before each row of its group.

    Rows are ordered by ``blocks`` first and by ``order`` within a block. Each
    block is summed by a task of its own and then shifted by the total of the
    blocks before it, so no task sorts a whole group. ``blocks`` must be a
    function of the row; rows that tie in ``order`` may swap places.
    """
    own = df.withColumn("_block", blocks).withColumn("_amount", amount.cast("long"))
    keys = [*groups, "_block"]
    totals = own.groupBy(*keys).agg(F.sum("_amount").alias("_sum"))
    before = Window.partitionBy(*groups).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    shifts = totals.select(
        *[F.col(k).alias(f"_of_{k}") for k in keys], F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_shift")
    )
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    match = None
    for k in keys:
        same = F.col(k).eqNullSafe(F.col(f"_of_{k}"))
        match = same if match is None else match & same
    return (
        own.withColumn("_within", F.coalesce(F.sum("_amount").over(within), F.lit(0)))
        .join(shifts, match)
        .withColumn(name, F.col("_shift") + F.col("_within"))
        .drop("_amount", "_within", "_shift", *[f"_of_{k}" for k in keys], "_block")
    )


def hashed_blocks(key: Column, rows: int) -> Column:
    """Blocks of about ``BLOCK_ROWS`` rows each, chosen by a hash of ``key``."""
    return F.pmod(F.xxhash64(key, F.lit("block")), F.lit(max(1, -(-rows // BLOCK_ROWS))))
