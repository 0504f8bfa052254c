"""Structured Streaming ingest of crash records into de-duplicated tables.

Each table is read as a stream of parquet files arriving in a folder.  An
exact copy of a row already seen, in the same or any earlier micro-batch, is
dropped by streaming ``dropDuplicates`` over every column; its state store
holds one entry per distinct row, on disk rather than in memory
(:data:`STATE_CONF`).  New distinct rows are appended to a parquet table through the
file sink, which with a checkpoint folder is exactly-once: a restart after a
stop resumes from the last committed batch and neither loses nor repeats
output.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crashlens.model import SCHEMAS
from crashlens.session import RECOMMENDED_CONF

#: Size of the files that one micro-batch takes in, unless their number is limited. Every batch opens and saves
#: all of a stream's state partitions, so batches must not get more numerous with the files.
BATCH_BYTES = 4 << 30

_STATE = "spark.sql.streaming.stateStore"
#: How a new stream keeps its state. One that has a checkpoint keeps to the provider that it started with.
STATE_CONF = {
    f"{_STATE}.providerClass": RECOMMENDED_CONF[f"{_STATE}.providerClass"],
    f"{_STATE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE}.rocksdb.boundedMemoryUsage": "true",
}


def read_arrivals(spark: SparkSession, source: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of the rows of ``table`` arriving as parquet files under ``source``."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(BATCH_BYTES))
    return reader.parquet(source)


def start_stream(spark: SparkSession, start: Callable[[], StreamingQuery]) -> StreamingQuery:
    """``start()`` with :data:`STATE_CONF`, which the stream copies; the session's own settings stay."""
    before = {key: spark.conf.get(key, None) for key in STATE_CONF}
    for key, value in STATE_CONF.items():
        spark.conf.set(key, value)
    try:
        return start()
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def append_new_rows(
    rows: DataFrame, output: str, checkpoint: str, name: str | None = None, available_now: bool = True
) -> StreamingQuery:
    """Append the rows of streaming ``rows`` to parquet table ``output``, exactly once."""
    writer = rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return start_stream(rows.sparkSession, lambda: writer.start(output))


def ingest_table(
    spark: SparkSession,
    table: str,
    source: str,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start ingesting ``table``: every distinct row appended to ``output`` once."""
    arrivals = read_arrivals(spark, source, table, max_files_per_trigger)
    return append_new_rows(arrivals.dropDuplicates(), output, checkpoint, f"ingest_{table}", available_now)


def ingest_crash_tables(
    spark: SparkSession,
    sources: Mapping[str, str],
    output_root: str,
    checkpoint_root: str,
    max_files_per_trigger: int | None = None,
) -> dict[str, str]:
    """Ingest every table of ``sources`` (name -> arrival folder) until caught up.

    Returns the output folder of each table.  Runs the four streams at once
    with an available-now trigger and waits for all of them.
    """
    outputs = {t: f"{output_root}/{t}" for t in sources}
    running = [
        ingest_table(spark, t, src, outputs[t], f"{checkpoint_root}/{t}", max_files_per_trigger)
        for t, src in sources.items()
    ]
    for q in running:
        q.awaitTermination()
    return outputs


def ingested_row_counts(spark: SparkSession, outputs: Mapping[str, str]) -> DataFrame:
    """``(table, rows)``: rows in each ingested output table."""
    parts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table"), "rows")
        for t, path in outputs.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
