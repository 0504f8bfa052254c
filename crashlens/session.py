"""Session settings and the shared checkpoint folder.

The library runs on the caller's ``SparkSession``; :func:`recommended_conf`
lists the settings it is tuned for, and :func:`checkpoint_dir` finds the
shared folder used to cut long lineages.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the plans rely on: adaptive execution re-plans joins from measured
# sizes (broadcast when small, split skewed partitions otherwise) and
# coalesces small shuffle partitions; streaming state (one entry per distinct
# row or (group, entity) pair) lives in RocksDB instead of executor memory.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def recommended_conf() -> dict[str, str]:
    return dict(RECOMMENDED_CONF)


def apply_recommended_conf(spark: SparkSession, keep: tuple[str, ...] = ()) -> None:
    """Set the recommended runtime settings on ``spark``, except the keys in ``keep``.

    Call it before starting a stream for the first time: a stream's state
    store provider is fixed by its checkpoint.
    """
    for key, value in RECOMMENDED_CONF.items():
        if key not in keep:
            spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    Also registers it with the SparkContext so ``DataFrame.checkpoint()``
    writes there.  Raises when the session names none: a machine-local folder
    is not safe on a cluster, so the caller must choose one.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    spark.sparkContext.setCheckpointDir(folder)
    return folder
