"""SparkSession settings the jobs are tuned for.

Nothing in the library creates a session on its own; callers pass one in. ``build_session`` is a
convenience for command-line runs and tests that applies the settings the plans rely on:
adaptive execution (runtime broadcast conversion, partition coalescing, skew-join splitting),
UTC session time and no web UI.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job expects. Adaptive execution turns a shuffle join into a broadcast join
# once it has measured the real size of a side, splits skewed join partitions and merges tiny
# shuffle partitions, so one plan serves both small test data and very large inputs.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Streams keep counts of all bookings seen; on local disk they need not fit executor memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Remove checkpoint files once no frame refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "roomrates",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the recommended settings.

    ``conf`` entries override the defaults. On a cluster, leave ``master`` unset so the
    launcher decides, and set ``spark.checkpoint.dir`` to a shared folder.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
