"""Session settings the jobs are tuned for."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Adaptive execution re-plans joins from runtime sizes, coalesces small shuffle
# partitions and splits skewed ones; the marketplace data has a seller with a
# tenth of all lines and a state with half of all buyers.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def cluster_conf(total_cores: int, shuffle_bytes_hint: int | None = None) -> dict[str, str]:
    """Settings for a large cluster, sized from its core count.

    * Shuffle partitions start high (a few waves of tasks, or one per 256 MB of
      expected shuffle data) and adaptive execution merges them down to about
      256 MB each at run time, so no partition outgrows executor memory.
    * Input splits of 256 MB keep the task count of a 100 TB scan near 400,000.
    * A partition counts as skewed above 512 MB and five times the median; such
      partitions of a sort-merge join are split across tasks.
    * Broadcast joins stay limited to sides Spark measured below 64 MB.
    """
    partitions = max(total_cores * 3, 200)
    if shuffle_bytes_hint:
        partitions = max(partitions, shuffle_bytes_hint // (256 * 1024 * 1024))
    return {
        **RECOMMENDED_CONF,
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64m",
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
        "spark.sql.autoBroadcastJoinThreshold": "64m",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.parquet.aggregatePushdown": "true",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "32",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def build_session(
    master: str | None = None,
    app_name: str = "shoplake",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
