"""Spark settings the engine is tuned for.

The session belongs to the caller; :func:`recommended_conf` lists the
settings the plans assume (adaptive execution with skew-join splitting and
partition coalescing, UTC timestamps), and :func:`local_session` builds a
local session with them for development and tests.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def recommended_conf(shuffle_partitions: int = 8) -> dict[str, str]:
    """Settings for the feature plans.

    * adaptive execution re-plans joins at run time, turns small sides into
      broadcasts only once their real size is known and splits skewed
      partitions (a hub vertex with a huge in-degree lands in one reducer
      otherwise);
    * ``shuffle_partitions`` should be sized so a partition fits executor
      memory at the target scale; adaptive coalescing merges small ones;
    * folders of PROV documents hold very many files of a few kilobytes: a low
      open cost packs thousands of them into a task;
    * streaming state (every delivered row id) lives in
      the RocksDB state store, on local disk of the executors and in the
      checkpoint, rather than on the JVM heap.
    """
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.openCostInBytes": "65536",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.ui.enabled": "false",
    }


def local_session(cores: int = 8, app: str = "provtypes", extra: dict[str, str] | None = None) -> SparkSession:
    """A local session with :func:`recommended_conf` applied."""
    b = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for k, v in {**recommended_conf(cores), **(extra or {})}.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
