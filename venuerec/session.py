"""Spark session settings and the shared working folder.

The jobs in this package are plain DataFrame plans, so almost all tuning is left
to Catalyst and adaptive query execution (AQE).  ``build_session`` turns on the
settings the plans rely on: AQE with partition coalescing and skew-join
splitting, UTC session time, and no web UI.

Intermediate files (hand-off CSVs, checkpoints, streaming state) go under the
cluster's checkpoint folder, which on a cluster is shared storage.  The folder is
read from the session; only when it is unset (local runs, tests) does
``work_root`` pick one next to the warehouse folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession, functions

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

# Settings for large inputs: start with many shuffle partitions and let AQE
# merge them towards the advisory size (it can merge but not split, apart from
# skewed join partitions); keep streaming de-duplication state in RocksDB so
# it can exceed executor memory.  Pass as ``conf`` to ``build_session``.
LARGE_SCALE_CONF = {
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "venuerec", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings these jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The checkpoint folder of the session, setting one only where it is unset.

    On a cluster, a warehouse on the driver's own disk cannot stand in for it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        if not sc.master.startswith("local") and warehouse.startswith(("file:", "/")):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = warehouse.rstrip("/") + "/_venuerec_checkpoints"
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder name under the working root for one run of one job."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"



def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system Spark uses for it."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))



def materialize(df, label: str):
    """Write ``df`` once as Parquet under the working root and read it back.

    Used for intermediate tables that several later steps consume: they are
    computed exactly once, lineage is cut, and a lost executor re-reads the
    table instead of recomputing it from the raw input.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# Up to so many rows of a few short columns are sent to every task instead of shuffling what they are joined to.
LOOKUP_ROWS = 2_000_000


def lookup_table(df, label: str):
    """``materialize`` for a table with a row per business or the like, broadcast in joins while it is small."""
    table = materialize(df, label)
    return functions.broadcast(table) if table.count() <= LOOKUP_ROWS else table
