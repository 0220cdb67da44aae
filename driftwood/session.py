"""Session set-up and shared locations.

Jobs that must write intermediate results (snapshots, manifests, stream
checkpoints, job state) put them under the cluster's shared checkpoint folder,
named by ``spark.checkpoint.dir``.  Nothing here falls back to a machine-local
folder: on a cluster that would lose data when an executor goes away.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",   # repeated JSON keys: the last one counts
    "spark.ui.enabled": "false",
}


def build_session(app: str = "driftwood", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library expects.

    UTC session time keeps date and hour extraction independent of the
    machine's zone; adaptive execution re-plans joins and coalesces small
    shuffle partitions at run time.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    return prepare_session(spark)


def prepare_session(spark: SparkSession) -> SparkSession:
    """Set what results depend on, for sessions that :func:`build_session` did not make."""
    for key in ("spark.sql.session.timeZone", "spark.sql.variant.allowDuplicateKeys"):
        spark.conf.set(key, DEFAULT_CONF[key])
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the setting is missing, because every writer in the library
    needs storage that all executors and the driver can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an object-store or HDFS path)")
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables>/<name>.parquet``."""
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def cut_lineage(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Write ``df`` once to shared storage and read it back.

    Used where a plan must not be recomputed (generated keys, results of
    side effects) and where a long lineage would make task retries costly.
    Survives the loss of executors, unlike a local checkpoint.
    """
    path = work_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def free_shuffles(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files of plans that nothing refers to any more.

    It does so when the driver's JVM collects garbage, which a driver with memory to spare
    puts off while a loop of large joins fills the executors' disks.
    """
    spark.sparkContext._jvm.System.gc()


def ship_code_with_tasks() -> None:
    """Send this library's functions to Python workers by value.

    Python callbacks (``mapInArrow`` steps) refer to functions of this
    package; pickling them by value means executors do not need the package
    installed, only the driver does.
    """
    import driftwood
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(driftwood)


def spread_small_input(df: DataFrame) -> DataFrame:
    """Spread an input that arrives in fewer splits than the cluster has cores.

    CPU-heavy steps (parsing text, splitting lines) run in the scan's tasks;
    a table stored as one large row group would otherwise be parsed by a
    single task.  Large inputs already have many splits and pass through
    unchanged, so this never adds a shuffle at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
