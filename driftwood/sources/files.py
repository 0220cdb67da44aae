"""File sources and sinks: JSON, delimited text, Parquet and ORC.

Readers take a list of paths and an optional declared schema; without one,
JSON lines are kept as text and parsed into variants (see
:mod:`driftwood.functions.json_values`) so that records of different shapes
survive.  Writers append by default and partition on request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from driftwood.functions import json_values as J

# Timestamps in JSON files keep microseconds, so a write and read-back is exact.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_json_lines(spark: SparkSession, paths: list[str] | str, schema: StructType | None = None,
                    predicate: str | None = None) -> DataFrame:
    """JSON lines as records.

    With a schema Spark's JSON reader applies it directly (no inference).
    Without one each line becomes ``value`` (the text), ``rec`` (the parsed
    object, null when the line is not one JSON object) and ``is_error``.
    """
    paths = [paths] if isinstance(paths, str) else paths
    if schema is not None:
        df = spark.read.schema(schema).json(paths)
    else:
        text = spark.read.text(paths)
        df = J.with_parsed_object(text, "value", "rec").withColumn("is_error", F.col("rec").isNull())
    return df.where(F.expr(predicate)) if predicate else df


def read_csv(spark: SparkSession, paths: list[str] | str, schema: StructType,
             separator: str = ",", header: bool = False, quote: str = '"',
             escape: str = "\\") -> DataFrame:
    """Delimited text against a declared schema; lines that do not fit land in
    ``_corrupt_record`` with their text instead of failing the read."""
    paths = [paths] if isinstance(paths, str) else paths
    full = StructType(list(schema.fields) + [StructField("_corrupt_record", StringType())])
    return (spark.read.schema(full).option("sep", separator).option("header", header)
            .option("quote", quote).option("escape", escape).option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", "_corrupt_record").csv(paths))


def read_columnar(spark: SparkSession, paths: list[str] | str, fmt: str = "parquet",
                  predicate: str | None = None) -> DataFrame:
    """Parquet or ORC files; a predicate is pushed to the scan."""
    paths = [paths] if isinstance(paths, str) else paths
    df = spark.read.format(fmt).load(paths)
    return df.where(F.expr(predicate)) if predicate else df


def write_files(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None,
                mode: str = "append", options: dict | None = None) -> None:
    """Write a frame as JSON, CSV, Parquet or ORC files (append by default)."""
    writer = df.write.format(fmt).mode(mode)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_collection(frames: dict[str, DataFrame], root: str, fmt: str = "parquet",
                     mode: str = "append") -> None:
    """Write every member of a collection under ``root/<name>``."""
    for name, df in frames.items():
        write_files(df, f"{root.rstrip('/')}/{name}", fmt, mode=mode)


def read_partitioned(spark: SparkSession, path: str, schema: StructType,
                     partition_types: dict[str, str] | None = None) -> DataFrame:
    """Read a partitioned folder back with partition columns as text (or given types).

    Partition values are not type-inferred, so '2025-03-01' stays text.
    """
    partition_types = partition_types or {}
    reader = spark.read.option("basePath", path)
    prev = spark.conf.get("spark.sql.sources.partitionColumnTypeInference.enabled")
    spark.conf.set("spark.sql.sources.partitionColumnTypeInference.enabled", "false")
    try:
        df = reader.parquet(path)
        df = df.select(*[F.col(c) for c in df.columns])
    finally:
        spark.conf.set("spark.sql.sources.partitionColumnTypeInference.enabled", prev)
    casts = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields if f.name in df.columns]
    parts = [F.col(c).cast(partition_types.get(c, "string")).alias(c)
             for c in df.columns if c not in schema.fieldNames()]
    return df.select(*casts, *parts)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (Hadoop-compatible) file system."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path)


def read_if_exists(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame | None:
    """The files at ``path``, or None when nothing has been written there yet."""
    if not path_exists(spark, path):
        return None
    return spark.read.format(fmt).load(path)


def spigot(df: DataFrame, path: str, prob: float | None = 0.01, topk: int | None = None,
           seed: int = 42) -> DataFrame:
    """Write a sample of ``df`` as JSON at ``path`` and return ``df`` unchanged.

    ``topk`` writes the first k rows instead of a random sample.  The random
    sample is a per-row Bernoulli draw with a fixed seed, so reruns over the
    same partitions give the same sample.
    """
    sample = df.limit(topk) if topk is not None else df.sample(withReplacement=False,
                                                               fraction=prob, seed=seed)
    sample.write.mode("errorifexists").option("timestampFormat", JSON_TIMESTAMP_FORMAT).json(path)
    return df


def read_json_files(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """JSON files written by this module, read back with their declared schema."""
    return spark.read.schema(schema).option("timestampFormat", JSON_TIMESTAMP_FORMAT).json(path)


def write_with_rejects(df: DataFrame, path: str, target_schema: StructType,
                       name: str = "sink", fmt: str = "parquet") -> DataFrame:
    """Write rows that fit ``target_schema`` and return the others.

    A row fits when every non-null value converts to the target type
    (``try_cast``).  The returned frame (the sink's error frame, aliased
    ``<name>_errors``) holds the rejected rows as JSON text with a reason.
    """
    present = set(df.columns)
    converted = [F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) if f.name in present
                 else F.lit(None).cast(f.dataType).alias(f.name) for f in target_schema.fields]
    bad = F.lit(False)
    for f in target_schema.fields:
        if f.name in present:
            bad = bad | (F.col(f"`{f.name}`").isNotNull()
                         & F.col(f"`{f.name}`").try_cast(f.dataType).isNull())
    tagged = df.withColumn("_bad", bad)
    tagged.where(~F.col("_bad")).select(*converted).write.mode("append").format(fmt).save(path)
    rejects = tagged.where(F.col("_bad")).select(
        F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns])).alias("record"),
        F.lit("type").alias("reason"))
    return rejects.alias(f"{name}_errors")


def read_json_frame(spark: SparkSession, paths: list[str] | str, name: str = "json",
                    predicate: str | None = None):
    """JSON lines as a :class:`~driftwood.frame.Frame`: records parsed into
    ``rec`` and lines that are not one JSON object set aside as error
    records of step 'parse' (with their text)."""
    from driftwood.frame import Frame

    df = read_json_lines(spark, paths, predicate=predicate).drop("is_error")
    return Frame(df, name).check("parse", F.when(F.col("rec").isNull(), F.lit("not one JSON object")),
                                 record=F.col("value"))
