"""Keeping the copied media files equal to their sources.

Both stores are tables of paths and bytes.  Files are compared by checksum, so only
paths and digests are joined; the bytes of a file move only when it is copied again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.functions.object_keys import destination_key, key_from_marker
from driftwood.plans.assets import DEST_PREFIX, MARKER
from driftwood.session import cut_lineage, read_table, work_path

REPLACED = ("missing", "changed")


def compare_copies(assets: DataFrame, source: DataFrame, copies: DataFrame) -> DataFrame:
    """``id``, ``src_key``, ``dest_key``, ``status`` and ``sha256`` of each copied asset.

    ``status`` is ``no_source``, ``missing``, ``changed`` or ``same``; ``sha256`` is
    what the copy will hold once missing and changed copies are replaced.
    """
    digest = lambda store, name, key: store.select(F.col("path").alias(key), F.sha2("content", 256).alias(name))
    src_key = key_from_marker(F.col("video_file"), MARKER)
    copied = (assets.where(F.col("dest_url").isNotNull() & src_key.isNotNull())
              .select("id", src_key.alias("src_key"), destination_key(src_key, DEST_PREFIX).alias("dest_key"))
              .join(digest(source, "wanted", "src_key"), "src_key", "left")
              .join(digest(copies, "held", "dest_key"), "dest_key", "left"))
    status = (F.when(F.col("wanted").isNull(), "no_source").when(F.col("held").isNull(), "missing")
              .when(F.col("held") != F.col("wanted"), "changed").otherwise("same"))
    return copied.select("id", "src_key", "dest_key", status.alias("status"), F.coalesce("wanted", "held").alias("sha256"))


def replaced_files(compared: DataFrame, source: DataFrame) -> DataFrame:
    """``path`` and ``content`` of every file the second store must take over."""
    keys = compared.where(F.col("status").isin(*REPLACED)).select("src_key", "dest_key").distinct()
    return source.join(keys, F.col("path") == F.col("src_key")).select(F.col("dest_key").alias("path"), "content")


def resync_totals(compared: DataFrame, replaced: DataFrame) -> dict[str, int]:
    """Files checked, copied and failed, and bytes copied, of one run."""
    checked, wanted = compared.agg(F.count_distinct("dest_key"), F.count_distinct(
        F.when(F.col("status").isin(*REPLACED), F.col("dest_key")))).first()
    copied, size = replaced.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("content")), F.lit(0))).first()
    return {"checked": checked, "copied": copied, "failed": wanted - copied, "bytes": size}


def resync(assets: DataFrame, source: DataFrame, copies: DataFrame, target: str) -> DataFrame:
    """Compare all copies, write those that are missing or changed under ``target``."""
    compared = cut_lineage(compare_copies(assets, source, copies), assets.sparkSession, "compared")
    replaced_files(compared, source).write.mode("append").parquet(target)
    return compared


def resync_asset_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Bring the second store's media files in line with the first."""
    assets, source, copies = (read_table(spark, tables, name) for name in ("media_assets", "source_files", "copied_files"))
    return resync(assets, source, copies, work_path(spark, "copied-files")).drop("dest_key")


RESYNC_ASSET_COPIES_SQL = """
WITH a AS (SELECT id, video_file[strpos(video_file, 'data-collection'):] AS src_key FROM media_assets
           WHERE dest_url IS NOT NULL AND strpos(video_file, 'data-collection') > 0)
SELECT id, src_key,
  CASE WHEN s.path IS NULL THEN 'no_source' WHEN c.path IS NULL THEN 'missing'
       WHEN c.content <> s.content THEN 'changed' ELSE 'same' END AS status,
  sha256(coalesce(s.content, c.content)) AS sha256
FROM a LEFT JOIN source_files s ON s.path = src_key
LEFT JOIN copied_files c ON c.path = 'intake/automate/' || src_key
"""
