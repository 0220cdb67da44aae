"""Executor-side file operations driven by a manifest frame.

Copies happen inside tasks (``mapInArrow``), one Arrow batch at a time,
with ``pyarrow.fs`` so any store pyarrow can open (local, HDFS, S3, GCS)
works.  Every manifest row yields one status row and a failure never stops
the other rows.  Copies are safe to retry: a destination already holding
the same bytes is done, and data goes to a temporary name that is
renamed into place only when complete.  Objects the library did not write
are never removed: selections for deletion become manifests.

Results should be written once (see :func:`driftwood.session.cut_lineage`)
before they are used twice, because Spark may run a task again.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwood.session import ship_code_with_tasks

STATUS_SCHEMA = "id bigint, status string, bytes bigint, error string"

# Tasks that share one list of copies; each handles its files one after another.
COPY_TASKS = 64

ship_code_with_tasks()


def _fs(root: str):
    from pyarrow import fs
    filesystem, base = fs.FileSystem.from_uri(root) if "://" in root else (fs.LocalFileSystem(), root)
    return filesystem, base.rstrip("/")


def _size(filesystem, path: str) -> int | None:
    from pyarrow import fs
    info = filesystem.get_file_info(path)
    return info.size if info.type == fs.FileType.File else None


def _copy(src_fs, src: str, dst_fs, dst: str) -> None:
    """Stream one object to a temporary name beside the destination, then
    rename that temporary file (written by this call) into place."""
    import uuid

    dst_fs.create_dir(dst.rsplit("/", 1)[0], recursive=True)
    tmp = f"{dst}.part-{uuid.uuid4().hex[:12]}"
    with src_fs.open_input_stream(src) as r, dst_fs.open_output_stream(tmp) as w:
        while True:
            chunk = r.read(8 << 20)
            if not chunk:
                break
            w.write(chunk)
    dst_fs.move(tmp, dst)


def _same(src_fs, src: str, dst_fs, dst: str) -> bool:
    """Whether both files exist and hold the same bytes."""
    if _size(src_fs, src) != _size(dst_fs, dst):
        return False
    with src_fs.open_input_stream(src) as a, dst_fs.open_input_stream(dst) as b:
        while chunk := a.read(8 << 20):
            if chunk != b.read(8 << 20):
                return False
    return True


def copy_objects(manifest: DataFrame, source_root: str, dest_root: str, tasks: int = COPY_TASKS) -> DataFrame:
    """Copy ``src_key`` under ``source_root`` to ``dest_key`` under ``dest_root``.

    Manifest columns: ``id``, ``src_key``, ``dest_key``.  Output per row:
    ``id``, ``status`` ('copied', 'missing' or 'failed'), ``bytes`` copied
    and ``error``.  The list is dealt to ``tasks`` tasks, however few splits it
    comes in.  A destination that already holds the same bytes is left as it is.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        src_fs, src_base = _fs(source_root)
        dst_fs, dst_base = _fs(dest_root)
        for batch in batches:
            ids, statuses, sizes, errors = [], [], [], []
            for row in batch.to_pylist():
                ids.append(row["id"])
                src = f"{src_base}/{row['src_key']}"
                dst = f"{dst_base}/{row['dest_key']}"
                try:
                    size = _size(src_fs, src)
                    if size is None:
                        statuses.append("missing"); sizes.append(None); errors.append(None)
                        continue
                    if not _same(src_fs, src, dst_fs, dst):
                        _copy(src_fs, src, dst_fs, dst)
                    statuses.append("copied"); sizes.append(size); errors.append(None)
                except Exception as exc:
                    statuses.append("failed"); sizes.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(statuses, pa.string()),
                 pa.array(sizes, pa.int64()), pa.array(errors, pa.string())],
                names=["id", "status", "bytes", "error"])

    return manifest.select("id", "src_key", "dest_key").repartition(tasks).mapInArrow(run, STATUS_SCHEMA)


def deletion_manifest(manifest: DataFrame, root: str) -> DataFrame:
    """The objects selected for deletion, as a manifest: ``path``, ``uri``, ``status``.

    The library never removes objects it did not write itself; a selection
    of expired objects becomes a manifest ('planned') that the store's own
    lifecycle tooling executes.  Re-running the selection gives the same
    manifest, so a retried task does no harm.
    """
    base = root.rstrip("/")
    return manifest.select("path", F.concat(F.lit(base + "/"), F.col("path")).alias("uri"),
                           F.lit("planned").alias("status"), F.lit(None).cast("string").alias("error"))


def copy_to_tier(manifest: DataFrame, root: str, dest_root: str, tasks: int = COPY_TASKS) -> DataFrame:
    """Copy ``path`` from under ``root`` to the same relative path under ``dest_root``.

    Used for storage-class transitions, where each class is a folder tree.
    The copy goes to a temporary name first and is renamed into place when
    complete; a destination already holding the same bytes counts
    as done, so retries are harmless.  The originals are left in place and
    listed for the lifecycle tooling with :func:`deletion_manifest`.
    Output: ``path``, ``status`` ('copied', 'missing' or 'failed'), ``error``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        src_fs, src_base = _fs(root)
        dst_fs, dst_base = _fs(dest_root)
        for batch in batches:
            paths, statuses, errors = [], [], []
            for row in batch.to_pylist():
                paths.append(row["path"])
                src = f"{src_base}/{row['path']}"
                dst = f"{dst_base}/{row['path']}"
                try:
                    size = _size(src_fs, src)
                    if size is None:
                        statuses.append("missing"); errors.append(None)
                        continue
                    if not _same(src_fs, src, dst_fs, dst):
                        _copy(src_fs, src, dst_fs, dst)
                    statuses.append("copied"); errors.append(None)
                except Exception as exc:
                    statuses.append("failed"); errors.append(f"{type(exc).__name__}: {exc}")
            yield pa.RecordBatch.from_arrays(
                [pa.array(paths, pa.string()), pa.array(statuses, pa.string()),
                 pa.array(errors, pa.string())], names=["path", "status", "error"])

    return manifest.select("path").repartition(tasks).mapInArrow(run, "path string, status string, error string")


def write_manifests(results: DataFrame, manifest_path: str, ok_statuses: tuple[str, ...]) -> None:
    """Write ``Success`` and ``Failed`` CSV manifests of an operation's results.

    The manifest folder must be new; an existing one is never replaced.
    """
    ok = F.col("status").isin(*ok_statuses)
    results.where(ok).write.mode("errorifexists").option("header", True).csv(f"{manifest_path}/Success")
    results.where(~ok).write.mode("errorifexists").option("header", True).csv(f"{manifest_path}/Failed")


def list_files(spark, root: str) -> DataFrame:
    """Listing of every file under ``root``: path (relative), size_bytes, modified_at.

    Uses the ``binaryFile`` source without reading contents.  That source
    skips files whose names start with '.' or '_' and, by default, empty
    files, so for stores holding such files an external listing (for
    example an inventory table) should be used instead.
    """
    base = root.rstrip("/")
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
               .load(base).select("path", "length", "modificationTime"))
    prefix = F.regexp_replace(F.col("path"), r"^file:", "")
    rel = F.regexp_replace(prefix, "^" + base.replace(".", r"\.") + "/", "")
    return listing.select(rel.alias("path"), F.col("length").alias("size_bytes"),
                          F.col("modificationTime").alias("modified_at"))
