"""Object-store keys: deriving source and destination keys from stored paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_from_marker(path: Column, marker: str) -> Column:
    """The marker and everything after its first occurrence (case-sensitive).

    Null when the path is null or lacks the marker; a second occurrence stays
    part of the tail.
    """
    pos = F.instr(path, marker)
    return F.when(pos > 0, F.substr(path, pos, F.length(path) - pos + 1))


def destination_key(source_key: Column, prefix: str, folder: str = "automate/") -> Column:
    """Destination key: the prefix, a fixed folder, then the source key."""
    return F.concat(F.lit(prefix + folder), source_key)


def download_url(key: Column, base: str) -> Column:
    """``base/key``; null when the key is null."""
    return F.concat(F.lit(base.rstrip("/") + "/"), key)


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 UTC, fractions dropped."""
    return F.floor(F.unix_micros(ts) / F.lit(1_000_000)).cast("bigint")
