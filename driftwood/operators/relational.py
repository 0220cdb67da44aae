"""Joins, merges, set operations and version selection.

Joins are equality joins written with the DataFrame API so that Catalyst and
adaptive execution choose the strategy (broadcast, shuffled hash or sort
merge) and split skewed partitions at run time.  Spark broadcasts a side only
when its size in bytes is known to be small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwood.functions import paths as P
from driftwood.operators.choice import CHOICE_PREFIX


def _key_condition(left: DataFrame, right: DataFrame, keys_left: list[str],
                   keys_right: list[str]) -> Column:
    if len(keys_left) != len(keys_right) or not keys_left:
        raise ValueError("key lists must be non-empty and of equal length")
    cond = None
    for kl, kr in zip(keys_left, keys_right):
        nl = P.resolve_path(left.schema, kl)
        nr = P.resolve_path(right.schema, kr)
        if nl is None or nr is None:
            raise ValueError(f"unknown key {kl!r} / {kr!r}")
        cl = left[".".join(P.quote(n) for n in nl)]
        cr = right[".".join(P.quote(n) for n in nr)]
        term = cl == cr
        cond = term if cond is None else cond & term
    return cond


def join(left: DataFrame, right: DataFrame, keys_left: list[str], keys_right: list[str],
         how: str = "inner", right_suffix: str = "_right") -> DataFrame:
    """Equality join on paired key paths; null keys never match.

    Right-side columns whose names clash with left-side ones get a suffix.
    """
    clash = set(left.columns) & set(right.columns)
    renamed = right
    if clash and how not in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        renamed = right.withColumnsRenamed({c: c + right_suffix for c in clash})
        keys_right = [k + right_suffix if k in clash else k for k in keys_right]
    return left.join(renamed, _key_condition(left, renamed, keys_left, keys_right), how)


def semi_join(left: DataFrame, right: DataFrame, keys_left: list[str],
              keys_right: list[str] | None = None) -> DataFrame:
    """Left rows having at least one match; never multiplies left rows."""
    return left.join(right, _key_condition(left, right, keys_left, keys_right or keys_left),
                     "left_semi")


def anti_join(left: DataFrame, right: DataFrame, keys_left: list[str],
              keys_right: list[str] | None = None) -> DataFrame:
    """Left rows with no match; a row with a null key is always kept."""
    return left.join(right, _key_condition(left, right, keys_left, keys_right or keys_left),
                     "left_anti")


def union_by_name(*frames: DataFrame) -> DataFrame:
    """Union-all by column name; columns missing on one side are null there."""
    result = frames[0]
    for other in frames[1:]:
        result = result.unionByName(other, allowMissingColumns=True)
    return result


def merge_staging(source: DataFrame, staging: DataFrame, primary_keys: list[str]) -> DataFrame:
    """Staging rows replace every source row with the same key.

    Source rows without a staged key stay, staging-only keys are inserted and
    nothing is de-duplicated.  Null keys never match.  Columns follow the
    source's order; staging columns the source lacks are appended.
    """
    kept = anti_join(source, staging, primary_keys)
    return union_by_name(kept, staging)


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the row with the largest ``order`` tuple.

    Written as ``max_by`` over a struct inside a grouped aggregation, so the
    map side pre-aggregates and a hot key costs one row per task, not a sort
    of all its rows in one task.
    """
    payload = [c for c in df.columns if c not in keys]
    ordering = F.struct(*[F.col(P.quote(c)) for c in order])
    picked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(P.quote(c)) for c in payload]), ordering).alias("_row"))
    return picked.select(*keys, *[F.col("_row").getField(c).alias(c) for c in payload])


def rows_at_max(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Every row whose ``value`` equals its key's maximum; ties are all kept.

    The maximum is a partial aggregation joined back on the key, which stays
    balanced when one key holds a large share of the rows (the join's skewed
    partitions are split by adaptive execution).
    """
    best = df.groupBy(*keys).agg(F.max(value).alias("_best"))
    joined = df.join(best, keys, "inner")
    return joined.where(F.col(value) == F.col("_best")).drop("_best")


def union_conformed(left: DataFrame, right: DataFrame) -> DataFrame:
    """Union-all by name where a column's types may differ between the sides.

    Columns whose types agree are unioned as they are; a column with two
    different types becomes a choice struct with one ``__choice_<type>``
    member per side's type, the other member null.  Columns missing on one
    side are null there.
    """
    sides = [{f.name: f.dataType for f in df.schema.fields} for df in (left, right)]
    clashing = [name for name, dtype in sides[0].items() if sides[1].get(name, dtype) != dtype]

    def member(types: dict, name: str) -> str:
        kind = types[name].typeName()
        both = {side[name].typeName() for side in sides}
        return CHOICE_PREFIX + (kind if len(both) == 2 else types[name].simpleString())

    def conformed(df: DataFrame, own: dict) -> DataFrame:
        choices = {name: F.struct(*[(F.col(P.quote(name)) if side is own else F.lit(None)).cast(side[name])
                                    .alias(member(side, name)) for side in sides]) for name in clashing}
        return df.withColumns(choices) if choices else df

    return conformed(left, sides[0]).unionByName(conformed(right, sides[1]), allowMissingColumns=True)
