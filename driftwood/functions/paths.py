"""Nested field paths: parsing, and rebuilding structs with kept or dropped fields.

A path names a node in a nested record with dots (``table.columns.name``);
a name holding a dot is quoted with backticks.  Paths pass through arrays of
structs: ``table.columns.name`` keeps ``name`` inside every element of the
``columns`` array.  They do not pass through maps.

Rebuilding is done with ``struct`` and ``transform`` expressions over the
declared schema, so projections stay in the JVM and column pruning still
reaches the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType


def parse_path(path: str) -> list[str]:
    """Split a dotted path; backticks quote names that hold dots."""
    parts, buf, quoted = [], [], False
    i = 0
    while i < len(path):
        ch = path[i]
        if ch == "`":
            if quoted and i + 1 < len(path) and path[i + 1] == "`":
                buf.append("`")
                i += 2
                continue
            quoted = not quoted
        elif ch == "." and not quoted:
            parts.append("".join(buf))
            buf = []
        else:
            buf.append(ch)
        i += 1
    parts.append("".join(buf))
    return parts


def quote(name: str) -> str:
    """Quote one name for use in a column reference."""
    return "`" + name.replace("`", "``") + "`"


def _tree(paths: list[str]) -> dict:
    tree: dict = {}
    for path in paths:
        node = tree
        parts = parse_path(path)
        for i, part in enumerate(parts):
            if i == len(parts) - 1:
                node[part] = None  # whole subtree
            else:
                child = node.get(part, {})
                if child is None:
                    break
                node[part] = child
                node = child
    return tree


def _element_struct(dtype: DataType) -> tuple[int, StructType | None]:
    """Depth of array nesting and the struct inside, if any."""
    depth = 0
    while isinstance(dtype, ArrayType):
        dtype = dtype.elementType
        depth += 1
    return depth, dtype if isinstance(dtype, StructType) else None


def _through_arrays(col: Column, depth: int, fn) -> Column:
    if depth == 0:
        return fn(col)
    return F.transform(col, lambda x: _through_arrays(x, depth - 1, fn))


def _keeps_any(dtype: DataType, subtree: dict | None) -> bool:
    if subtree is None:
        return True
    _, struct = _element_struct(dtype)
    if struct is None:
        return False
    return any(f.name in subtree and _keeps_any(f.dataType, subtree[f.name])
               for f in struct.fields)


def _keep(col: Column, dtype: DataType, subtree: dict | None) -> Column:
    if subtree is None:
        return col
    depth, struct = _element_struct(dtype)
    kept = [f for f in struct.fields
            if f.name in subtree and _keeps_any(f.dataType, subtree[f.name])]

    def rebuild(c: Column) -> Column:
        members = [_keep(c.getField(f.name), f.dataType, subtree[f.name]).alias(f.name)
                   for f in kept]
        return F.when(c.isNull(), F.lit(None)).otherwise(F.struct(*members))

    return _through_arrays(col, depth, rebuild)


def _drops_all(dtype: DataType, subtree: dict | None) -> bool:
    if subtree is None:
        return True
    _, struct = _element_struct(dtype)
    if struct is None:
        return False
    return all(f.name in subtree and _drops_all(f.dataType, subtree[f.name])
               for f in struct.fields)


def _drop(col: Column, dtype: DataType, subtree: dict) -> Column:
    """The column with the subtree's leaves removed (something must remain)."""
    depth, struct = _element_struct(dtype)
    if struct is None:
        return col
    remaining = [f for f in struct.fields
                 if not (f.name in subtree and _drops_all(f.dataType, subtree[f.name]))]

    def rebuild(c: Column) -> Column:
        members = []
        for f in remaining:
            child = c.getField(f.name)
            if f.name in subtree:
                child = _drop(child, f.dataType, subtree[f.name])
            members.append(child.alias(f.name))
        return F.when(c.isNull(), F.lit(None)).otherwise(F.struct(*members))

    return _through_arrays(col, depth, rebuild)


def select_paths(df: DataFrame, paths: list[str] | str) -> DataFrame:
    """Keep only the given paths; parents are rebuilt in input order.

    Unknown paths are ignored, since records need not share fields.  A null
    parent stays null and arrays keep their length and order.
    """
    if isinstance(paths, str):
        paths = [paths]
    tree = _tree(paths)
    cols = []
    for f in df.schema.fields:
        if f.name in tree and _keeps_any(f.dataType, tree[f.name]):
            cols.append(_keep(F.col(quote(f.name)), f.dataType, tree[f.name]).alias(f.name))
    return df.select(*cols)


def drop_columns(df: DataFrame, paths: list[str] | str) -> list[tuple[str, Column]]:
    """(name, column) pairs of ``df`` with the given paths removed."""
    if isinstance(paths, str):
        paths = [paths]
    tree = _tree(paths)
    cols = []
    for f in df.schema.fields:
        if f.name not in tree:
            cols.append((f.name, F.col(quote(f.name))))
        elif not _drops_all(f.dataType, tree[f.name]):
            cols.append((f.name, _drop(F.col(quote(f.name)), f.dataType, tree[f.name])))
    return cols


def drop_paths(df: DataFrame, paths: list[str] | str) -> DataFrame:
    """Remove the given paths, also inside arrays of structs (not inside maps).

    A struct that loses its last field is dropped with it.
    """
    return df.select(*[col.alias(name) for name, col in drop_columns(df, paths)])


def resolve_path(schema: StructType, path: str, case_sensitive: bool = True) -> list[str] | None:
    """The path's names as spelled in the schema, or None when it is absent.

    Without case sensitivity an ambiguous match raises.
    """
    names = parse_path(path)
    dtype: DataType = schema
    resolved = []
    for name in names:
        while isinstance(dtype, ArrayType):
            dtype = dtype.elementType
        if not isinstance(dtype, StructType):
            return None
        if case_sensitive:
            match = [f for f in dtype.fields if f.name == name]
        else:
            match = [f for f in dtype.fields if f.name.lower() == name.lower()]
            exact = [f for f in match if f.name == name]
            if len(match) > 1 and len(exact) == 1:
                match = exact
        if not match:
            return None
        if len(match) > 1:
            raise ValueError(f"path {path!r} matches several fields: {[f.name for f in match]}")
        resolved.append(match[0].name)
        dtype = match[0].dataType
    return resolved


def path_type(schema: StructType, names: list[str]) -> DataType:
    """The data type at a resolved path of struct field names."""
    dtype: DataType = schema
    for name in names:
        while isinstance(dtype, ArrayType):
            dtype = dtype.elementType
        dtype = dtype[name].dataType
    return dtype


def path_column(names: list[str]) -> Column:
    """A column for a resolved path of struct field names."""
    col = F.col(quote(names[0]))
    for name in names[1:]:
        col = col.getField(name)
    return col


def nest_columns(targets: list[tuple[str, Column]]) -> list[Column]:
    """Build top-level columns from (dotted target path, value) pairs.

    Targets sharing a parent are grouped into one struct, in first-seen order.
    """
    tree: dict = {}
    for target, value in targets:
        parts = parse_path(target)
        node = tree
        for part in parts[:-1]:
            node = node.setdefault(part, {})
        node[parts[-1]] = value

    def build(node) -> Column:
        if isinstance(node, dict):
            return F.struct(*[build(v).alias(k) for k, v in node.items()])
        return node

    return [build(v).alias(k) for k, v in tree.items()]
