"""Column functions over arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def replace_array_element(array: Column, replacement: Column, index: int | Column) -> Column:
    """The array with the element at 0-based ``index`` replaced.

    An index outside the array changes nothing; a null array stays null.
    """
    idx = index if isinstance(index, Column) else F.lit(index)
    return F.transform(array, lambda x, i: F.when(i == idx, replacement).otherwise(x))


def explode_with_index(array: Column) -> list[Column]:
    """Generator columns ``index`` (0-based int) and ``val``: one row per element.

    Null and empty arrays give no rows.  Use inside ``select``.
    """
    return [F.posexplode(array).alias("index", "val")]
