"""Vectorised Python column functions.

Row functions that only Python can express run as pandas UDFs: values cross
into Python in Arrow batches and the function works on a whole batch.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import functions as F


def vectorized(fn: Callable[[object], object], return_type: str):
    """A column function applying ``fn`` to every value, in Arrow batches.

    ``fn`` takes one value and returns one value; nulls are passed through
    without calling it.
    """
    @F.pandas_udf(return_type)
    def apply(values: pd.Series) -> pd.Series:
        return values.map(lambda v: None if v is None or (isinstance(v, float) and v != v) else fn(v))

    return apply
