"""Dashboard selection predicates."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def in_selection(c, values) -> Column:
    """True when the column's value is one of `values`.

    `values` None means no filter (always true, nulls included); an empty list
    keeps nothing. Comparison is exact text and a null value is in no list.
    """
    c = F.col(c) if isinstance(c, str) else c
    if values is None:
        return F.lit(True)
    values = list(values)
    if not values:
        return F.lit(False)
    return F.coalesce(c.isin(values), F.lit(False))


def in_array(c, array_col) -> Column:
    """Per-row form of in_selection where the chosen values sit in an array column.

    A null array means no filter, an empty array keeps nothing, and a null
    value is in no array.
    """
    c = F.col(c) if isinstance(c, str) else c
    arr = F.col(array_col) if isinstance(array_col, str) else array_col
    return F.when(arr.isNull(), F.lit(True)).otherwise(F.coalesce(F.array_contains(arr, c), F.lit(False)))
