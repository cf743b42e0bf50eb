"""NULL handling: the load-time NULL policy and the reports' NULL-as-default helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def zero_if_null(c: Column | str, dtype: str = "decimal(18,2)") -> Column:
    """``ISNULL(x, 0)`` keeping x's type."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c, F.lit(0).cast(dtype)).cast(dtype)


def blank_if_null(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c, F.lit(""))


def normalize_nulls(df: DataFrame) -> DataFrame:
    """Load-time NULL policy applied before a report is written to its target.

    Integer, decimal and floating columns: NULL becomes 0 of the column's type. Text columns: NULL
    becomes ''. Timestamps, dates, booleans and every other type keep NULL. Column order, names and
    types are unchanged, and applying it twice equals applying it once.
    """
    out = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.NumericType):
            c = F.coalesce(c, F.lit(0).cast(f.dataType))
        elif isinstance(f.dataType, T.StringType):
            c = F.coalesce(c, F.lit(""))
        out.append(c.alias(f.name))
    return df.select(*out)


def null_cells(df: DataFrame) -> Column:
    """One aggregate expression: the number of NULL (row, column) cells of ``df``."""
    if not df.columns:
        return F.lit(0).cast("bigint")
    parts = [F.count_if(F.col(f"`{n}`").isNull()) for n in df.columns]
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return total.cast("bigint")
