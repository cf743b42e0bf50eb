"""Number parsing, decimal casts and guarded ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEC = "decimal(18,2)"

# A decimal number written as text: optional sign, digits with an optional point, optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_decimal_text(c: Column | str) -> Column:
    """True when the text, after trimming surrounding spaces, is a decimal number."""
    return F.trim(_c(c)).rlike(DECIMAL_TEXT)


def lenient_decimal(c: Column | str, dtype: str = DEC) -> Column:
    """Hours text read leniently: a number gives its value (half up), other text 0, NULL stays NULL."""
    c = _c(c)
    return (
        F.when(c.isNull(), F.lit(None).cast(dtype))
        .when(is_decimal_text(c), F.coalesce(F.trim(c).try_cast(dtype), F.lit(0).cast(dtype)))
        .otherwise(F.lit(0).cast(dtype))
    )


def strict_decimal(c: Column | str, dtype: str = DEC, what: str = "value") -> Column:
    """Text read strictly: NULL gives 0, a number its value, any other text fails the job."""
    c = _c(c)
    return (
        F.when(c.isNull(), F.lit(0).cast(dtype))
        .when(is_decimal_text(c), F.trim(c).cast(dtype))
        .otherwise(F.raise_error(F.concat(F.lit(f"{what} is not a number: '"), c, F.lit("'"))).cast(dtype))
    )


def pct_of(diff: Column, base: Column) -> Column:
    """``diff / base * 100`` as double; NULL when the base is 0 or NULL (never a division error)."""
    return F.when(base != 0, diff.cast("double") / base.cast("double") * F.lit(100.0))


def loss_pct(fed: Column, std: Column) -> Column:
    """Loss percentage ``(fed - std) * 100 / std`` rounded half up to 2 places.

    0 when either side is NULL, the standard is 0 or below 0.001 (a tiny standard would give a
    meaningless huge rate).
    """
    guard = fed.isNull() | std.isNull() | (std == 0) | (std < F.lit(0.001).cast("decimal(18,4)"))
    raw = F.try_divide((fed - std) * F.lit(100), std)
    return F.when(guard, F.lit(0).cast(DEC)).otherwise(raw.cast(DEC))


def guarded_diff(fed: Column, std: Column) -> Column:
    """``fed - std`` rounded to 2 places; 0 when either side is NULL or the standard is 0."""
    guard = fed.isNull() | std.isNull() | (std == 0)
    return F.when(guard, F.lit(0).cast(DEC)).otherwise((fed - std).cast(DEC))
