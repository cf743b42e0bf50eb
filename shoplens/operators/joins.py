"""Joins with a size-checked broadcast.

Dimension tables (operations, devices, code tables) are small, but their size is a property of the
data, not of the code. ``broadcast_if_small`` proves the bound before hinting: it counts at most
``max_rows + 1`` rows (a cheap job that stops early) and their bytes, and broadcasts only when the
table fits both bounds.
Beyond the bound both sides are shuffled.

``shuffled`` says the same of a table that grows with the business, such as orders and their steps.
Spark takes a table's size from its compressed files and the columns read. Repetitive columns are many
times larger in memory, so that Spark would broadcast millions of rows, which the driver has to hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension broadcast by hint: rows of a few short text columns, a few MB at most.
DIM_MAX_ROWS = 200_000
# Few rows can still be large: the most bytes of a broadcast dimension, measured as JSON text.
DIM_MAX_BYTES = 64 << 20

_checked: dict[tuple, bool] = {}


def shuffled(df: DataFrame) -> DataFrame:
    """``df`` for a join that shuffles both sides and sorts them, whatever size Spark takes it for."""
    return df.hint("merge")


def broadcast_if_small(df: DataFrame, max_rows: int = DIM_MAX_ROWS, max_bytes: int = DIM_MAX_BYTES) -> DataFrame:
    """``df`` with a broadcast hint when it holds at most ``max_rows`` rows and ``max_bytes``, else ``shuffled``.

    The outcome is remembered per plan and set of input files, so a dimension used by several
    joins of one run is counted once. A table without files (JDBC) can grow unseen and is counted each time.
    """
    try:
        files = tuple(sorted(df.inputFiles()))
        key = (df.semanticHash(), files, max_rows, max_bytes) if files else None
    except Exception:
        key = None
    small = _checked.get(key) if key is not None else None
    if small is None:
        size = F.coalesce(F.sum(F.octet_length(F.to_json(F.struct("*")))), F.lit(0))
        rows, width = df.limit(max_rows + 1).agg(F.count(F.lit(1)), size).first()
        small = rows <= max_rows and width <= max_bytes
        if key is not None:
            _checked[key] = small
    return F.broadcast(df) if small else shuffled(df)
