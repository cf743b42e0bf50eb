"""Strict backward as-of lookup.

For each left row, find the right row with the greatest ordering value strictly below the left
row's, among right rows with equal keys ("the previous recorded step"). A plain ``lag`` is wrong
here: left and right are different tables, and a left row may have no right row of its own.

Plan: left and right rows are dealt out by key once, and one window per key, ordered by the ordering value, gives
each left row the greatest right record before it. Left rows pass through with all their columns, so nothing is joined.

A key with very many rows would put them all into one task. A small counting job first finds keys with more than
``hot_rows`` rows (usually none, and then the plan is as above). If there are any, the lookup takes three steps:

1. *Points.* Right rows become one record per (keys, order) (the struct maximum of
   ``(order, values...)``) and left rows become their distinct (keys, order) points, in one
   aggregation. Its map-side partial aggregation combines copies and repeated rows before the
   shuffle, so a group of copies holding a large share of a table never reaches one task.
2. *Lookup.* One window per key over the points, ordered by the ordering value with the frame
   ``RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING``, takes the maximum record: the right row
   with the greatest earlier order (ties between differing rows broken by the values, so the result
   is deterministic; a NULL value recorded on that row stays NULL). The same pass gives the record
   at the point itself.
3. *Join back.* Left rows are joined to their point's lookup on (keys, order). The lookup side has
   one row per point, so every left row is returned exactly once; a point shared by very many left
   rows is a skewed join key that adaptive execution splits across tasks.

Hot keys: a key with more than ``hot_rows`` distinct ordering values would still put all its points into one
window task. Such a key is cut at approximate quantiles of its ordering values
into at least ``ceil(points / hot_rows)`` ranges of similar size; each range is windowed on its own, and a
point whose range holds no earlier record takes the maximum over the earlier ranges of its key,
computed on a table with one row per range. A range is a function of the ordering value, so the
split is exact.

Left and right rows with a NULL key or NULL order never match, as in SQL equality.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.operators.joins import shuffled

# Distinct ordering values per key above which a key's window is split into ranges. A window
# partition of this size is processed comfortably by one task (the window buffer spills to disk).
HOT_ROWS = 4_000_000

# Relative rank error of the quantiles that cut a hot key into ranges (``percentile_approx``).
QUANTILE_ACCURACY = 10_000

# Plans with their input files in which no key has too many rows.
_cleared: set[tuple] = set()


def _all_not_null(cols: Sequence[str]):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def _points(left: DataFrame, right: DataFrame, keys: list[str], order: str, values: Sequence[str]) -> DataFrame:
    """One row per (keys, order): the greatest right record there and whether a left row is there."""
    rec = F.struct(F.col(order).alias(order), *[F.col(v).alias(v) for v in values])
    valid = _all_not_null([*keys, order])
    r = right.filter(valid).select(*keys, order, rec.alias("_rec"), F.lit(False).alias("_left"))
    rec_type = r.schema["_rec"].dataType
    lt = left.filter(valid).select(*keys, order, F.lit(None).cast(rec_type).alias("_rec"), F.lit(True).alias("_left"))
    return lt.unionByName(r).groupBy(*keys, order).agg(
        F.max("_rec").alias("_rec"), F.max("_left").alias("_left"))


def backward_asof(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    order: str,
    values: Sequence[str] = (),
    *,
    out: str = "asof",
    same: str | None = None,
    hot_rows: int = HOT_ROWS,
) -> DataFrame:
    """``left`` with a struct column ``out`` = (order, *values) of the matching right row, or NULL.

    ``left`` and ``right`` must both have the ``keys`` columns and the ``order`` column; ``values``
    are right columns to carry. With ``same``, a second struct column of that name holds the right
    row at exactly the left row's order value (from the same window, no extra shuffle). Every left
    row is returned exactly once, with its columns in the order keys, order, other left columns.
    """
    keys = list(keys)
    extra = [c for c in left.columns if c not in keys and c != order]
    if not _crowded(left, right, keys, order, hot_rows):
        return _in_place(left, right, keys, order, values, out, same).select(
            *keys, order, *extra, out, *([same] if same else []))

    pts = _points(left, right, keys, order, values)
    hot_found = _hot_keys(left, right, pts, keys, order, hot_rows)

    if not hot_found:
        w = Window.partitionBy(*keys).orderBy(order)
        look = pts.withColumn("_prev", F.max("_rec").over(w.rangeBetween(Window.unboundedPreceding, -1)))
    else:
        look = _split_lookup(pts, keys, order, hot_found, hot_rows)

    cols = [F.col("_prev").alias(out)] + ([F.col("_rec").alias(same)] if same else [])
    look = look.filter(F.col("_left")).select(*keys, order, *cols)
    return left.join(shuffled(look), [*keys, order], "left").select(*keys, order, *extra, out, *([same] if same else []))


def _in_place(left: DataFrame, right: DataFrame, keys: list[str], order: str, values: Sequence[str], out: str, same: str | None):
    """The lookup by one window over left and right rows together, for keys that fit a task."""
    rec = F.struct(F.col(order).alias(order), *[F.col(v).alias(v) for v in values])
    r = right.filter(_all_not_null([*keys, order])).select(*keys, order, rec.alias("_rec"))
    rows = left.withColumn("_left", F.lit(True)).unionByName(r, allowMissingColumns=True)
    w = Window.partitionBy(*keys).orderBy(order)
    found = {out: F.max("_rec").over(w.rangeBetween(Window.unboundedPreceding, -1))}
    if same:
        found[same] = F.max("_rec").over(w.rangeBetween(Window.currentRow, Window.currentRow))
    return rows.withColumns(found).filter("_left")


def _crowded(left: DataFrame, right: DataFrame, keys: list[str], order: str, hot_rows: int):
    """Keys with more than ``hot_rows`` rows on both sides together (usually none).

    Only key columns are counted, in one shuffle of map-side partial counts. The result holds at most
    (rows / hot_rows) keys, so collecting it is bounded by construction. That there are none is remembered
    per plan and set of input files.
    """
    rows = left.select(*keys).unionByName(right.filter(_all_not_null([*keys, order])).select(*keys))
    files = tuple(sorted(rows.inputFiles()))
    seen = (rows.semanticHash(), files, hot_rows)
    if files and seen in _cleared:
        return []
    found = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > F.lit(hot_rows)).drop("_n").collect()
    if files and not found:
        _cleared.add(seen)
    return found


def _hot_keys(left: DataFrame, right: DataFrame, pts: DataFrame, keys: list[str], order: str, hot_rows: int):
    """Keys with more than ``hot_rows`` points, with their point counts (usually none).

    Rows per key bound the points per key from above, so only crowded keys are counted exactly over their points.
    """
    candidates = _crowded(left, right, keys, order, hot_rows)
    if not candidates:
        return []
    cand = pts.sparkSession.createDataFrame(candidates, T.StructType([T.StructField(k, pts.schema[k].dataType) for k in keys]))
    return (
        pts.join(F.broadcast(cand), keys, "left_semi")
        .groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > F.lit(hot_rows))
        .collect()
    )


def _split_lookup(pts: DataFrame, keys: list[str], order: str, hot_found, hot_rows: int) -> DataFrame:
    """The lookup with hot keys cut into ranges at approximate quantiles of their ordering values."""
    spark = pts.sparkSession
    key_fields = [pts.schema[k] for k in keys]
    nb = {tuple(row[k] for k in keys): -(-int(row["_n"]) // hot_rows) for row in hot_found}
    hot = spark.createDataFrame(list(nb), T.StructType(key_fields))
    # Cut points: quantiles at i / m, i = 1..m-1, for m the most ranges any hot key needs (every
    # hot key is cut as finely; ranges only get smaller). One row per hot key with at most m values,
    # computed over the hot keys only, so the table is small by construction.
    most = max(nb.values())
    fractions = [i / most for i in range(1, most)] or [0.5]
    cuts = (
        pts.join(F.broadcast(hot), keys)
        .groupBy(*keys)
        .agg(F.array_distinct(F.percentile_approx(order, fractions, QUANTILE_ACCURACY)).alias("_cuts"))
    )
    # A point's range is the number of cut points at or below its ordering value.
    u = pts.join(F.broadcast(cuts), keys, "left").withColumn(
        "_blk", F.when(F.col("_cuts").isNull(), F.lit(0)).otherwise(
            F.size(F.filter("_cuts", lambda c: c <= F.col(order))))).drop("_cuts")

    w = Window.partitionBy(*keys, "_blk").orderBy(order)
    local = u.withColumn("_local", F.max("_rec").over(w.rangeBetween(Window.unboundedPreceding, -1)))

    # Carry across the ranges of hot keys: one row per (hot key, range).
    blocks = (
        u.join(F.broadcast(hot), keys, "left_semi")
        .groupBy(*keys, "_blk").agg(F.max("_rec").alias("_bmax"))
    )
    wc = Window.partitionBy(*keys).orderBy("_blk").rangeBetween(Window.unboundedPreceding, -1)
    carry = blocks.select(*keys, "_blk", F.max("_bmax").over(wc).alias("_carry"))
    res = local.join(F.broadcast(carry), [*keys, "_blk"], "left")
    return res.withColumn("_prev", F.coalesce("_local", "_carry"))
