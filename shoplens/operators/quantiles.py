"""Exact quantiles per group, however many rows a group has.

Sorting a group to find its median puts the whole group into one task. Here an approximate summary per group
first gives two values that certainly enclose each quantile. Everything below them is only counted, and just the
few rows between them are put in order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Values of the summaries; an enclosed stretch holds about a thousandth of a group's rows.
ACCURACY = 10_000


def exact_quantiles(rows: DataFrame, keys: Sequence[str], value: str, shares: Mapping[str, float], accuracy: int = ACCURACY,
                    count: str | None = None) -> DataFrame:
    """``keys``, and per name in ``shares`` the smallest ``value`` that at least that share of the group's don't exceed.

    A share of 1 gives the greatest value. With ``count``, a column of that name holds the number of values.

    NULL values don't matter, and groups without any have no row. NULL keys are groups like others. ``rows`` is read twice.
    """
    rows = rows.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_v"))
    margin = 4 / accuracy  # the summaries are off by 1 / accuracy of the rows at most

    def near(share: float):
        return F.percentile_approx("_v", F.lit(min(max(share, 0.0), 1.0)), accuracy)

    def edges(share: float):
        low = near(share - margin) if share > margin else F.min("_v")
        high = near(share + margin) if share + margin < 1 else F.max("_v")
        return F.struct(low.alias("low"), high.alias("high"), F.ceil(F.lit(share) * F.count("_v")).alias("place"), F.count("_v").alias("all"))

    found = rows.groupBy(*keys).agg(F.array(*map(edges, shares.values())).alias("_edges"))
    same = [F.col(f"r.{k}").eqNullSafe(F.col(f"e.{k}")) for k in keys]
    placed = rows.alias("r").join(found.alias("e"), same or F.lit(True)).select("r.*", F.posexplode("_edges").alias("_q", "_e"))
    # NULL stands for all values below the enclosed ones
    placed = placed.where("_v <= _e.high").withColumn("_v", F.expr("if(_v < _e.low, null, _v)"))
    counted = placed.groupBy(*keys, "_q", "_v").agg(F.count("*").alias("_n"), F.first("_e.place").alias("_place"), F.first("_e.all").alias("_all"))
    up_to = F.sum("_n").over(Window.partitionBy(*keys, "_q").orderBy(F.asc_nulls_first("_v")))
    reached = counted.withColumn("_up_to", up_to).where("_up_to >= greatest(_place, 1)")
    counts = [F.first("_all").alias(count)] if count else []
    return reached.groupBy(*keys).agg(*counts, *[F.min(F.when(F.col("_q") == q, F.col("_v"))).alias(name) for q, name in enumerate(shares)])
