"""Defect Pareto per station: which defect (NG) codes make up a station's defect quantity.

For every (plant, station, NG code): the defect quantity and number of defect bookings, the code's
rank within its station by quantity, its share of the station's quantity and the running share of
the codes ranked above it and itself. The station is the routing step's operation mapped to its
station group in the order's plant (the operation itself when it has no group), as in the time
variance report. A defect booked more than once (same id, same content) is one defect. Defects
whose step is not in the routing, or whose order is unknown, stay in the result under a NULL
station or plant.

Plan: repeated bookings are removed by a hash distinct (map-side partial, so a large group of
copies collapses before the shuffle), then joined to the step's operation (distinct routing
steps), the order's plant and the operation master (size-checked broadcast), and summed per
(plant, station, code) with partial aggregation. Only that aggregate, whose rows per station are
bounded by the number of codes, is windowed per station for rank and shares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.operators.joins import broadcast_if_small
from shoplens.sources.tables import TableSource

DEC = "decimal(18,2)"
_FIELDS = ("run_card", "router", "step_id", "ng_code", "qty")


def one_row_per_defect(defects: DataFrame) -> DataFrame:
    """Defects with repeated bookings (same id, same content) collapsed to one row.

    Rows without an id cannot be told apart from other bookings and are all kept.
    """
    with_id = defects.filter(F.col("ng_id").isNotNull()).select("ng_id", *_FIELDS).distinct()
    return with_id.unionByName(defects.filter(F.col("ng_id").isNull()).select("ng_id", *_FIELDS))


def station_defects(wo: DataFrame, rs: DataFrame, ops: DataFrame, defects: DataFrame) -> DataFrame:
    """Defect rows with plant and station_key."""
    d = one_row_per_defect(defects)
    steps = rs.select(F.col("router").alias("s_router"), F.col("step_id").alias("s_step"), "operation").groupBy(
        "s_router", "s_step").agg(F.min("operation").alias("operation"))  # revisions may differ; one operation per step
    orders = wo.select(F.col("manufacturing_od").alias("o_order"), F.col("plant"))
    op = broadcast_if_small(ops.select(F.col("operation").alias("m_operation"), F.col("plant").alias("m_plant"),
                                       F.col("sap_operation_gp").alias("m_gp")))
    j = d.join(steps, (d.router == steps.s_router) & (d.step_id == steps.s_step), "left")
    j = j.join(orders, j.run_card == orders.o_order, "left")
    j = j.join(op, (j.operation == op.m_operation) & (j.plant == op.m_plant), "left")
    return j.select("ng_id", "plant", F.coalesce(F.col("m_gp"), F.col("operation")).alias("station_key"),
                    "ng_code", "qty")


def pareto(rows: DataFrame) -> DataFrame:
    """Quantity, bookings, rank, share and running share per (plant, station, code)."""
    g = rows.groupBy("plant", "station_key", "ng_code").agg(
        F.sum("qty").cast(DEC).alias("defect_qty"), F.count(F.lit(1)).alias("defect_rows"))
    station = Window.partitionBy("plant", "station_key")
    ranked = station.orderBy(F.col("defect_qty").desc_nulls_last(), F.col("ng_code").asc_nulls_last())
    total = F.sum("defect_qty").over(station)
    running = F.sum("defect_qty").over(ranked.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    share = F.when(total != 0, F.col("defect_qty").cast("double") / total.cast("double") * F.lit(100.0))
    return g.select(
        "plant", "station_key", "ng_code", "defect_qty", "defect_rows",
        F.row_number().over(ranked).alias("code_rank"),
        share.alias("share_pct"),
        F.when(total != 0, running.cast("double") / total.cast("double") * F.lit(100.0)).alias("cumulative_pct"),
    )


def defect_pareto(spark: SparkSession, source) -> DataFrame:
    s = source if isinstance(source, TableSource) else TableSource(spark, source)
    return pareto(station_defects(s.read("work_orders"), s.read("router_steps"), s.read("operations"),
                                  s.read("defect_records")))


# -- SQL form (DuckDB dialect) ---------------------------------------------------------------------

DEFECT_PARETO_SQL = """
WITH d AS (
  SELECT DISTINCT ng_id, run_card, router, step_id, ng_code, qty FROM defect_records WHERE ng_id IS NOT NULL
  UNION ALL
  SELECT ng_id, run_card, router, step_id, ng_code, qty FROM defect_records WHERE ng_id IS NULL
),
s AS (
  SELECT wo.plant, COALESCE(o.sap_operation_gp, rs.operation) AS station_key, d.ng_code, d.qty
  FROM d
  LEFT JOIN (SELECT router, step_id, MIN(operation) AS operation FROM router_steps GROUP BY ALL) rs
         ON d.router = rs.router AND d.step_id = rs.step_id
  LEFT JOIN work_orders wo ON d.run_card = wo.manufacturing_od
  LEFT JOIN operations o ON rs.operation = o.operation AND wo.plant = o.plant
),
g AS (
  SELECT plant, station_key, ng_code, CAST(SUM(qty) AS DECIMAL(18,2)) AS defect_qty, COUNT(*) AS defect_rows
  FROM s GROUP BY plant, station_key, ng_code
)
SELECT plant, station_key, ng_code, defect_qty, defect_rows,
       ROW_NUMBER() OVER w AS code_rank,
       CASE WHEN SUM(defect_qty) OVER p != 0
            THEN CAST(defect_qty AS DOUBLE) / CAST(SUM(defect_qty) OVER p AS DOUBLE) * 100 END AS share_pct,
       CASE WHEN SUM(defect_qty) OVER p != 0
            THEN CAST(SUM(defect_qty) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
                 / CAST(SUM(defect_qty) OVER p AS DOUBLE) * 100 END AS cumulative_pct
FROM g
WINDOW p AS (PARTITION BY plant, station_key),
       w AS (PARTITION BY plant, station_key ORDER BY defect_qty DESC NULLS LAST, ng_code ASC NULLS LAST)
"""
