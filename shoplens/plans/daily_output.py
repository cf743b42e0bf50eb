"""Daily output report: one row per work order and routing step.

Each step carries its status and good quantity from its own progress record, the good and defect
quantities at the previous *recorded* step (a strict backward as-of lookup: routing steps without a
record are skipped over), the defects booked at the step, and good and bad batch quantities.

Plan: the source report uses nested correlated subqueries; here every lookup is a pre-aggregated or
as-of table joined on the step key:

* defect and batch quantities are summed per (order, router, step) and (order, step) with map-side
  partial aggregation, so repeated rows and hot orders are combined before any shuffle;
* the previous recorded step is found by ``backward_asof`` (one window over steps and records
  per routing, hot routings split into ranges), once with the order's plant and once without, as
  the source report does;
* defect quantities are joined to the narrow records first, so that lookup brings those of the previous recorded step;
* the operation master is joined by a size-checked broadcast on the operation code alone, which
  repeats a row when a code exists in several plants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions import codes
from shoplens.functions.dates import as_text
from shoplens.operators.asof import backward_asof
from shoplens.operators.joins import broadcast_if_small, shuffled
from shoplens.sources.tables import TableSource

DEC = "decimal(18,2)"
GOOD, BAD = 1, 2


def _src(spark, source) -> TableSource:
    return source if isinstance(source, TableSource) else TableSource(spark, source)


def order_steps(wo: DataFrame, rs: DataFrame) -> DataFrame:
    """Routing steps of work orders: (run_card, plant, router, revision, step_id, operation)."""
    o = wo.select(F.col("manufacturing_od").alias("run_card"), "plant")
    return o.join(shuffled(rs), o.run_card == rs.router, "inner").select(
        "run_card", "plant", "router", "revision", "step_id", "operation")


def defect_sums(defects: DataFrame) -> DataFrame:
    return defects.groupBy("run_card", "router", "step_id").agg(F.sum("qty").cast(DEC).alias("defect_qty"))


def batch_sums(batches: DataFrame) -> DataFrame:
    return batches.groupBy("run_card", "step_id").agg(
        F.sum(F.when(F.col("status") == GOOD, F.col("in_qty"))).cast(DEC).alias("good_batch_qty"),
        F.sum(F.when(F.col("status") == BAD, F.col("in_qty"))).cast(DEC).alias("bad_batch_qty"),
    )


def prev_good(steps: DataFrame, records: DataFrame, own: bool = False) -> DataFrame:
    """Adds prev_step_id and prev_good_qty: the record at the greatest earlier step, same plant.

    With ``own``, also the step's own record (step_status, good_qty) from the same window.
    """
    keys = ["run_card", "router", "revision", "plant"]
    r = records.select(*keys, "step_id", "qty_completed", "done")
    a = backward_asof(steps, r, keys, "step_id", ["qty_completed", "done"], out="_pg",
                      same="_own" if own else None)
    a = a.withColumn("prev_step_id", F.col("_pg.step_id")).withColumn("prev_good_qty", F.col("_pg.qty_completed"))
    if own:
        a = a.withColumn("step_status", codes.decode(F.col("_own.done"), codes.STEP_DONE)).withColumn(
            "good_qty", F.col("_own.qty_completed")).drop("_own")
    return a.drop("_pg")


def prev_defect(steps: DataFrame, records: DataFrame, defects: DataFrame) -> DataFrame:
    """Adds prev_step_id and prev_defect_qty: defects at the greatest earlier recorded step, any plant."""
    keys = ["run_card", "router", "revision"]
    step = ["run_card", "router", "step_id"]
    r = records.select(*keys, "step_id").join(shuffled(defect_sums(defects)), step, "left")
    a = backward_asof(steps, r, keys, "step_id", ["defect_qty"], out="_pd")
    return a.withColumn("prev_step_id", F.col("_pd.step_id")).withColumn("prev_defect_qty", F.col("_pd.defect_qty")).drop("_pd")


def current_defect(steps: DataFrame, defects: DataFrame) -> DataFrame:
    d = defect_sums(defects)
    return steps.join(shuffled(d), ["run_card", "router", "step_id"], "left")


def step_batches(steps: DataFrame, batches: DataFrame) -> DataFrame:
    return steps.join(shuffled(batch_sums(batches)), ["run_card", "step_id"], "left")


def step_values(wo: DataFrame, rs: DataFrame, records: DataFrame, defects: DataFrame, batches: DataFrame) -> DataFrame:
    """Every value of the daily output report that belongs to one order's routing step."""
    steps = order_steps(wo, rs)
    s = prev_good(steps, records, own=True)
    s = prev_defect(s.withColumnRenamed("prev_step_id", "prev_good_step_id"), records, defects)
    s = current_defect(s, defects)
    return step_batches(s, batches)


def daily_output(wo, rs, ops, records, defects, batches) -> DataFrame:
    """The daily output report."""
    mn = wo.filter(F.col("material").isNotNull())
    sv = step_values(mn, rs, records, defects, batches).select(
        F.col("run_card").alias("s_order"), "revision", "step_id", "operation", "step_status",
        "prev_good_qty", "prev_defect_qty", "good_qty", "defect_qty", "good_batch_qty", "bad_batch_qty")
    op = broadcast_if_small(ops.select(F.col("operation").alias("o_operation"), F.col("description").alias("o_desc"),
                                       F.col("sap_operation_gp").alias("o_gp")))
    # labels and texts of an order are worked out once, not for each of its steps
    orders = mn.select(
        F.col("manufacturing_od").alias("order_no"), "material", "material_desc",
        codes.decode("mo_type", codes.ORDER_TYPE).alias("order_type"),
        codes.decode("type_sub_class", codes.ORDER_SUBCLASS).alias("order_subclass"),
        F.col("qty").alias("planned_qty"),
        (F.col("qty") - F.col("qty_done")).cast(DEC).alias("open_qty"),
        F.col("planned_s_date").alias("planned_start"), F.col("planned_c_date").alias("planned_end"),
        as_text("actual_s_date").alias("actual_start"), as_text("actual_c_date").alias("actual_end"),
        codes.decode("sap_ord_status", codes.ERP_STATUS).alias("erp_status"),
        codes.decode("shop_ord_status", codes.SHOP_STATUS).alias("shop_status"), F.col("qty_done").alias("done_qty"))
    j = orders.join(shuffled(sv), orders.order_no == sv.s_order, "left")
    j = j.join(op, j.operation == op.o_operation, "left")
    return j.select(
        *[c for c in orders.columns if c != "done_qty"],
        F.col("o_gp").alias("station_code"),
        codes.decode("o_gp", codes.STATION_OUTPUT).alias("station_name"),
        F.col("operation").alias("mes_station_code"),
        F.col("o_desc").alias("mes_station_name"),
        "step_id", "step_status", "prev_good_qty", "prev_defect_qty", "good_qty", "defect_qty",
        "done_qty", "good_batch_qty", "bad_batch_qty",
    )


# -- jobs ------------------------------------------------------------------------------------------

def report_daily_output(spark: SparkSession, source) -> DataFrame:
    s = _src(spark, source)
    return daily_output(s.read("work_orders"), s.read("router_steps"), s.read("operations"),
                        s.read("step_records"), s.read("defect_records"), s.read("batch_records"))


def prev_step_good(spark: SparkSession, source) -> DataFrame:
    s = _src(spark, source)
    steps = order_steps(s.read("work_orders"), s.read("router_steps"))
    return prev_good(steps, s.read("step_records")).select(
        F.col("run_card").alias("order_no"), "revision", "step_id", "prev_step_id", "prev_good_qty")


def prev_step_defect(spark: SparkSession, source) -> DataFrame:
    s = _src(spark, source)
    steps = order_steps(s.read("work_orders"), s.read("router_steps"))
    return prev_defect(steps, s.read("step_records"), s.read("defect_records")).select(
        F.col("run_card").alias("order_no"), "revision", "step_id", "prev_step_id", "prev_defect_qty")


def current_step_defect(spark: SparkSession, source) -> DataFrame:
    s = _src(spark, source)
    steps = order_steps(s.read("work_orders"), s.read("router_steps"))
    return current_defect(steps, s.read("defect_records")).select(
        F.col("run_card").alias("order_no"), "revision", "step_id", "defect_qty")


def batch_qty_by_status(spark: SparkSession, source) -> DataFrame:
    s = _src(spark, source)
    steps = order_steps(s.read("work_orders"), s.read("router_steps"))
    return step_batches(steps, s.read("batch_records")).select(
        F.col("run_card").alias("order_no"), "revision", "step_id", "good_batch_qty", "bad_batch_qty")
