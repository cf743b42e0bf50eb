"""How orders move through the stations: lead times, queues and defect rates out of the ordinary.

A station is an operation in a plant. Progress records are tied to it through the routing step they belong to;
records without a time or of steps that the routing lacks are left out. Steps of one order are compared with
windows over that order's few records; what is then put in order per station are daily sums, never records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.dates import day_boundaries, hours_between
from shoplens.operators.joins import broadcast_if_small
from shoplens.operators.quantiles import exact_quantiles
from shoplens.sources.tables import TableSource

DEC = "decimal(18,2)"
STEP = ["router", "revision", "step_id"]
ORDER = ["plant", "run_card", "router", "revision"]


def _src(spark: SparkSession, source) -> TableSource:
    return source if isinstance(source, TableSource) else TableSource(spark, source)


def _routing(steps: DataFrame) -> DataFrame:
    """Routing steps with their operation and, as a struct, that of the next step (NULL behind the last)."""
    following = F.lead(F.struct("operation")).over(Window.partitionBy("router", "revision").orderBy("step_id"))
    return steps.select(*STEP, "operation", following.alias("next"))


def station_records(records: DataFrame, steps: DataFrame) -> DataFrame:
    """Progress records that have a time and a routing step, with the step's operation."""
    return records.where(F.col("update_dd").isNotNull()).join(steps.select(*STEP, "operation"), STEP)


def lead_times(records: DataFrame, steps: DataFrame) -> DataFrame:
    """Per plant and operation: how long orders took from the previous recorded step, in hours."""
    before = F.lag("update_dd").over(Window.partitionBy(*ORDER).orderBy("step_id"))
    took = station_records(records, steps).select("plant", "operation", hours_between(before, "update_dd").alias("hours")).where("hours is not null")
    return exact_quantiles(took, ["plant", "operation"], "hours", {"median_hours": 0.5, "p90_hours": 0.9, "max_hours": 1.0}, count="steps")


def stays(orders: DataFrame, records: DataFrame, steps: DataFrame) -> DataFrame:
    """When each order was waiting for or at a station: plant, operation, since, until (NULL: still there).

    An order is at a step from the record of the step before until the step's own. Behind its last record it is at
    the next step of the routing, if there is one, until the order is finished.
    """
    own = Window.partitionBy(*ORDER).orderBy("step_id")
    finished = orders.select(F.col("manufacturing_od").alias("run_card"), F.col("actual_c_date").alias("finished"))
    # joined first: the rows of an order then lie together, as the windows need them
    known = records.where(F.col("update_dd").isNotNull()).join(_routing(steps), STEP).join(finished, "run_card", "left")
    known = known.withColumns({"since": F.lag("update_dd").over(own), "last": F.lead("step_id").over(own).isNull()})
    both = F.expr("""filter(array(
        named_struct('there', since is not null, 'operation', operation, 'since', since, 'until', update_dd),
        named_struct('there', last and next is not null, 'operation', next.operation, 'since', update_dd, 'until', finished)), x -> x.there)""")
    return known.select("plant", F.explode(both).alias("stay")).select("plant", "stay.operation", "stay.since", "stay.until")


def work_in_progress(orders: DataFrame, records: DataFrame, steps: DataFrame) -> DataFrame:
    """Orders at each station at the end of the day, a row per unbroken run of days with the same number of them."""
    days = stays(orders, records, steps).select("plant", "operation", F.to_date("since").alias("come"), F.to_date("until").alias("gone"))
    days = days.where("gone is null or gone > come")  # others came and went between two midnights
    moves = F.expr("stack(2, come, 1, gone, -1) as (first_day, change)")
    changes = days.select("plant", "operation", moves).where("first_day is not null").groupBy("plant", "operation", "first_day").agg(
        F.sum("change").alias("change")).where("change != 0")
    by_day = Window.partitionBy("plant", "operation").orderBy("first_day")
    levels = changes.select("plant", "operation", "first_day", F.date_sub(F.lead("first_day").over(by_day), 1).alias("last_day"),
                            F.sum("change").over(by_day).alias("orders"))
    return levels.where("orders > 0")


def rate_alarms(records: DataFrame, defects: DataFrame, steps: DataFrame) -> DataFrame:
    """Control chart of defect rates: each station's days against three standard deviations above its usual rate."""
    key = ["run_card", "router", "step_id"]
    once = defects.groupBy("ng_id").agg(*[F.first(c).alias(c) for c in (*key, "qty")])
    found = once.groupBy(*key).agg(F.sum("qty").alias("defects"))
    station, day = ["plant", "operation"], F.to_date("update_dd").alias("day")
    daily = station_records(records, steps).join(found, key, "left").groupBy(*station, day).agg(
        F.coalesce(F.sum("defects"), F.lit(0)).alias("bad"), F.coalesce(F.sum("qty_completed"), F.lit(0)).alias("good"))
    daily = daily.select(*station, "day", F.expr("bad + good").alias("all"), "bad").where(F.col("all") > 0)
    over = Window.partitionBy(*station)
    usual = F.sum("bad").over(over).cast("double") / F.sum("all").over(over).cast("double")
    judged = daily.withColumn("usual_rate", usual).withColumn("upper_limit", F.expr(
        "case when usual_rate between 0 and 1 then usual_rate + 3 * sqrt(usual_rate * (1 - usual_rate) / cast(all as double)) end"))
    return judged.select(*station, "day", F.col("all").cast(DEC).alias("inspected_qty"), F.col("bad").cast(DEC).alias("defect_qty"), "usual_rate",
                         "upper_limit", (F.expr("cast(bad as double) / cast(all as double)") > F.col("upper_limit")).alias("alarm"))


def finish_forecast(orders: DataFrame, records: DataFrame, steps: DataFrame) -> DataFrame:
    """When unfinished orders will be done if each remaining station takes its usual time, and how late that is.

    An order goes on from its last recorded step. The usual time is the station's median lead time; steps at
    stations without one add nothing and are counted, as they make the forecast early. An order with several
    routings or revisions has a row for each.
    """
    usual = lead_times(records, steps).select(F.col("plant").alias("u_plant"), F.col("operation").alias("u_operation"), "median_hours")
    last = station_records(records, steps).groupBy(*ORDER).agg(F.max("step_id").alias("last_step"), F.max_by("update_dd", "step_id").alias("since"))
    still = orders.where(F.col("actual_c_date").isNull()).select(F.col("manufacturing_od").alias("run_card"), F.col("planned_c_date").alias("planned_end"))
    ahead = steps.select(F.col("router").alias("s_router"), F.col("revision").alias("s_revision"), "step_id", "operation")
    left = last.join(still, "run_card").join(ahead, F.expr("router = s_router and revision = s_revision and step_id > last_step"))
    left = left.join(broadcast_if_small(usual), F.expr("plant <=> u_plant and operation <=> u_operation"), "left")
    total = left.groupBy(*ORDER, "since", "planned_end").agg(
        F.count("*").alias("steps_left"), F.count_if(F.col("median_hours").isNull()).alias("steps_unknown"),
        F.coalesce(F.sum(F.col("median_hours").cast("decimal(20,6)")), F.lit(0)).alias("hours"))
    end = F.expr("since + make_dt_interval(0, 0, 0, cast(hours * 3600 as decimal(18,6)))")
    return total.withColumn("expected_end", F.date_trunc("second", end).cast("timestamp_ntz")).select(
        F.col("run_card").alias("order_no"), "plant", "router", "revision", "steps_left", "steps_unknown", "expected_end", "planned_end",
        day_boundaries("planned_end", "expected_end").alias("days_late"))


# -- jobs ------------------------------------------------------------------------------------------

def station_lead_time(spark: SparkSession, source) -> DataFrame:
    s = _src(spark, source)
    return lead_times(s.read("step_records"), s.read("router_steps"))


def station_wip(spark: SparkSession, source) -> DataFrame:
    s = _src(spark, source)
    return work_in_progress(s.read("work_orders"), s.read("step_records"), s.read("router_steps"))


def defect_rate_alarms(spark: SparkSession, source) -> DataFrame:
    s = _src(spark, source)
    return rate_alarms(s.read("step_records"), s.read("defect_records"), s.read("router_steps"))


def order_finish_forecast(spark: SparkSession, source) -> DataFrame:
    s = _src(spark, source)
    return finish_forecast(s.read("work_orders"), s.read("step_records"), s.read("router_steps"))


STATION_LEAD_TIME_SQL = """
WITH took AS (
    SELECT r.plant, s.operation, epoch_us(r.update_dd - lag(r.update_dd) OVER (
        PARTITION BY r.plant, r.run_card, r.router, r.revision ORDER BY r.step_id)) / 3.6e9 AS hours
    FROM step_records r JOIN router_steps s USING (router, revision, step_id)
    WHERE r.update_dd IS NOT NULL)
SELECT plant, operation, count(*) AS steps, quantile_disc(hours, 0.5) AS median_hours,
       quantile_disc(hours, 0.9) AS p90_hours, max(hours) AS max_hours
FROM took WHERE hours IS NOT NULL GROUP BY plant, operation
"""

#: Counts the stays of every single day, then joins equal neighbours.
STATION_WIP_SQL = """
WITH known AS (
    SELECT r.*, s.operation, lag(r.update_dd) OVER w AS since, lead(r.step_id) OVER w IS NULL AS is_last
    FROM step_records r JOIN router_steps s USING (router, revision, step_id) WHERE r.update_dd IS NOT NULL
    WINDOW w AS (PARTITION BY r.plant, r.run_card, r.router, r.revision ORDER BY r.step_id)),
stays AS (
    SELECT plant, operation, since, update_dd AS until FROM known WHERE since IS NOT NULL
    UNION ALL
    SELECT k.plant, n.operation, k.update_dd, o.actual_c_date
    FROM known k
    JOIN router_steps n ON n.router = k.router AND n.revision = k.revision AND n.step_id = (
        SELECT min(x.step_id) FROM router_steps x WHERE x.router = k.router AND x.revision = k.revision AND x.step_id > k.step_id)
    LEFT JOIN work_orders o ON o.manufacturing_od = k.run_card
    WHERE k.is_last),
span AS (SELECT min(since)::DATE AS a, greatest(max(since), max(until))::DATE + 1 AS b FROM stays),
days AS (SELECT unnest(generate_series(a, b, INTERVAL 1 DAY))::DATE AS day FROM span),
counted AS (
    SELECT plant, operation, day, count(*) AS orders
    FROM stays JOIN days ON since < day + INTERVAL 1 DAY AND (until IS NULL OR until >= day + INTERVAL 1 DAY)
    GROUP BY ALL),
runs AS (
    SELECT *, day - row_number() OVER (PARTITION BY plant, operation, orders ORDER BY day)::INT AS run FROM counted)
SELECT plant, operation, min(day) AS first_day,
       CASE WHEN max(day) < (SELECT b FROM span) THEN max(day) END AS last_day, orders
FROM runs GROUP BY plant, operation, orders, run
"""

DEFECT_RATE_ALARMS_SQL = """
WITH defects AS (
    SELECT run_card, router, step_id, sum(qty) AS bad
    FROM (SELECT DISTINCT ON (ng_id) * FROM defect_records) GROUP BY ALL),
daily AS (
    SELECT r.plant, s.operation, r.update_dd::DATE AS day, coalesce(sum(d.bad), 0) AS bad,
           coalesce(sum(d.bad), 0) + coalesce(sum(r.qty_completed), 0) AS inspected
    FROM step_records r JOIN router_steps s USING (router, revision, step_id)
    LEFT JOIN defects d ON d.run_card = r.run_card AND d.router = r.router AND d.step_id = r.step_id
    WHERE r.update_dd IS NOT NULL GROUP BY ALL HAVING inspected > 0),
usual AS (
    SELECT plant, operation, sum(bad)::DOUBLE / sum(inspected)::DOUBLE AS rate FROM daily GROUP BY ALL),
limits AS (
    SELECT d.*, rate, CASE WHEN rate BETWEEN 0 AND 1 THEN rate + 3 * sqrt(rate * (1 - rate) / inspected::DOUBLE) END AS upper_limit
    FROM daily d JOIN usual u ON u.plant IS NOT DISTINCT FROM d.plant AND u.operation IS NOT DISTINCT FROM d.operation)
SELECT plant, operation, day, inspected::DECIMAL(18,2) AS inspected_qty, bad::DECIMAL(18,2) AS defect_qty,
       rate AS usual_rate, upper_limit, bad::DOUBLE / inspected::DOUBLE > upper_limit AS alarm
FROM limits
"""

ORDER_FINISH_FORECAST_SQL = f"""
WITH usual AS ({STATION_LEAD_TIME_SQL}),
last AS (
    SELECT r.plant, r.run_card, r.router, r.revision, max(r.step_id) AS last_step, arg_max(r.update_dd, r.step_id) AS since
    FROM step_records r JOIN router_steps s USING (router, revision, step_id) WHERE r.update_dd IS NOT NULL GROUP BY ALL),
ahead AS (
    SELECT l.run_card AS order_no, l.plant, l.router, l.revision, count(*) AS steps_left, count(*) FILTER (u.median_hours IS NULL) AS steps_unknown,
           date_trunc('second', l.since + to_microseconds((coalesce(sum(u.median_hours::DECIMAL(20,6)), 0) * 3600 * 1000000)::BIGINT)) AS expected_end,
           o.planned_c_date AS planned_end
    FROM last l JOIN work_orders o ON o.manufacturing_od = l.run_card AND o.actual_c_date IS NULL
    JOIN router_steps s ON s.router = l.router AND s.revision = l.revision AND s.step_id > l.last_step
    LEFT JOIN usual u ON u.plant IS NOT DISTINCT FROM l.plant AND u.operation IS NOT DISTINCT FROM s.operation
    GROUP BY l.run_card, l.plant, l.router, l.revision, l.since, o.planned_c_date)
SELECT *, date_diff('day', planned_end::DATE, expected_end::DATE)::INT AS days_late FROM ahead
"""
