"""Watching the loads through the audit log: targets that were skipped, and loads of an unusual size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.plans.audit import PLACEHOLDERS, QUERY, TOTAL_TARGET, read_log

#: Hours of the day at which loads are scheduled.
RUN_HOURS = (0, 16)
#: Earlier loads that tell how many rows a target usually gets.
RECENT = 10


def _run_number(time: Column) -> Column:
    """Scheduled runs since 1970, up to the latest one at or before ``time``."""
    today = sum((F.hour(time) >= h).cast("long") for h in RUN_HOURS)
    return F.unix_date(F.to_date(time)) * len(RUN_HOURS) + today - 1


def _run_time(number: Column) -> Column:
    """When a scheduled run starts."""
    day = F.date_from_unix_date(F.floor(number / len(RUN_HOURS)).cast("int")).cast("timestamp_ntz")
    hour = F.get(F.array(*map(F.lit, RUN_HOURS)), F.pmod(number, F.lit(len(RUN_HOURS))).cast("int"))
    return day + F.make_dt_interval(F.lit(0), hour)


def load_gaps(log: DataFrame) -> DataFrame:
    """Unbroken stretches of scheduled runs that didn't load a target, from its first load to the newest run of all.

    The schedule isn't laid out run by run: runs are numbered, and a gap is a jump in the numbers of a target's runs.
    """
    runs = log.where(F.col("target_table").isNotNull() & (F.col("target_table") != TOTAL_TARGET) & F.col("etl_date").isNotNull())
    runs = runs.select("target_table", _run_number(F.col("etl_date")).alias("run")).distinct()
    newest = runs.agg(F.max("run")).scalar()
    following = F.coalesce(F.lead("run").over(Window.partitionBy("target_table").orderBy("run")), newest + 1)
    gaps = runs.select("target_table", "run", following.alias("next")).where("next > run + 1")
    return gaps.select("target_table", _run_time(F.col("run") + 1).alias("first_missed"), _run_time(F.col("next") - 1).alias("last_missed"),
                       (F.col("next") - F.col("run") - 1).alias("missed_runs"))


def row_count_jumps(log: DataFrame, factor: float = 3.0) -> DataFrame:
    """Loads with more than ``factor`` times, or less than a ``factor``-th of, the median of the target's ten latest earlier loads.

    Empty loads don't count as usual ones; a target's first load with rows has nothing to compare with.
    """
    real = ~F.col("target_table").isin(*PLACEHOLDERS, TOTAL_TARGET) & (F.col("summary_type").isNull() | (F.col("summary_type") == QUERY))
    loads = log.where(real & F.col("row_count").isNotNull()).select("id", "etl_date", "target_table", F.col("row_count").cast("long"), (F.col("row_count") > 0).alias("filled"))
    latest = F.collect_list("row_count").over(Window.partitionBy("target_table", "filled").orderBy("etl_date", "id").rowsBetween(1 - RECENT, 0))
    earlier = Window.partitionBy("target_table").orderBy("etl_date", "id").rowsBetween(Window.unboundedPreceding, -1)
    judged = loads.withColumn("latest", F.when(F.col("filled"), latest)).withColumn("sizes", F.sort_array(F.last("latest", True).over(earlier)))
    middle = F.expr("(sizes[int((size(sizes) - 1) / 2)] + sizes[int(size(sizes) / 2)]) / 2D")
    judged = judged.where("sizes is not null").withColumn("usual_rows", middle)
    unusual = (F.col("row_count") > F.lit(float(factor)) * F.col("usual_rows")) | (F.col("row_count") < F.col("usual_rows") / F.lit(float(factor)))
    return judged.where(unusual).select("id", "etl_date", "target_table", "row_count", "usual_rows")


# -- jobs ------------------------------------------------------------------------------------------

def audit_load_gaps(spark: SparkSession, source) -> DataFrame:
    return load_gaps(read_log(spark, source))


def audit_row_count_jumps(spark: SparkSession, source, factor: float = 3.0) -> DataFrame:
    return row_count_jumps(read_log(spark, source), factor)


#: Lays out the calendar of runs and looks for each one in the log.
LOAD_GAPS_SQL = """
WITH loads AS (
    SELECT DISTINCT target_table, CASE WHEN hour(etl_date) >= 16 THEN etl_date::DATE + INTERVAL 16 HOUR ELSE etl_date::DATE::TIMESTAMP END AS run
    FROM etl_summary WHERE target_table IS NOT NULL AND target_table <> 'ALL_TABLES'),
span AS (SELECT min(run)::DATE AS a, max(run) AS b FROM loads),
calendar AS (
    SELECT d + h * INTERVAL 16 HOUR AS run, row_number() OVER (ORDER BY d, h) AS n
    FROM span, generate_series(a::TIMESTAMP, b, INTERVAL 1 DAY) AS t(d), (VALUES (0), (1)) AS v(h) WHERE d + h * INTERVAL 16 HOUR <= b),
missed AS (
    SELECT f.target_table, c.run, c.n - row_number() OVER (PARTITION BY f.target_table ORDER BY c.n) AS stretch
    FROM (SELECT target_table, min(run) AS first_run FROM loads GROUP BY 1) f JOIN calendar c ON c.run >= f.first_run
    WHERE NOT EXISTS (SELECT 1 FROM loads l WHERE l.target_table = f.target_table AND l.run = c.run))
SELECT target_table, min(run) AS first_missed, max(run) AS last_missed, count(*) AS missed_runs
FROM missed GROUP BY target_table, stretch
"""

ROW_COUNT_JUMPS_SQL = """
WITH loads AS (
    SELECT id, etl_date, target_table, row_count::BIGINT AS row_count FROM etl_summary
    WHERE target_table NOT IN ('', 'None', 'ALL_TABLES') AND (summary_type = 'QUERY' OR summary_type IS NULL) AND row_count IS NOT NULL),
usual AS (
    SELECT l.*, (SELECT median(x.row_count) FROM (
        SELECT e.row_count FROM loads e
        WHERE e.target_table = l.target_table AND e.row_count > 0 AND (e.etl_date, e.id) < (l.etl_date, l.id)
        ORDER BY e.etl_date DESC, e.id DESC LIMIT 10) x) AS usual_rows
    FROM loads l)
SELECT * FROM usual WHERE row_count > 3 * usual_rows OR row_count < usual_rows / 3
"""
