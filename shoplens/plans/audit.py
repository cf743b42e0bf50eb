"""Audit log analytics: run statistics, recent runs, latest state per target, headline figures.

Every load appends rows to the audit log (``etl_summary``): one ``QUERY`` row per loaded report and
one ``SUMMARY`` row per run. These functions turn the log into the figures a monitoring page shows.

All statistics are aggregates with map-side partial aggregation; "most recent n" lists are
``orderBy(...).limit(n)`` (each task keeps only its own top n); the latest state per target is two
aggregations (per target and load time, then per target) instead of a self-join, so a target with
very many loads never lands in one task as raw rows.

Time windows are relative to ``as_of``, the run time: ``None`` means the current time. The
``*_at_last_load`` variants take ``as_of`` from the newest ``etl_date`` in the log, which shows a
historical log as it looked right after its last load.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.dates import TEXT_DAY, TEXT_SECONDS, as_of_literal, as_text, day_start_before
from shoplens.sources.schemas import AUDIT_SCHEMA, STATUS_FAILED, STATUS_OK, STATUS_SKIPPED
from shoplens.sources.tables import TableSource

PLACEHOLDERS = ("", "None")
TOTAL_SOURCE, TOTAL_TARGET = "ALL", "ALL_TABLES"
RUN_QUERY = "ETL_COMPLETE"
QUERY, SUMMARY = "QUERY", "SUMMARY"


def _src(spark, source) -> TableSource:
    return source if isinstance(source, TableSource) else TableSource(spark, source)


def conform(log: DataFrame) -> DataFrame:
    """The audit log with the full 13-column schema; columns an older log lacks are NULL."""
    have = {c.lower(): c for c in log.columns}
    cols = []
    for f in AUDIT_SCHEMA.fields:
        if f.name in have:
            cols.append(F.col(f"`{have[f.name]}`").cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return log.select(*cols)


def _query_or_null() -> Column:
    return (F.col("summary_type") == QUERY) | F.col("summary_type").isNull()


def _real(c: str, *also: str) -> Column:
    return F.col(c).isNotNull() & ~F.col(c).isin(*PLACEHOLDERS, *also)


def resolve_as_of(log: DataFrame, as_of: dt.datetime | str | None) -> Column:
    """``as_of`` as a column; ``"last_load"`` is the newest etl_date of the log (one scalar)."""
    if as_of == "last_load":
        newest = log.agg(F.max("etl_date")).first()[0]
        return as_of_literal(newest) if newest is not None else F.localtimestamp()
    return as_of_literal(as_of)


# -- statistics ------------------------------------------------------------------------------------

def daily_stats(log: DataFrame, as_of: Column, days: int = 7, queries_only: bool = False) -> DataFrame:
    """Per calendar day since 00:00 of (as_of - days): rows, MES rows, SAP rows, rows processed."""
    rows = log.filter(F.col("etl_date") >= day_start_before(as_of, days))
    if queries_only:
        rows = rows.filter(F.col("summary_type") == QUERY)
    return (
        rows.groupBy(as_text("etl_date", TEXT_DAY).alias("execution_date"))
        .agg(
            F.count(F.lit(1)).alias("total_executions"),
            F.count_if(F.col("source_type") == "MES").alias("mes_executions"),
            F.count_if(F.col("source_type") == "SAP").alias("sap_executions"),
            F.sum("row_count").cast("bigint").alias("total_rows"),
        )
        .orderBy(F.col("execution_date").desc())
    )


def total_rows_since(log: DataFrame, as_of: Column, days: int = 30) -> DataFrame:
    """Rows processed since 00:00 of (as_of - days), every row class counted; 0 when none."""
    return log.filter(F.col("etl_date") >= day_start_before(as_of, days)).agg(
        F.coalesce(F.sum("row_count").cast("bigint"), F.lit(0).cast("bigint")).alias("total_rows"))


# -- recent runs -----------------------------------------------------------------------------------

def _recent(log: DataFrame, eligible: Column, n: int) -> DataFrame:
    return log.filter(eligible).orderBy(F.col("etl_date").desc_nulls_last(), F.col("id").desc()).limit(n)


def _present(df: DataFrame) -> DataFrame:
    return df.select("timestamp", "source_type", "query_name", "target_table", "row_count",
                     as_text("etl_date", TEXT_SECONDS).alias("etl_date"))


def recent_loads_raw(log: DataFrame, n: int = 10) -> DataFrame:
    """The n newest report loads (run summaries and placeholder source types left out)."""
    return _recent(log, _real("source_type", TOTAL_SOURCE) & _query_or_null(), n)


def recent_rows_raw(log: DataFrame, n: int = 50) -> DataFrame:
    """The n newest rows with a real source type and query name (run summaries included)."""
    return _recent(log, _real("source_type") & _real("query_name"), n)


def recent_loads(log: DataFrame, n: int = 10) -> DataFrame:
    raw = recent_loads_raw(log, n)
    return _present(raw.orderBy(F.col("etl_date").desc_nulls_last(), F.col("id").desc()))


def recent_rows(log: DataFrame, n: int = 50) -> DataFrame:
    raw = recent_rows_raw(log, n)
    return _present(raw.orderBy(F.col("etl_date").desc_nulls_last(), F.col("id").desc()))


def recent_filtered(log: DataFrame, source: str | None = None, target: str | None = None, n: int = 50) -> DataFrame:
    """The recent-row list narrowed to one source type and/or one target table (None means all)."""
    raw = recent_rows_raw(log, n)
    if source is not None:
        raw = raw.filter(F.col("source_type") == source)
    if target is not None:
        raw = raw.filter(F.col("target_table") == target)
    return _present(raw.orderBy(F.col("etl_date").desc_nulls_last(), F.col("id").desc()))


def filter_values(log: DataFrame, n: int = 50) -> DataFrame:
    """Distinct source types and target tables of the recent-row list, as filter choices."""
    raw = recent_rows_raw(log, n)
    st = raw.select(F.lit("source_type").alias("kind"), F.col("source_type").alias("value"))
    tt = raw.select(F.lit("target_table").alias("kind"), F.col("target_table").alias("value"))
    return st.unionByName(tt).distinct()


def trend_by_source(log: DataFrame, n: int = 50) -> DataFrame:
    """Rows per (calendar date, source type) within the recent-row list."""
    return recent_rows_raw(log, n).groupBy(F.to_date("etl_date").alias("run_date"), "source_type").agg(
        F.count(F.lit(1)).alias("runs"))


# -- latest state per target -----------------------------------------------------------------------

def latest_per_target(log: DataFrame, queries_only: bool = True) -> DataFrame:
    """Per target: the newest eligible load time and the largest row count recorded at that time."""
    valid = log.filter(_real("target_table", TOTAL_TARGET))
    eligible = _query_or_null() if queries_only else F.lit(True)
    per_time = valid.groupBy("target_table", "etl_date").agg(
        F.max("row_count").alias("mx"), F.max(eligible.cast("int")).alias("elig"))
    return (
        per_time.filter(F.col("elig") == 1)
        .groupBy("target_table")
        .agg(F.max("etl_date").alias("latest"), F.max_by("mx", "etl_date").alias("total_rows"))
        .select("target_table", as_text("latest", TEXT_SECONDS).alias("last_updated"),
                F.col("total_rows").cast("bigint").alias("total_rows"))
    )


def targets_by_size(log: DataFrame) -> DataFrame:
    """Targets ranked by the row count of their latest load, largest first, ranks 1..n.

    The input has one row per target table (a catalog-sized set), so a single ordered window is
    used for the dense numbering.
    """
    t = latest_per_target(log, queries_only=False)
    w = Window.orderBy(F.col("total_rows").desc_nulls_last(), F.col("target_table").asc())
    return t.select("target_table", "total_rows", "last_updated",
                    F.row_number().over(w).cast("int").alias("size_rank"))


def run_outcomes(log: DataFrame) -> DataFrame:
    """Per calendar day: completed runs and how each source group ended, with rows loaded.

    A run ends with one total row (source ``ALL``, query ``ETL_COMPLETE``); its MES and SAP group
    statuses are success, failed or skipped. Total rows logged before the status columns existed
    carry no statuses and are counted in ``runs_without_status``. Over the whole log, so a day
    with failures stays visible however old it is.
    """
    runs = log.filter((F.col("source_type") == TOTAL_SOURCE) & (F.col("query_name") == RUN_QUERY)
                      & F.col("etl_date").isNotNull())

    def n(col: str, status: str) -> Column:
        return F.count_if(F.col(col) == status)

    def rows(col: str) -> Column:
        return F.coalesce(F.sum(col).cast("bigint"), F.lit(0).cast("bigint"))

    return (
        runs.groupBy(as_text("etl_date", TEXT_DAY).alias("run_date"))
        .agg(
            F.count(F.lit(1)).alias("runs"),
            n("mes_status", STATUS_OK).alias("mes_succeeded"), n("mes_status", STATUS_FAILED).alias("mes_failed"),
            n("mes_status", STATUS_SKIPPED).alias("mes_skipped"),
            n("sap_status", STATUS_OK).alias("sap_succeeded"), n("sap_status", STATUS_FAILED).alias("sap_failed"),
            n("sap_status", STATUS_SKIPPED).alias("sap_skipped"),
            F.count_if(F.col("mes_status").isNull() & F.col("sap_status").isNull()).alias("runs_without_status"),
            rows("mes_rows").alias("mes_rows"), rows("sap_rows").alias("sap_rows"),
            rows("row_count").alias("total_rows"),
        )
        .orderBy("run_date")
    )


def kpis(log: DataFrame, as_of: Column, days: int = 7) -> DataFrame:
    """One row of headline figures: recent rows, latest run, target count and rows, ran today."""
    recent = recent_rows_raw(log, 50).agg(
        F.count(F.lit(1)).alias("total_executions"),
        as_text(F.max("etl_date"), TEXT_SECONDS).alias("latest_execution"))
    targets = latest_per_target(log, queries_only=False).agg(
        F.count(F.lit(1)).alias("unique_tables"),
        F.coalesce(F.sum("total_rows").cast("bigint"), F.lit(0).cast("bigint")).alias("total_rows"))
    today = daily_stats(log, as_of, days, queries_only=True).agg(
        F.coalesce(F.max(F.col("execution_date") == as_text(as_of, TEXT_DAY)), F.lit(False)).alias("ran_today"))
    u = recent.unionByName(targets, allowMissingColumns=True).unionByName(today, allowMissingColumns=True)
    return u.agg(
        F.max("total_executions").cast("bigint").alias("total_executions"),
        F.max("latest_execution").alias("latest_execution"),
        F.max("unique_tables").cast("bigint").alias("unique_tables"),
        F.max("total_rows").cast("bigint").alias("total_rows"),
        F.coalesce(F.max("ran_today"), F.lit(False)).alias("ran_today"),
    )


def report(log: DataFrame, as_of: Column, days: int = 7) -> DataFrame:
    """Daily statistics, recent loads and latest state per target from one cached read of the log.

    Long format, one ``section`` per part: ``daily_stats`` (per day), ``recent_runs`` (10 newest
    loads) and ``table_latest`` (per target).
    """
    cached = log.select(*[f.name for f in AUDIT_SCHEMA.fields]).cache()
    d = daily_stats(cached, as_of, days).select(
        F.lit("daily_stats").alias("section"), "execution_date", "total_executions", "mes_executions",
        "sap_executions", F.col("total_rows").alias("rows"))
    r = recent_loads(cached).select(
        F.lit("recent_runs").alias("section"), "source_type", "query_name", "target_table",
        F.col("etl_date").alias("event_time"), F.col("row_count").cast("bigint").alias("rows"))
    t = latest_per_target(cached).select(
        F.lit("table_latest").alias("section"), "target_table", F.col("last_updated").alias("event_time"),
        F.col("total_rows").cast("bigint").alias("rows"))
    cols = ["section", "execution_date", "source_type", "query_name", "target_table", "event_time",
            "total_executions", "mes_executions", "sap_executions", "rows"]
    return d.unionByName(r, allowMissingColumns=True).unionByName(t, allowMissingColumns=True).select(*cols)


# -- jobs ------------------------------------------------------------------------------------------

def read_log(spark: SparkSession, source, table: str = "etl_summary") -> DataFrame:
    return conform(_src(spark, source).read(table))


def audit_daily_stats(spark, source, as_of=None, days: int = 7) -> DataFrame:
    log = read_log(spark, source)
    return daily_stats(log, resolve_as_of(log, as_of), days)


def audit_daily_stats_queries(spark, source, as_of=None, days: int = 7) -> DataFrame:
    log = read_log(spark, source)
    return daily_stats(log, resolve_as_of(log, as_of), days, queries_only=True)


def audit_total_rows_30d(spark, source, as_of=None) -> DataFrame:
    log = read_log(spark, source)
    return total_rows_since(log, resolve_as_of(log, as_of), 30)


def audit_kpis(spark, source, as_of=None, days: int = 7) -> DataFrame:
    log = read_log(spark, source)
    return kpis(log, resolve_as_of(log, as_of), days)


def audit_report(spark, source, as_of=None, days: int = 7) -> DataFrame:
    log = read_log(spark, source)
    return report(log, resolve_as_of(log, as_of), days)


def audit_run_outcomes(spark, source) -> DataFrame:
    return run_outcomes(read_log(spark, source))


def daily_stats_at_last_load(spark, source) -> DataFrame:
    return audit_daily_stats(spark, source, as_of="last_load")


def daily_stats_queries_at_last_load(spark, source) -> DataFrame:
    return audit_daily_stats_queries(spark, source, as_of="last_load")


def total_rows_30d_at_last_load(spark, source) -> DataFrame:
    return audit_total_rows_30d(spark, source, as_of="last_load")


def kpis_at_last_load(spark, source) -> DataFrame:
    return audit_kpis(spark, source, as_of="last_load")


def report_at_last_load(spark, source) -> DataFrame:
    return audit_report(spark, source, as_of="last_load")


def audit_recent_runs(spark, source) -> DataFrame:
    return recent_loads(read_log(spark, source))


def audit_recent_runs_50(spark, source) -> DataFrame:
    return recent_rows(read_log(spark, source))


def audit_recent_filtered(spark, source, source_type: str | None = None, target: str | None = None) -> DataFrame:
    return recent_filtered(read_log(spark, source), source_type, target)


def audit_filter_values(spark, source) -> DataFrame:
    return filter_values(read_log(spark, source))


def audit_trend_by_source(spark, source) -> DataFrame:
    return trend_by_source(read_log(spark, source))


def audit_table_latest(spark, source) -> DataFrame:
    return latest_per_target(read_log(spark, source))


def audit_table_latest_all(spark, source) -> DataFrame:
    return latest_per_target(read_log(spark, source), queries_only=False)


def audit_targets_by_size(spark, source) -> DataFrame:
    return targets_by_size(read_log(spark, source))


def audit_schema_evolve(spark, source) -> DataFrame:
    return read_log(spark, source)


# -- SQL forms (DuckDB dialect); {as_of} is a timestamp expression ---------------------------------

LAST_LOAD = "(SELECT MAX(etl_date) FROM etl_summary)"

DAILY_STATS_SQL = """
SELECT strftime(etl_date, '%Y-%m-%d') AS execution_date, COUNT(*) AS total_executions,
       COUNT(*) FILTER (WHERE source_type = 'MES') AS mes_executions,
       COUNT(*) FILTER (WHERE source_type = 'SAP') AS sap_executions,
       CAST(SUM(row_count) AS BIGINT) AS total_rows
FROM etl_summary
WHERE etl_date >= CAST(CAST({as_of} AS DATE) - INTERVAL {days} DAY AS TIMESTAMP) {extra}
GROUP BY 1 ORDER BY 1 DESC
"""


def daily_stats_sql(as_of: str = LAST_LOAD, days: int = 7, queries_only: bool = False) -> str:
    extra = "AND summary_type = 'QUERY'" if queries_only else ""
    return DAILY_STATS_SQL.format(as_of=as_of, days=days, extra=extra)


def total_rows_sql(as_of: str = LAST_LOAD, days: int = 30) -> str:
    return f"""
SELECT COALESCE(CAST(SUM(row_count) AS BIGINT), 0) AS total_rows FROM etl_summary
WHERE etl_date >= CAST(CAST({as_of} AS DATE) - INTERVAL {days} DAY AS TIMESTAMP)
"""


_RECENT_COLS = """timestamp, source_type, query_name, target_table, row_count,
       strftime(etl_date, '%Y-%m-%d %H:%M:%S') AS etl_date"""

RECENT_RUNS_SQL = f"""
SELECT {_RECENT_COLS} FROM etl_summary
WHERE source_type IS NOT NULL AND source_type NOT IN ('', 'None', 'ALL')
  AND (summary_type = 'QUERY' OR summary_type IS NULL)
ORDER BY etl_summary.etl_date DESC NULLS LAST, id DESC LIMIT 10
"""

_RECENT50 = """
SELECT * FROM etl_summary
WHERE source_type IS NOT NULL AND source_type NOT IN ('', 'None')
  AND query_name IS NOT NULL AND query_name NOT IN ('', 'None')
ORDER BY etl_date DESC NULLS LAST, id DESC LIMIT 50
"""

RECENT_RUNS_50_SQL = f"SELECT {_RECENT_COLS} FROM ({_RECENT50}) r ORDER BY r.etl_date DESC NULLS LAST, r.id DESC"

FILTER_VALUES_SQL = f"""
SELECT DISTINCT 'source_type' AS kind, source_type AS value FROM ({_RECENT50}) r
UNION ALL SELECT DISTINCT 'target_table' AS kind, target_table AS value FROM ({_RECENT50}) r
"""

TREND_SQL = f"""
SELECT CAST(etl_date AS DATE) AS run_date, source_type, COUNT(*) AS runs FROM ({_RECENT50}) r GROUP BY 1, 2
"""

_LATEST = """
WITH valid AS (SELECT * FROM etl_summary
               WHERE target_table IS NOT NULL AND target_table NOT IN ('', 'None', 'ALL_TABLES')),
latest AS (SELECT target_table, MAX(etl_date) AS latest FROM valid WHERE {eligible} GROUP BY target_table)
SELECT l.target_table, strftime(l.latest, '%Y-%m-%d %H:%M:%S') AS last_updated,
       (SELECT MAX(v.row_count) FROM valid v WHERE v.target_table = l.target_table AND v.etl_date = l.latest)
         AS total_rows
FROM latest l
"""

TABLE_LATEST_SQL = _LATEST.format(eligible="(summary_type = 'QUERY' OR summary_type IS NULL)")
TABLE_LATEST_ALL_SQL = _LATEST.format(eligible="TRUE")

TARGETS_BY_SIZE_SQL = f"""
SELECT target_table, total_rows, last_updated,
       CAST(ROW_NUMBER() OVER (ORDER BY total_rows DESC NULLS LAST, target_table ASC) AS INTEGER) AS size_rank
FROM ({TABLE_LATEST_ALL_SQL}) t
"""


def kpis_sql(as_of: str = LAST_LOAD, days: int = 7) -> str:
    return f"""
SELECT (SELECT COUNT(*) FROM ({_RECENT50}) r) AS total_executions,
       (SELECT strftime(MAX(etl_date), '%Y-%m-%d %H:%M:%S') FROM ({_RECENT50}) r) AS latest_execution,
       (SELECT COUNT(*) FROM ({TABLE_LATEST_ALL_SQL}) t) AS unique_tables,
       (SELECT COALESCE(CAST(SUM(total_rows) AS BIGINT), 0) FROM ({TABLE_LATEST_ALL_SQL}) t) AS total_rows,
       COALESCE((SELECT MAX(execution_date = strftime({as_of}, '%Y-%m-%d'))
                 FROM ({daily_stats_sql(as_of, days, True)}) d), FALSE) AS ran_today
"""


RUN_OUTCOMES_SQL = f"""
SELECT strftime(etl_date, '%Y-%m-%d') AS run_date, COUNT(*) AS runs,
       COUNT(*) FILTER (WHERE mes_status = '{STATUS_OK}') AS mes_succeeded,
       COUNT(*) FILTER (WHERE mes_status = '{STATUS_FAILED}') AS mes_failed,
       COUNT(*) FILTER (WHERE mes_status = '{STATUS_SKIPPED}') AS mes_skipped,
       COUNT(*) FILTER (WHERE sap_status = '{STATUS_OK}') AS sap_succeeded,
       COUNT(*) FILTER (WHERE sap_status = '{STATUS_FAILED}') AS sap_failed,
       COUNT(*) FILTER (WHERE sap_status = '{STATUS_SKIPPED}') AS sap_skipped,
       COUNT(*) FILTER (WHERE mes_status IS NULL AND sap_status IS NULL) AS runs_without_status,
       CAST(COALESCE(SUM(mes_rows), 0) AS BIGINT) AS mes_rows,
       CAST(COALESCE(SUM(sap_rows), 0) AS BIGINT) AS sap_rows,
       CAST(COALESCE(SUM(row_count), 0) AS BIGINT) AS total_rows
FROM etl_summary
WHERE source_type = 'ALL' AND query_name = 'ETL_COMPLETE' AND etl_date IS NOT NULL
GROUP BY 1 ORDER BY 1
"""

SCHEMA_EVOLVE_SQL = """
SELECT id, timestamp, source_type, query_name, target_table, row_count, etl_date, summary_type, etl_status,
       mes_status, sap_status, mes_rows, sap_rows FROM etl_summary
"""
