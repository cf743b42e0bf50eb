"""Audit log analytics against their SQL forms, plus hand-made edge rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplens.plans import audit as au
from shoplens.sources.schemas import AUDIT_SCHEMA


@pytest.mark.parametrize("job,sql,ordered", [
    (au.daily_stats_at_last_load, au.daily_stats_sql(), True),
    (au.daily_stats_queries_at_last_load, au.daily_stats_sql(queries_only=True), True),
    (au.total_rows_30d_at_last_load, au.total_rows_sql(), False),
    (au.audit_recent_runs, au.RECENT_RUNS_SQL, True),
    (au.audit_recent_runs_50, au.RECENT_RUNS_50_SQL, True),
    (au.audit_filter_values, au.FILTER_VALUES_SQL, False),
    (au.audit_trend_by_source, au.TREND_SQL, False),
    (au.audit_table_latest, au.TABLE_LATEST_SQL, False),
    (au.audit_table_latest_all, au.TABLE_LATEST_ALL_SQL, False),
    (au.audit_targets_by_size, au.TARGETS_BY_SIZE_SQL, False),
    (au.kpis_at_last_load, au.kpis_sql(), False),
    (au.audit_schema_evolve, au.SCHEMA_EVOLVE_SQL, False),
    (au.audit_run_outcomes, au.RUN_OUTCOMES_SQL, True),
])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_against_sql(spark, data_root, same_rows, job, sql, ordered, scale):
    folder = f"{data_root}/{scale}"
    same_rows(job(spark, folder), folder, sql, ordered=ordered)


def _log(spark, rows):
    names = [f.name for f in AUDIT_SCHEMA.fields]
    full = [dict(zip(names, r)) for r in rows]
    return spark.createDataFrame([tuple(d.get(n) for n in names) for d in full], AUDIT_SCHEMA)


def test_latest_ties_and_row_classes(spark):
    t = dt.datetime
    rows = [
        (1, t(2026, 1, 1), "MES", "q", "tA", 5, t(2026, 1, 1, 0, 0), "QUERY"),
        (2, t(2026, 1, 1), "MES", "q", "tA", 9, t(2026, 1, 1, 0, 0), "SUMMARY"),  # same time, other class
        (3, t(2026, 1, 2), "ALL", "ETL_COMPLETE", "tA", 100, t(2026, 1, 2), "SUMMARY"),  # later, not eligible
        (4, t(2026, 1, 1), "MES", "q", "tB", None, t(2026, 1, 1), None),
        (5, t(2026, 1, 1), "MES", "q", "ALL_TABLES", 3, t(2026, 1, 3), "QUERY"),
        (6, t(2026, 1, 1), "MES", "q", "tb", 1, t(2026, 1, 1), "QUERY"),  # case matters
    ]
    log = _log(spark, [r + (None,) * 5 for r in rows])
    got = {r.target_table: (r.last_updated, r.total_rows) for r in au.latest_per_target(log).collect()}
    assert got == {"tA": ("2026-01-01 00:00:00", 9), "tB": ("2026-01-01 00:00:00", None),
                   "tb": ("2026-01-01 00:00:00", 1)}
    all_ = {r.target_table: r.total_rows for r in au.latest_per_target(log, queries_only=False).collect()}
    assert all_["tA"] == 100
    ranks = [(r.target_table, r.size_rank) for r in au.targets_by_size(log).orderBy("size_rank").collect()]
    assert ranks == [("tA", 1), ("tb", 2), ("tB", 3)]


def test_daily_window_and_kpis(spark):
    t = dt.datetime
    rows = [
        (1, t(2026, 3, 1), "MES", "q", "x", 10, t(2026, 3, 1, 23, 59), "QUERY"),
        (2, t(2026, 3, 1), "SAP", "q", "y", None, t(2026, 2, 22, 0, 0), "QUERY"),  # exactly on the bound
        (3, t(2026, 3, 1), "mes", "q", "y", 4, t(2026, 2, 21, 23, 59), "QUERY"),  # one minute too early
        (4, t(2026, 3, 1), "ALL", "ETL_COMPLETE", "ALL_TABLES", 10, t(2026, 3, 1, 23, 59), "SUMMARY"),
    ]
    log = _log(spark, [r + (None,) * 5 for r in rows])
    as_of = F.lit(t(2026, 3, 1, 8, 0)).cast("timestamp_ntz")
    st = {r.execution_date: r for r in au.daily_stats(log, as_of, 7).collect()}
    assert set(st) == {"2026-03-01", "2026-02-22"}
    assert (st["2026-03-01"].total_executions, st["2026-03-01"].mes_executions, st["2026-03-01"].total_rows) == (2, 1, 20)
    assert st["2026-02-22"].total_rows is None and st["2026-02-22"].sap_executions == 1
    k = au.kpis(log, as_of, 7).first()
    assert k.ran_today is True and k.unique_tables == 2 and k.total_executions == 4
    empty = au.kpis(log.limit(0), as_of, 7).first()
    assert (empty.total_executions, empty.latest_execution, empty.unique_tables, empty.total_rows, empty.ran_today) == (
        0, None, 0, 0, False)


def test_loads_above_two_billion_rows(spark):
    day = dt.datetime(2026, 3, 1)
    log = _log(spark, [(1, day, "MES", "q", "big", 3_000_000_000, day, "QUERY") + (None,) * 5])
    as_of = F.lit(day).cast("timestamp_ntz")
    assert [au.latest_per_target(log, queries).first().total_rows for queries in (True, False)] == [3_000_000_000] * 2
    assert au.targets_by_size(log).first().total_rows == au.kpis(log, as_of).first().total_rows == 3_000_000_000
    assert {r.section: r.rows for r in au.report(log, as_of).collect()} == dict.fromkeys(("daily_stats", "recent_runs", "table_latest"), 3_000_000_000)
