"""Missed runs and unusual loads against their SQL forms and hand-made logs."""

import datetime as dt

import pytest

from shoplens.plans import load_watch

LOG = "id long, etl_date timestamp_ntz, target_table string, row_count long, summary_type string"


@pytest.mark.parametrize("job, sql", [(load_watch.audit_load_gaps, load_watch.LOAD_GAPS_SQL), (load_watch.audit_row_count_jumps, load_watch.ROW_COUNT_JUMPS_SQL)])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_against_sql(spark, data_root, same_rows, job, sql, scale):
    folder = f"{data_root}/{scale}"
    same_rows(job(spark, folder), folder, sql)


def test_gaps(spark):
    def at(day, hour, minute=0):
        return dt.datetime(2026, 2, day, hour, minute)

    loads = [("a", at(1, 0, 5)), ("a", at(1, 15, 59)), ("a", at(3, 16)), ("a", at(4, 0)), ("b", at(2, 16)), ("c", at(4, 16, 2)), ("b", at(4, 17)), (None, at(9, 0)), ("ALL_TABLES", at(9, 0))]
    log = spark.createDataFrame([(k, t, target, 0, "QUERY") for k, (target, t) in enumerate(loads)], LOG)
    assert {tuple(r) for r in load_watch.load_gaps(log).collect()} == {
        ("a", at(1, 16), at(3, 0), 4), ("a", at(4, 16), at(4, 16), 1), ("b", at(3, 0), at(4, 0), 3)}
    assert load_watch.load_gaps(log.limit(0)).count() == 0


def test_jumps(spark):
    sizes = [0, 100, 110, 0, 90, 330, 301, 20, 3_000_000_000, 100] + [500] * 12 + [160]
    log = spark.createDataFrame([(k, dt.datetime(2026, 1, 1 + k), "t", n, None) for k, n in enumerate(sizes)], LOG)
    got = {r.id: (r.row_count, r.usual_rows) for r in load_watch.row_count_jumps(log).collect()}
    assert got == {3: (0, 105.0), 5: (330, 100.0), 7: (20, 110.0), 8: (3_000_000_000, 105.0), 10: (500, 105.0), 11: (500, 110.0), 22: (160, 500.0)}
