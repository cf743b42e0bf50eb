"""The shop-floor reports against plain Python over the test tables, and on rows with bad values."""

from collections import defaultdict

import pytest

from shoplens.functions.dates import as_of_literal, as_text, drop_sentinel
from shoplens.plans import daily_output


def rows(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet").collect()


def test_defects_by_step(spark, sf):
    want = defaultdict(int)
    for r in rows(spark, sf, "defect_records"):
        want[r.run_card, r.router, r.step_id] += r.qty or 0
    got = [r.asDict() for r in daily_output.current_step_defect(spark, sf).collect()]
    order, qty = next(k for k in got[0] if k in ("manufacturing_od", "order_no", "router")), next(k for k in got[0] if "defect" in k)
    assert any(r[qty] for r in got)
    assert all((r[qty] or 0) == want.get((r[order], r[order], r["step_id"]), 0) for r in got)


def test_times_do_not_depend_on_zones(spark):
    import datetime as dt

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("select timestamp_ntz'2026-03-08 02:30:00' as gap, timestamp_ntz'1752-12-31 20:00:00' as old")
        got = df.select(as_text("gap"), drop_sentinel("old"), as_of_literal(dt.datetime(2026, 7, 1, 3)).cast("string")).first()
        assert tuple(got) == ("2026-03-08 02:30:00", None, "2026-07-01 03:00:00")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
