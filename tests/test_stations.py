"""Station lead times, queues and defect alarms against their SQL forms and hand-made rows."""

import datetime as dt

import numpy as np
import pytest

from shoplens.operators.quantiles import exact_quantiles
from shoplens.plans import stations


@pytest.mark.parametrize("job, sql", [
    (stations.station_lead_time, stations.STATION_LEAD_TIME_SQL), (stations.station_wip, stations.STATION_WIP_SQL),
    (stations.defect_rate_alarms, stations.DEFECT_RATE_ALARMS_SQL), (stations.order_finish_forecast, stations.ORDER_FINISH_FORECAST_SQL)])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_against_sql(spark, data_root, same_rows, job, sql, scale):
    folder = f"{data_root}/{scale}"
    same_rows(job(spark, folder), folder, sql)


@pytest.mark.parametrize("accuracy", [100, 10_000])
def test_exact_quantiles(spark, accuracy):
    rng = np.random.default_rng(8)
    groups = {"many": rng.normal(size=40_000), "ties": rng.integers(0, 3, 20_000) * 1.0, "few": rng.random(7), "one": np.array([4.0]), None: rng.random(300)}
    rows = [(k, float(v)) for k, values in groups.items() for v in values] + [("few", None), ("none", None)]
    shares = {"least": 0.0, "tenth": 0.1, "half": 0.5, "most": 0.9995, "all": 1.0}
    got = exact_quantiles(spark.createDataFrame(rows, "k string, v double").repartition(7), ["k"], "v", shares, accuracy).collect()
    want = {k: tuple(np.sort(v)[max(int(np.ceil(s * len(v))), 1) - 1] for s in shares.values()) for k, v in groups.items()}
    assert {r.k: tuple(r)[1:] for r in got} == want


ORDERS = "manufacturing_od string, actual_c_date timestamp_ntz"
RECORDS = "plant string, run_card string, router string, revision string, step_id int, update_dd timestamp_ntz, qty_completed decimal(18,2)"
STEPS = "router string, revision string, step_id int, operation string"


def test_queue_over_days(spark):
    def day(d, h=12):
        return dt.datetime(2026, 3, d, h)

    steps = spark.createDataFrame([("A", "01", 10, "cut"), ("A", "01", 20, "weld"), ("A", "01", 30, None), ("B", "01", 10, "cut"), ("B", "01", 20, "weld")], STEPS)
    records = spark.createDataFrame([
        ("P", "A", "A", "01", 10, day(1), None), ("P", "A", "A", "01", 20, day(4, 0), None),
        ("P", "B", "B", "01", 10, day(2, 0), None), ("P", "A", "A", "01", 99, day(1), None), ("P", "B", "B", "01", 20, None, None)], RECORDS)
    orders = spark.createDataFrame([("A", None), ("B", day(3, 1))], ORDERS)
    got = {tuple(r) for r in stations.work_in_progress(orders, records, steps).collect()}
    d = [None, *(dt.date(2026, 3, k) for k in range(1, 9))]
    # A waits for welding from the 1st until midnight before the 4th, then for the last step for good; B waits on the 2nd
    assert got == {("P", "weld", d[1], d[1], 1), ("P", "weld", d[2], d[2], 2), ("P", "weld", d[3], d[3], 1), ("P", None, d[4], None, 1)}


def test_alarm_above_the_limit(spark):
    steps = spark.createDataFrame([("A", "01", k, "cut") for k in range(20)], STEPS)
    records = spark.createDataFrame([("P", "A", "A", "01", k, dt.datetime(2026, 1, k + 1), 100) for k in range(20)],
                                    RECORDS.replace("decimal(18,2)", "int"))
    defects = spark.createDataFrame([(k, "A", "A", k, 1) for k in range(20)] + [(99, "A", "A", 7, 30)] * 2, "ng_id long, run_card string, router string, step_id int, qty int")
    alarms = {r.day.day: r for r in stations.rate_alarms(records, defects, steps).collect()}
    assert [k for k, r in alarms.items() if r.alarm] == [8] and alarms[8].defect_qty == 31 and alarms[8].inspected_qty == 131
    assert alarms[1].usual_rate == pytest.approx(50 / 2050)


def test_forecast(spark):
    at = dt.datetime(2026, 3, 1)
    hours = dt.timedelta(hours=1)
    steps = spark.createDataFrame([(r, "01", k, op) for r in "ABC" for k, op in ((10, "cut"), (20, "weld"), (30, "pack"), (40, "ship"))], STEPS)
    records = spark.createDataFrame(
        [("P", "A", "A", "01", 10, at, None), ("P", "A", "A", "01", 20, at + 30 * hours, None), ("P", "A", "A", "01", 30, at + 40 * hours, None),
         ("P", "B", "B", "01", 10, at, None), ("P", "C", "C", "01", 10, at, None)], RECORDS)
    orders = spark.createDataFrame([("A", at, at), ("B", None, at + 24 * hours), ("C", at, at)], ORDERS + ", planned_c_date timestamp_ntz")
    got = [tuple(r) for r in stations.finish_forecast(orders, records, steps).collect()]
    # only B is unfinished: welding takes 30 hours and packing 10; shipping was never recorded
    assert got == [("B", "P", "B", "01", 3, 1, at + 40 * hours, at + 24 * hours, 0)]
