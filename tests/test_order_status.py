import datetime as dt
from decimal import Decimal

from pyspark.sql import types as T

from shoplens.plans import order_status as osr
from shoplens.sources.schemas import MES_TABLES


def test_operators_match_sql(spark, sf, same_rows):
    same_rows(osr.decode_order_labels(spark, sf), sf, osr.ORDER_LABELS_SQL)
    same_rows(osr.decode_status_blank(spark, sf), sf, osr.STATUS_BLANK_SQL)
    same_rows(osr.sentinel_dates_job(spark, sf), sf, osr.SENTINEL_DATES_SQL)
    same_rows(osr.order_quantity_gaps(spark, sf), sf, osr.QUANTITY_GAPS_SQL)
    same_rows(osr.null_normalize(spark, sf), sf, osr.NULL_NORMALIZE_SQL)


def test_report_and_delays_order_by_order(spark, sf):
    shown = {1: "延遲", 0: "如期", -1: "提前"}
    orders = {r.manufacturing_od: r for r in spark.read.parquet(f"{sf}/work_orders.parquet").collect()}
    delays = {}
    for number, o in orders.items():
        known = o.planned_c_date is not None and o.actual_c_date is not None
        days = (o.actual_c_date.date() - o.planned_c_date.date()).days if known else 0
        delays[number] = (days, shown[(days > 0) - (days < 0)] if known else "")
    assert {r.order_no: tuple(r)[1:] for r in osr.order_delay_status(spark, sf).collect()} == delays
    report = {r.order_no: r for r in osr.report_order_status(spark, sf).collect()}
    assert report.keys() == {n for n, o in orders.items() if o.material is not None}
    floor = dt.datetime(1753, 1, 1)
    for number, r in report.items():
        o = orders[number]
        dates = [d if d is not None and d >= floor else None for d in (o.planned_s_date, o.planned_c_date, o.actual_s_date, o.actual_c_date)]
        qty, done = o.qty or 0, o.qty_done or 0
        assert (r.material, r.material_desc, r.planned_qty, r.done_qty, r.done_minus_planned) == (o.material, o.material_desc, qty, done, done - qty)
        assert [r.planned_start, r.planned_end, r.actual_start, r.actual_end] == dates and (r.end_delay_days, r.delay_status) == delays[number]


def _orders(spark, rows):
    return spark.createDataFrame(rows, MES_TABLES["work_orders"])


def test_edge_rows(spark):
    t = dt.datetime
    rows = [
        # late by one midnight, placeholder planned start, unmapped codes, NULL quantities
        ("A", "P1", "m", " desc\t", 13, 15, None, Decimal("2.00"), t(1700, 1, 1), t(2026, 1, 1, 23, 59),
         None, t(2026, 1, 2, 0, 1), 99, "X"),
        # same day, exactly the sentinel boundary kept, over-production
        ("B", "P1", "m", "x", 10, 1, Decimal("5.00"), Decimal("7.00"), t(1753, 1, 1), t(2026, 1, 1, 0, 1),
         None, t(2026, 1, 1, 23, 59), 1, "P"),
        # NULL material dropped from the report
        ("C", "P2", None, None, None, None, None, None, None, None, None, None, None, None),
        # early, NULL actual end gives '' and 0
        ("D", "P2", "m", "", 12, 14, Decimal("1.00"), None, None, t(2026, 3, 5), None, None, 13, " L"),
    ]
    wo = _orders(spark, rows)
    rep = {r.order_no: r for r in osr.order_status(wo).collect()}
    assert set(rep) == {"A", "B", "D"}
    a, b, d = rep["A"], rep["B"], rep["D"]
    assert (a.end_delay_days, a.delay_status) == (1, "延遲")
    assert a.planned_start is None and a.shop_status == "" and a.erp_status == ""
    assert a.planned_qty == Decimal("0.00") and a.done_minus_planned == Decimal("2.00")
    assert a.material_desc == " desc\t"
    assert (b.end_delay_days, b.delay_status) == (0, "如期") and b.planned_start == t(1753, 1, 1)
    assert b.shop_status == "已核" and b.erp_status == "已計畫"
    assert (d.end_delay_days, d.delay_status) == (0, "") and d.erp_status == ""
    lab = {r.order_no: r for r in osr.order_labels(wo).collect()}
    assert lab["A"].order_type is None and lab["B"].order_type == "一般" and lab["D"].order_subclass == "整修工單"
    gaps = {r.order_no: r for r in osr.quantity_gaps(wo).collect()}
    assert gaps["B"].open_qty == Decimal("-2.00") and gaps["A"].open_qty is None


def test_null_normalize_idempotent(spark, sf):
    from shoplens.functions.nulls import normalize_nulls

    wo = spark.read.parquet(f"{sf}/work_orders.parquet")
    once = normalize_nulls(wo)
    twice = normalize_nulls(once)
    assert [(f.name, f.dataType) for f in once.schema] == [(f.name, f.dataType) for f in wo.schema]
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    ts = [f.name for f in wo.schema.fields if isinstance(f.dataType, T.TimestampNTZType)]
    assert once.filter(" OR ".join(f"{c} IS NULL" for c in ts)).count() == wo.filter(
        " OR ".join(f"{c} IS NULL" for c in ts)).count()
