"""Defect Pareto per station against its SQL form, and on small rows with repeated defect ids."""

from decimal import Decimal

import pytest

from shoplens.plans import defect_pareto as dp

DEFECTS = "ng_id bigint, run_card string, router string, step_id int, ng_code string, qty decimal(18,2)"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pareto_matches_sql(spark, data_root, same_rows, folder):
    d = f"{data_root}/{folder}"
    same_rows(dp.defect_pareto(spark, d), d, dp.DEFECT_PARETO_SQL)


def test_pareto_small(spark):
    wo = spark.createDataFrame([("A", "P1"), ("B", "P1")], "manufacturing_od string, plant string")
    rs = spark.createDataFrame([("A", "01", 10, "OP1"), ("A", "02", 10, "OP1"), ("B", "01", 10, "OP2")],
                               "router string, revision string, step_id int, operation string")
    ops = spark.createDataFrame([("OP1", "P1", "101"), ("OP2", "P1", None)],
                                "operation string, plant string, sap_operation_gp string")
    d = spark.createDataFrame([
        (1, "A", "A", 10, "NG01", Decimal("3")),
        (1, "A", "A", 10, "NG01", Decimal("3")),   # the same defect booked twice
        (2, "A", "A", 10, "NG02", Decimal("1")),
        (3, "A", "A", 10, "NG02", Decimal("1")),
        (None, "A", "A", 10, "NG03", Decimal("2")),
        (4, "B", "B", 10, "NG01", Decimal("5")),
        (5, "B", "B", 99, "NG01", Decimal("1")),   # a step the routing lacks
    ], DEFECTS)
    got = {(r.station_key, r.ng_code): r for r in dp.pareto(dp.station_defects(wo, rs, ops, d)).collect()}
    a = got[("101", "NG01")]
    assert (a.defect_qty, a.defect_rows, a.code_rank) == (Decimal("3.00"), 1, 1)
    assert a.share_pct == pytest.approx(3 / 7 * 100)
    # NG02 and NG03 tie at 2; the code decides the order
    b = got[("101", "NG02")]
    assert (b.defect_qty, b.defect_rows, b.code_rank) == (Decimal("2.00"), 2, 2)
    assert b.cumulative_pct == pytest.approx(5 / 7 * 100)
    c = got[("101", "NG03")]
    assert (c.code_rank, c.cumulative_pct) == (3, pytest.approx(100.0))
    assert got[("OP2", "NG01")].share_pct == pytest.approx(100.0)
    assert got[(None, "NG01")].defect_qty == Decimal("1.00")
