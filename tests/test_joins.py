"""The size-checked broadcast: a hint only for tables proven to be within the row bound."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F
from shoplens.operators.joins import broadcast_if_small
from shoplens.plans import daily_output
from shoplens.sources.schemas import ERP_TABLES, MES_TABLES

TABLES = MES_TABLES | ERP_TABLES
T0 = dt.datetime(2026, 5, 1, 8)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_broadcast_only_within_bound(spark):
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")  # no automatic broadcast: only the hint can pick one
    try:
        facts = spark.range(1000).select((F.col("id") % 50).alias("k"), F.col("id").alias("v"))
        dim = spark.range(50).select(F.col("id").alias("k"), (F.col("id") * 10).alias("w"))
        small = facts.join(broadcast_if_small(dim, max_rows=50), "k")
        big = facts.join(broadcast_if_small(dim, max_rows=49), "k")
        assert "BroadcastHashJoin" in _plan(small)
        assert "BroadcastHashJoin" not in _plan(big)
        assert "BroadcastHashJoin" not in _plan(facts.join(broadcast_if_small(dim, max_bytes=500), "k"))
        assert sorted(map(tuple, small.collect())) == sorted(map(tuple, big.collect()))
        assert small.count() == 1000
    finally:
        spark.conf.set(key, before)


@pytest.fixture
def table(spark, tmp_path):
    """A table of one row in a file, whose size Spark knows."""
    def stored(name, row, schema=None):
        spark.createDataFrame([row], schema or TABLES[name]).write.parquet(f"{tmp_path}/{name}")
        return spark.read.parquet(f"{tmp_path}/{name}")
    return stored


def test_steps_are_never_broadcast(table):
    """Tables that grow with the orders are shuffled, however small Spark takes them to be."""
    orders = table("work_orders", ("A", "P1", "M1", "desk", 10, 1, D(10), D(7), None, None, None, None, 3, "R"))
    steps = daily_output.order_steps(orders, table("router_steps", ("A", "01", 10, "cut")))
    records = table("step_records", ("A", "P1", "A", "01", 5, D(9), True, None))
    found = daily_output.prev_good(steps, records)
    assert "BroadcastHashJoin" not in _plan(found) and "SortMergeJoin" in _plan(found)
    assert [(r.prev_step_id, r.prev_good_qty) for r in found.collect()] == [(5, D(9))]


def _erp(table):
    return {
        "orders": table("erp_orders", (1, "1001", T0, "S", "R", "M1", "desk", D(10), "PCS")),
        "lines": table("erp_order_lines", (1, "steel", "Steel", D(4), "4", 10)),
        "stages": table("stages", ("M1", 10, 7, "saw"), "father string, stage_id int, stg_entry int, name string"),
        "codes": table("codes", (7, "S1"), "abs_entry int, code string")}
