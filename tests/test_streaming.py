"""Streaming aggregates: files arriving in several runs, restarts from the checkpoint, replays.

The maintained tables must equal the batch computation over every file that arrived, whatever the
arrival order: late rows update their group, a repeated booking counts as often as it was booked,
and a micro-batch written twice (a replay after a failure) is counted once.
"""

import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from shoplens.plans import audit
from shoplens.sources.schemas import AUDIT_SCHEMA
from shoplens.streaming import audit_stats, upserts

OPS = "operation string, plant string, description string, sap_operation_gp string"
DEVICES = "device string, description string"


def _booking(gid, order, op, device, hours, kind, day, status=None):
    return (gid, "1100", order, order, 10, op, "op", device, Decimal("1"), f"E{gid}", "x", hours, kind, status,
            dt.datetime(2026, 3, day, 8, 0))


def _run_dirs(scratch):
    run = tempfile.mkdtemp(prefix="stream-", dir=scratch)
    return tuple(os.path.join(run, p) for p in ("inbox", "result", "checkpoint"))


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_replayed_batch_is_counted_once(spark, scratch):
    _, result, _ = _run_dirs(scratch)
    write = upserts.batch_writer(result, ["k"], ["v"])
    first = spark.createDataFrame([("k1", 1), ("k2", 5)], "k string, v int")
    write(first, 0)
    write(spark.createDataFrame([("k1", 3)], "k string, v int"), 1)
    write(spark.createDataFrame([("k1", 3)], "k string, v int"), 1)  # the same batch again after a restart
    assert _rows(upserts.current(spark, result, ["k"], ["v"])) == [("k1", 3), ("k2", 5)]


def test_whole_table_is_written_now_and_then(spark, scratch):
    _, result, _ = _run_dirs(scratch)
    write = upserts.batch_writer(result, ["k"], ["v"], fold_every=2)
    for batch_id, changed in enumerate([[("a", 1), ("b", 1)], [("a", 2)], [("c", 1)], [("b", 3)]]):
        write(spark.createDataFrame(changed, "k string, v int"), batch_id)
    write(spark.createDataFrame([("c", 1)], "k string, v int"), 2)  # again after a restart
    assert _rows(spark.read.parquet(f"{result}/batch_id=2")) == [("a", 2), ("b", 1), ("c", 1)]
    assert upserts._changes(spark, result).count() == 4
    assert _rows(upserts.current(spark, result, ["k"], ["v"])) == [("a", 2), ("b", 3), ("c", 1)]


def test_audit_daily_stats_with_late_rows(spark, scratch, sf):
    inbox, result, ckpt = _run_dirs(scratch)
    log = spark.read.schema(AUDIT_SCHEMA).parquet(os.path.join(sf, "etl_summary.parquet"))
    # arrival by id blocks; rows inserted late fall into earlier days of later blocks
    block = F.pmod(F.col("id"), F.lit(3))
    for i in range(3):
        log.filter(block == i).coalesce(1).write.mode("append").parquet(inbox)
        q = audit_stats.maintain(spark, audit_stats.audit_stream(spark, inbox, 1), result, ckpt)
        q.awaitTermination()
    got = audit_stats.read(spark, result)
    want = audit_stats.daily_stats_stream(audit.conform(spark.read.schema(AUDIT_SCHEMA).parquet(inbox)))
    assert _rows(got) == _rows(want)
    assert got.count() == log.filter(F.col("etl_date").isNotNull()).select(F.to_date("etl_date")).distinct().count()
