"""Keyed result tables maintained by a streaming aggregation.

A streaming ``groupBy().agg()`` in update mode emits, per micro-batch, the new totals of exactly
the keys that batch touched; the running totals themselves live in Spark's checkpointed state store,
by default in RocksDB, which keeps them on disk instead of in the executors' heap. Each batch's updated rows are written to their own
partition ``batch_id=<n>`` of the result folder with an overwrite, so a batch replayed after a
restart replaces its own earlier attempt instead of adding to it: the sink is idempotent and the
whole pipeline exactly-once. The current table is the newest row per key across partitions. Every
``FOLD_EVERY`` batches a partition takes the whole current table instead of the changed rows alone, and
readers start from the newest of these, so a read doesn't grow with the age of the stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.sources import storage


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


FOLD_EVERY = 50
#: Marks a partition that holds the whole table.
FOLDED = "_FOLDED"


def _changes(spark: SparkSession, result_path: str, before: int | None = None) -> DataFrame:
    """The rows written since the newest whole table, that one included, up to the batch ``before``."""
    batches = sorted(int(d.removeprefix("batch_id=")) for d in storage.list_dirs(spark, result_path) if d.startswith("batch_id="))
    earlier = [n for n in batches if before is None or n < before]
    since = next((n for n in reversed(earlier) if storage.exists(spark, f"{result_path}/batch_id={n}/{FOLDED}")), 0)
    log = spark.read.parquet(result_path).filter(F.col("batch_id") >= since)
    return log if before is None else log.filter(F.col("batch_id") < before)


def _newest(log: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def batch_writer(result_path: str, keys: Sequence[str], values: Sequence[str], fold_every: int = FOLD_EVERY):
    def write(batch: DataFrame, batch_id: int) -> None:
        target, fold = f"{result_path}/batch_id={batch_id}", batch_id > 0 and batch_id % fold_every == 0
        if fold:
            earlier = _changes(batch.sparkSession, result_path, before=batch_id)
            batch = _newest(earlier.unionByName(batch.withColumn("batch_id", F.lit(batch_id))), keys, values)
        batch.write.mode("overwrite").parquet(target)
        if fold:
            storage.touch(batch.sparkSession, f"{target}/{FOLDED}")
    return write


def start(agg: DataFrame, result_path: str, checkpoint: str, keys: Sequence[str], values: Sequence[str], *, available_now: bool = True,
          processing_time: str | None = None, name: str | None = None, state_store: str = ROCKSDB) -> StreamingQuery:
    """Start maintaining ``agg`` (a streaming aggregation) as a keyed table at ``result_path``.

    A query that restarts keeps the state store its checkpoint was begun with.
    """
    w = agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(
        batch_writer(result_path, keys, values))
    if name:
        w = w.queryName(name)
    if processing_time:
        w = w.trigger(processingTime=processing_time)
    elif available_now:
        w = w.trigger(availableNow=True)
    conf = agg.sparkSession.conf
    before = conf.get(STATE_STORE)
    conf.set(STATE_STORE, state_store)
    try:
        return w.start()  # the query keeps the settings of this moment
    finally:
        conf.set(STATE_STORE, before)


def current(spark: SparkSession, result_path: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The newest row per key (the table as of the last completed batch)."""
    return _newest(_changes(spark, result_path), keys, values)
