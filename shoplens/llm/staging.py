"""Intermediate tables on the cluster's shared storage."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.sources import storage


def shared_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under ``spark.checkpoint.dir``; a temporary one where that is unset (local runs only)."""
    if not spark.conf.get("spark.checkpoint.dir", None) and not spark.sparkContext.getCheckpointDir():
        if not spark.sparkContext.master.startswith("local["):
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder on shared storage")
        spark.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="shoplens-"))
    return storage.new_run_dir(spark, label)


def stage(df: DataFrame, label: str, codec: str = "snappy") -> DataFrame:
    """Write ``df`` once and read it back: later steps neither recompute it nor depend on the executors that did."""
    path = shared_folder(df.sparkSession, label)
    df.write.parquet(path, compression=codec)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_few(df: DataFrame, most: int) -> DataFrame:
    """``df`` (staged) marked for broadcast if it has at most ``most`` rows; otherwise Spark joins it by a shuffle."""
    return F.broadcast(df) if df.count() <= most else df


def without(docs: DataFrame, ids: DataFrame, most: int = 1_000_000) -> DataFrame:
    """``docs`` without the rows whose doc_id is among ``ids`` (doc_id); rows without an id stay."""
    return docs.join(broadcast_if_few(stage(ids, "dropped"), most), "doc_id", "left_anti").select(*docs.columns)


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")
