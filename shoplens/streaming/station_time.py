"""Actual labour and machine hours per order and station, kept current as bookings arrive.

Bookings (``work_hours`` rows) arrive as a stream in any order, also weeks after the work and
sometimes twice. The stream is enriched with the operation and device masters (stream-static joins
against size-checked broadcasts), and summed per (plant, order, station, kind) by a stateful
streaming aggregation without a watermark: nothing is dropped for lateness, a late booking updates
its own group. The result is the same as ``actual_hours`` over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shoplens.plans.time_variance import actual_hours, enriched_hours
from shoplens.sources.schemas import MES_TABLES
from shoplens.streaming import upserts

KEYS = ("plant", "manufacturing_od", "station_key", "component_type")
VALUES = ("total_time",)


def booking_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Bookings appearing as Parquet files in ``folder``, read as a stream."""
    r = spark.readStream.schema(MES_TABLES["work_hours"])
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(folder)


def station_time_stream(bookings: DataFrame, ops: DataFrame, devices: DataFrame) -> DataFrame:
    """The streaming aggregation of booked hours."""
    return actual_hours(enriched_hours(bookings, ops, devices))


def maintain(spark: SparkSession, bookings: DataFrame, ops: DataFrame, devices: DataFrame, result_path: str,
             checkpoint: str, **trigger) -> StreamingQuery:
    return upserts.start(station_time_stream(bookings, ops, devices), result_path, checkpoint, KEYS, VALUES, **trigger)


def read(spark: SparkSession, result_path: str) -> DataFrame:
    return upserts.current(spark, result_path, KEYS, VALUES)
