"""Daily ETL statistics kept current as audit rows are appended.

Audit rows arrive as a stream (new files of the append-only audit log). Some are inserted late,
with an ``etl_date`` earlier than rows already seen; the stateful aggregation per calendar day has
no watermark, so a late row updates its own day. The result equals the batch daily statistics over
the whole log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.functions.dates import TEXT_DAY, as_text
from shoplens.sources.schemas import AUDIT_SCHEMA
from shoplens.streaming import upserts

KEYS = ("execution_date",)
VALUES = ("total_executions", "mes_executions", "sap_executions", "total_rows")


def audit_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    r = spark.readStream.schema(AUDIT_SCHEMA)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(folder)


def daily_stats_stream(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("etl_date").isNotNull()).groupBy(
        as_text("etl_date", TEXT_DAY).alias("execution_date")).agg(
        F.count(F.lit(1)).alias("total_executions"),
        F.count_if(F.col("source_type") == "MES").alias("mes_executions"),
        F.count_if(F.col("source_type") == "SAP").alias("sap_executions"),
        F.sum("row_count").cast("bigint").alias("total_rows"),
    )


def maintain(spark: SparkSession, rows: DataFrame, result_path: str, checkpoint: str, **trigger) -> StreamingQuery:
    return upserts.start(daily_stats_stream(rows), result_path, checkpoint, KEYS, VALUES, **trigger)


def read(spark: SparkSession, result_path: str) -> DataFrame:
    return upserts.current(spark, result_path, KEYS, VALUES).orderBy(F.col("execution_date").desc())
