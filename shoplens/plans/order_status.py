"""Work order status report and the work-order level operators it is made of.

``order_status`` is one row per work order that has a material: zero-filled quantities, placeholder
dates removed, shop and ERP status labels (empty text when unmapped) and a completion delay class.
Everything is a projection and a filter over one scan of ``work_orders``: no shuffle at all, and the
``material IS NOT NULL`` filter reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions import codes
from shoplens.functions.dates import day_boundaries, drop_sentinel
from shoplens.functions.nulls import normalize_nulls, zero_if_null
from shoplens.sources.tables import TableSource

DEC = "decimal(18,2)"


# -- operators -----------------------------------------------------------------------------------

def order_labels(wo: DataFrame) -> DataFrame:
    """Type, sub-class, shop status and ERP status labels; unmapped or NULL codes give NULL."""
    return wo.select(
        F.col("manufacturing_od").alias("order_no"),
        codes.decode("mo_type", codes.ORDER_TYPE).alias("order_type"),
        codes.decode("type_sub_class", codes.ORDER_SUBCLASS).alias("order_subclass"),
        codes.decode("shop_ord_status", codes.SHOP_STATUS).alias("shop_status"),
        codes.decode("sap_ord_status", codes.ERP_STATUS).alias("erp_status"),
    )


def status_blank(wo: DataFrame) -> DataFrame:
    """Shop and ERP status labels with '' for unmapped or missing codes."""
    return wo.select(
        F.col("manufacturing_od").alias("order_no"),
        codes.decode("shop_ord_status", codes.SHOP_STATUS, "").alias("shop_status"),
        codes.decode("sap_ord_status", codes.ERP_STATUS, "").alias("erp_status"),
    )


def sentinel_dates(wo: DataFrame) -> DataFrame:
    """The four planned and actual dates with placeholders before 1753-01-01 turned to NULL."""
    return wo.select(
        F.col("manufacturing_od").alias("order_no"),
        drop_sentinel("planned_s_date").alias("planned_start"),
        drop_sentinel("planned_c_date").alias("planned_end"),
        drop_sentinel("actual_s_date").alias("actual_start"),
        drop_sentinel("actual_c_date").alias("actual_end"),
    )


def _delay_days():
    both = F.col("planned_c_date").isNotNull() & F.col("actual_c_date").isNotNull()
    days = F.when(both, day_boundaries("planned_c_date", "actual_c_date")).otherwise(F.lit(0)).cast("int")
    status = (
        F.when(~both, F.lit(""))
        .when(days > 0, F.lit(codes.DELAY_LATE))
        .when(days == 0, F.lit(codes.DELAY_ON_TIME))
        .otherwise(F.lit(codes.DELAY_EARLY))
    )
    return days, status


def delay_status(wo: DataFrame) -> DataFrame:
    """Calendar days from planned to actual completion (raw dates) and the delay class."""
    days, status = _delay_days()
    return wo.select(F.col("manufacturing_od").alias("order_no"), days.alias("end_delay_days"),
                     status.alias("delay_status"))


def quantity_gaps(wo: DataFrame) -> DataFrame:
    """Open quantity with NULL propagating, and done-minus-planned with NULL read as 0."""
    planned = zero_if_null("qty")
    done = zero_if_null("qty_done")
    return wo.select(
        F.col("manufacturing_od").alias("order_no"),
        (F.col("qty") - F.col("qty_done")).cast(DEC).alias("open_qty"),
        planned.alias("planned_qty"),
        done.alias("done_qty"),
        (done - planned).cast(DEC).alias("done_minus_planned"),
    )


# -- report --------------------------------------------------------------------------------------

def order_status(wo: DataFrame) -> DataFrame:
    """The order status report (one row per work order with a material)."""
    planned = zero_if_null("qty")
    done = zero_if_null("qty_done")
    days, status = _delay_days()
    return wo.filter(F.col("material").isNotNull()).select(
        F.col("manufacturing_od").alias("order_no"),
        "material",
        "material_desc",
        planned.alias("planned_qty"),
        drop_sentinel("planned_s_date").alias("planned_start"),
        drop_sentinel("planned_c_date").alias("planned_end"),
        done.alias("done_qty"),
        (done - planned).cast(DEC).alias("done_minus_planned"),
        drop_sentinel("actual_s_date").alias("actual_start"),
        drop_sentinel("actual_c_date").alias("actual_end"),
        codes.decode("shop_ord_status", codes.SHOP_STATUS, "").alias("shop_status"),
        codes.decode("sap_ord_status", codes.ERP_STATUS, "").alias("erp_status"),
        days.alias("end_delay_days"),
        status.alias("delay_status"),
    )


# -- jobs over a source folder ---------------------------------------------------------------------

def _wo(spark: SparkSession, source: str | TableSource) -> DataFrame:
    src = source if isinstance(source, TableSource) else TableSource(spark, source)
    return src.read("work_orders")


def report_order_status(spark: SparkSession, source: str | TableSource) -> DataFrame:
    return order_status(_wo(spark, source))


def decode_order_labels(spark: SparkSession, source: str | TableSource) -> DataFrame:
    return order_labels(_wo(spark, source))


def decode_status_blank(spark: SparkSession, source: str | TableSource) -> DataFrame:
    return status_blank(_wo(spark, source))


def sentinel_dates_job(spark: SparkSession, source: str | TableSource) -> DataFrame:
    return sentinel_dates(_wo(spark, source))


def order_delay_status(spark: SparkSession, source: str | TableSource) -> DataFrame:
    return delay_status(_wo(spark, source))


def order_quantity_gaps(spark: SparkSession, source: str | TableSource) -> DataFrame:
    return quantity_gaps(_wo(spark, source))


def null_normalize(spark: SparkSession, source: str | TableSource, table: str = "work_orders") -> DataFrame:
    src = source if isinstance(source, TableSource) else TableSource(spark, source)
    return normalize_nulls(src.read(table))


# -- SQL forms (DuckDB dialect), used to check the DataFrame plans ---------------------------------

_SHOP_BLANK = codes.decode_sql("shop_ord_status", codes.SHOP_STATUS, "")
_ERP_BLANK = codes.decode_sql("sap_ord_status", codes.ERP_STATUS, "")

ORDER_LABELS_SQL = f"""
SELECT manufacturing_od AS order_no,
       {codes.decode_sql("mo_type", codes.ORDER_TYPE)} AS order_type,
       {codes.decode_sql("type_sub_class", codes.ORDER_SUBCLASS)} AS order_subclass,
       {codes.decode_sql("shop_ord_status", codes.SHOP_STATUS)} AS shop_status,
       {codes.decode_sql("sap_ord_status", codes.ERP_STATUS)} AS erp_status
FROM work_orders
"""

STATUS_BLANK_SQL = f"""
SELECT manufacturing_od AS order_no, {_SHOP_BLANK} AS shop_status, {_ERP_BLANK} AS erp_status
FROM work_orders
"""

SENTINEL_DATES_SQL = """
SELECT manufacturing_od AS order_no,
       CASE WHEN planned_s_date >= TIMESTAMP '1753-01-01' THEN planned_s_date END AS planned_start,
       CASE WHEN planned_c_date >= TIMESTAMP '1753-01-01' THEN planned_c_date END AS planned_end,
       CASE WHEN actual_s_date >= TIMESTAMP '1753-01-01' THEN actual_s_date END AS actual_start,
       CASE WHEN actual_c_date >= TIMESTAMP '1753-01-01' THEN actual_c_date END AS actual_end
FROM work_orders
"""

QUANTITY_GAPS_SQL = """
SELECT manufacturing_od AS order_no,
       CAST(qty - qty_done AS DECIMAL(18,2)) AS open_qty,
       CAST(COALESCE(qty, 0) AS DECIMAL(18,2)) AS planned_qty,
       CAST(COALESCE(qty_done, 0) AS DECIMAL(18,2)) AS done_qty,
       CAST(COALESCE(qty_done, 0) - COALESCE(qty, 0) AS DECIMAL(18,2)) AS done_minus_planned
FROM work_orders
"""

NULL_NORMALIZE_SQL = """
SELECT COALESCE(manufacturing_od, '') AS manufacturing_od, COALESCE(plant, '') AS plant,
       COALESCE(material, '') AS material, COALESCE(material_desc, '') AS material_desc,
       COALESCE(mo_type, 0) AS mo_type, COALESCE(type_sub_class, 0) AS type_sub_class,
       CAST(COALESCE(qty, 0) AS DECIMAL(18,2)) AS qty, CAST(COALESCE(qty_done, 0) AS DECIMAL(18,2)) AS qty_done,
       planned_s_date, planned_c_date, actual_s_date, actual_c_date,
       COALESCE(shop_ord_status, 0) AS shop_ord_status, COALESCE(sap_ord_status, '') AS sap_ord_status
FROM work_orders
"""
