"""Declared schemas: the source tables the reports read and the audit log.

The source schemas are what the reports need from each table; ``check_source_tables`` compares a
source against them before a load. The audit log schema is the one every load appends to.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
B = T.BooleanType()
TS = T.TimestampNTZType()
D2 = T.DecimalType(18, 2)
D4 = T.DecimalType(18, 4)


def _schema(*cols) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


# Shop-floor (MES) source tables.
MES_TABLES: dict[str, T.StructType] = {
    "work_orders": _schema(
        ("manufacturing_od", S), ("plant", S), ("material", S), ("material_desc", S),
        ("mo_type", I), ("type_sub_class", I), ("qty", D2), ("qty_done", D2),
        ("planned_s_date", TS), ("planned_c_date", TS), ("actual_s_date", TS), ("actual_c_date", TS),
        ("shop_ord_status", I), ("sap_ord_status", S),
    ),
    "router_steps": _schema(("router", S), ("revision", S), ("step_id", I), ("operation", S)),
    "step_records": _schema(
        ("run_card", S), ("plant", S), ("router", S), ("revision", S), ("step_id", I),
        ("qty_completed", D2), ("done", B), ("update_dd", TS),
    ),
    "defect_records": _schema(
        ("ng_id", L), ("run_card", S), ("router", S), ("step_id", I), ("ng_code", S), ("qty", D2),
        ("created_dd", TS),
    ),
    "batch_records": _schema(
        ("batch_no", S), ("run_card", S), ("step_id", I), ("status", I), ("in_qty", D2), ("created_dd", TS),
    ),
    "operations": _schema(("operation", S), ("plant", S), ("description", S), ("sap_operation_gp", S)),
    "devices": _schema(("device", S), ("description", S)),
    "work_hours": _schema(
        ("group_id", L), ("plant", S), ("manufacturing_od", S), ("run_card", S), ("step_id", I),
        ("operation", S), ("operation_desc", S), ("device", S), ("at_qty", D2), ("component", S),
        ("component_desc", S), ("at_sub", S), ("component_type", S), ("status", I), ("report_time", TS),
    ),
    "bom_standard": _schema(
        ("log_id", L), ("manufacturing_od", S), ("plant", S), ("erp_path", S), ("erp_pathname", S),
        ("material", S), ("qty", D2), ("log_time", TS),
    ),
    "bom_components": _schema(("bom", S), ("plant", S), ("component", S), ("qty", D4), ("assy_op", S)),
    "feeds": _schema(
        ("feed_id", L), ("plant", S), ("manufacturing_od", S), ("material", S), ("operation", S),
        ("device", S), ("in_qty", D2), ("feed_time", TS),
    ),
}

# Floor and planning assignments and the user table of the shop-floor system (dispatch report).
DISPATCH_TABLES: dict[str, T.StructType] = {
    "floor_assign": _schema(
        ("manufacturing_od", S), ("step_id", I), ("operation_desc", S), ("device_desc", S),
        ("user_name", S), ("qty_m", D2), ("created_u_id", S), ("update_dd", TS),
    ),
    "plan_assign": _schema(
        ("manufacturing_od", S), ("step_id", I), ("operation_desc", S), ("device_desc", S),
        ("qty_m", D2), ("user_cnt", I), ("created_u_id", S), ("update_dd", TS),
    ),
    "users": _schema(("user_id", S), ("user_name", S)),
}

# ERP production order tables (production order report).
ERP_TABLES: dict[str, T.StructType] = {
    "erp_orders": _schema(
        ("docentry", L), ("docnum", S), ("start_date", TS), ("type", S), ("status", S),
        ("itemcode", S), ("prodname", S), ("plannedqty", D2), ("uom", S),
    ),
    "erp_order_lines": _schema(
        ("docentry", L), ("itemcode", S), ("item_name", S), ("plannedqty", D4), ("item_type", S),
        ("stage_id", I),
    ),
    "receipts": _schema(("base_ref", S), ("itemcode", S), ("quantity", D2)),
    "issues": _schema(("base_ref", S), ("itemcode", S), ("quantity", D2)),
    "stages": _schema(("father", S), ("stage_id", I), ("stg_entry", I), ("name", S)),
    "stage_codes": _schema(("abs_entry", I), ("code", S)),
    "items": _schema(("itemcode", S), ("invntry_uom", S)),
    "resources": _schema(("vis_res_code", S), ("unit_of_msr", S)),
}

# Every table that a report reads, by name.
SOURCE_TABLES = MES_TABLES | DISPATCH_TABLES | ERP_TABLES

# The ETL audit log: one row per loaded report and one summary row per run.
AUDIT_SCHEMA = _schema(
    ("id", L), ("timestamp", TS), ("source_type", S), ("query_name", S), ("target_table", S),
    ("row_count", L), ("etl_date", TS), ("summary_type", S), ("etl_status", S), ("mes_status", S),
    ("sap_status", S), ("mes_rows", L), ("sap_rows", L),
)

# Columns added to the audit log after its first version; older rows lack them.
AUDIT_LATER_COLUMNS = ("summary_type", "etl_status", "mes_status", "sap_status", "mes_rows", "sap_rows")

# Group status texts written to the audit log: success, failed, skipped.
STATUS_OK, STATUS_FAILED, STATUS_SKIPPED = "成功", "失敗", "跳過"
