"""Code-to-label decoding.

The shop-floor and ERP systems store statuses, order types and station groups as short codes. The
reports show them with fixed Chinese labels; the labels are data and must match exactly.

A decode is a searched CASE over literal codes, so it stays a JVM expression inside whole-stage
codegen. Codes compare exactly (no trimming, case matters). ``default`` is the value for an
unmapped or NULL code: NULL for most reports, the empty string for the order status and material
loss reports.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Work order type (MO_TYPE): 10 general, 11 special, 12 disassembly.
ORDER_TYPE = {10: "一般", 11: "特殊", 12: "拆卸"}

# Work order sub-class (TYPE_SUB_CLASS), codes 1 to 14.
ORDER_SUBCLASS = {
    1: "計畫生產",
    2: "接單生產",
    3: "試樣生產",
    4: "組裝工單",
    5: "維修工單",
    6: "拆卸工單",
    7: "委外工單",
    8: "計畫包裝",
    9: "計畫再生",
    10: "重工工單",
    11: "試做生產",
    12: "試產生產",
    13: "卸料工單",
    14: "整修工單",
}

# Shop-floor order status (SHOP_ORD_STATUS).
SHOP_STATUS = {1: "已核", 2: "生管已派", 3: "加工中", 9: "完成", 10: "SAP已核", 12: "已結", 13: "製造已派"}

# ERP order status as copied into the shop-floor order (SAP_ORD_STATUS).
ERP_STATUS = {"P": "已計畫", "R": "已核發", "C": "已取消", "L": "已結"}

# Station group names used by the daily output report (codes are text).
STATION_OUTPUT = {
    "101": "填充",
    "102": "中站",
    "103": "組裝",
    "104": "包裝",
    "105": "布套組裝",
    "111": "塑膠射出",
    "112": "上膠",
    "113": "車縫",
    "114": "裁切",
    "201": "攪料",
    "202": "碳線",
    "203": "打摺",
    "204": "貼邊",
    "205": "組框",
    "206": "組裝",
    "207": "上膠",
    "208": "包裝",
}

# Station group names used by the material loss report: 207 is packing here and 208 is absent.
STATION_LOSS = {
    "201": "攪料",
    "202": "碳線",
    "203": "打摺",
    "204": "貼邊",
    "205": "組框",
    "206": "組裝",
    "207": "包裝",
    "101": "填充",
    "104": "包裝",
}

# Routing step completion flag (RCD_STEP.DONE): true done, false in progress.
STEP_DONE = {True: "已完成", False: "加工中"}

# Completion delay classes: late, on time, early.
DELAY_LATE, DELAY_ON_TIME, DELAY_EARLY = "延遲", "如期", "提前"

# ERP production order type and status.
ERP_ORDER_TYPE = {"S": "標準", "P": "特殊", "D": "拆卸"}
ERP_ORDER_STATUS = {"R": "已核發", "L": "已結", "C": "已取消"}

# ERP order line item types: 4 is an inventory item, 290 a resource.
ITEM_TYPE_ITEM, ITEM_TYPE_RESOURCE = "4", "290"


def decode(code: Column | str, mapping: dict, default: str | None = None) -> Column:
    """Label ``code`` by ``mapping``; unmapped and NULL codes give ``default``."""
    c = F.col(code) if isinstance(code, str) else code
    expr = None
    for k, label in mapping.items():
        cond = c == F.lit(k)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if default is not None:
        expr = expr.otherwise(F.lit(default))
    return expr


def decode_sql(code: str, mapping: dict, default: str | None = None) -> str:
    """The same decode as SQL text (used by the SQL forms of the reports)."""
    def lit(v):
        if isinstance(v, bool):
            return "TRUE" if v else "FALSE"
        if isinstance(v, (int, float)):
            return str(v)
        return "'" + str(v).replace("'", "''") + "'"

    arms = " ".join(f"WHEN {code} = {lit(k)} THEN {lit(v)}" for k, v in mapping.items())
    tail = f" ELSE {lit(default)}" if default is not None else ""
    return f"CASE {arms}{tail} END"
