"""Table profiling for exploration: previews, row counts, column structure and value distributions.

Every profile is one aggregation over the table (partial aggregation on the executors, only
partial results shuffled) followed, for distributions, by an ordered ``limit``: the distribution
of a column never leaves the cluster except for the rows asked for.

The distribution form follows the column type: text by frequency, numbers by value, dates by day,
anything else by its text form. ``approx_top_values`` finds the most frequent values of a huge
column from per-partition summaries instead of a full group-by.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.dates import TEXT_DAY, as_text
from shoplens.functions.nulls import null_cells
from shoplens.sources.tables import TableSource

DEFAULT_LIMIT = 1000
NULLABLE_YES, NULLABLE_NO = "是", "否"

# Source tables of the shop-floor data set, in the order the exploration page lists them.
DATASET_TABLES = (
    "work_orders", "router_steps", "step_records", "defect_records", "batch_records", "operations",
    "devices", "work_hours", "bom_standard", "bom_components", "feeds", "etl_summary",
)


def _src(spark, source) -> TableSource:
    return source if isinstance(source, TableSource) else TableSource(spark, source)


def _q(c: str):
    return F.col(f"`{c}`")


# -- previews and counts ---------------------------------------------------------------------------

def preview(df: DataFrame, n: int = 100, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows (5 to 1000) by ``order_by`` (default: the first column), values as stored."""
    if not isinstance(n, int) or isinstance(n, bool) or not 5 <= n <= 1000:
        raise ValueError(f"preview size must be an integer from 5 to 1000, got {n!r}")
    keys = list(order_by) if order_by else [df.columns[0]]
    return df.orderBy(*[_q(k).asc() for k in keys]).limit(n)


def row_counts(frames: dict[str, DataFrame]) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in frames.items()]
    return _union(parts)


def null_counts(frames: dict[str, DataFrame]) -> DataFrame:
    parts = [df.agg(null_cells(df).alias("null_cells")).select(F.lit(name).alias("table_name"), "null_cells")
             for name, df in frames.items()]
    return _union(parts)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- column structure ------------------------------------------------------------------------------

def type_name(t: T.DataType) -> str:
    """SQL type name: 'decimal(18,2)', 'string', 'int', 'bigint', 'timestamp_ntz', ..."""
    return t.simpleString()


def column_stats(df: DataFrame, approx: bool = False, rsd: float = 0.01, exact_below: int = 1000) -> DataFrame:
    """One row per column: name, type, nullability, position, NULL count and distinct count.

    Exact counts group each column by itself: a columnar source reads every column once, and only its
    distinct values are shuffled. With ``approx`` the counts come from HyperLogLog++ sketches (relative standard deviation ``rsd``);
    columns whose estimate is small are then counted exactly, so a count below ``exact_below`` is
    always exact.
    """
    fields = df.schema.fields
    if not approx:
        return _union([_exact_stats(df, i) for i in range(len(fields))]).orderBy("ordinal_position")
    nulls = [F.count_if(_q(f.name).isNull()).alias(f"n{i}") for i, f in enumerate(fields)]
    est = df.agg(*[F.approx_count_distinct(_q(f.name), rsd).alias(f"d{i}") for i, f in enumerate(fields)]).first()
    margin = exact_below * (1 + 10 * rsd)
    dist = []
    for i, f in enumerate(fields):
        if est[f"d{i}"] <= margin:
            dist.append(F.count_distinct(_q(f.name)).alias(f"d{i}"))
        else:
            dist.append(F.lit(est[f"d{i}"]).cast("bigint").alias(f"d{i}"))
    stats = df.agg(*nulls, *dist)
    arms = []
    for i, f in enumerate(fields):
        arms += [F.lit(f.name), F.lit(type_name(f.dataType)), F.lit(NULLABLE_YES if f.nullable else NULLABLE_NO),
                 F.lit(i + 1), F.col(f"n{i}").cast("bigint"), F.col(f"d{i}").cast("bigint")]
    rows = stats.select(F.inline(F.array(*[
        F.struct(*[a.alias(n) for a, n in zip(arms[j:j + 6], (
            "column_name", "data_type", "is_nullable", "ordinal_position", "null_count", "distinct_count"))])
        for j in range(0, len(arms), 6)])))
    return rows.orderBy("ordinal_position")


def _exact_stats(df: DataFrame, position: int) -> DataFrame:
    """The row of ``column_stats`` for the column at ``position`` (from 0)."""
    f = df.schema.fields[position]
    values = df.select(_q(f.name).alias("value")).groupBy("value").agg(F.count(F.lit(1)).alias("rows"))
    return values.agg(F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("rows"))), F.lit(0)).alias("null_count"),
                      F.count("value").alias("distinct_count")).select(
        F.lit(f.name).alias("column_name"), F.lit(type_name(f.dataType)).alias("data_type"),
        F.lit(NULLABLE_YES if f.nullable else NULLABLE_NO).alias("is_nullable"),
        F.lit(position + 1).alias("ordinal_position"), "null_count", "distinct_count")


# -- distributions ---------------------------------------------------------------------------------

def _kind(t: T.DataType) -> str:
    if isinstance(t, (T.StringType, T.VarcharType, T.CharType)):
        return "text"
    if isinstance(t, (T.IntegralType, T.DecimalType, T.FloatType, T.DoubleType)):
        return "numeric"
    if isinstance(t, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return "date"
    return "other"


def dist_text(df: DataFrame, column: str, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """The ``limit`` most frequent non-NULL values: count descending, ties by value (binary order)."""
    c = _q(column)
    return (df.filter(c.isNotNull()).groupBy(c.cast("string").alias("value")).agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").desc(), F.col("value").asc()).limit(limit))


def _smallest(df: DataFrame, column: str, limit: int) -> DataFrame:
    """The ``limit`` smallest distinct values themselves (v), beside their text and count."""
    c = _q(column)
    g = df.filter(c.isNotNull()).groupBy(c.alias("v")).agg(F.count(F.lit(1)).alias("count"))
    return g.orderBy("v").limit(limit).select(F.col("v").cast("string").alias("value"), "count", "v")


def dist_numeric(df: DataFrame, column: str, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """The ``limit`` smallest distinct values, by numeric value; value shown with the column's scale."""
    return _smallest(df, column, limit).select("value", "count")


def dist_date(df: DataFrame, column: str, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """One bucket per calendar day, earliest ``limit`` days."""
    c = _q(column)
    return (df.filter(c.isNotNull()).groupBy(as_text(c, TEXT_DAY).alias("value"))
            .agg(F.count(F.lit(1)).alias("count")).orderBy(F.col("value").asc()).limit(limit))


def dist_other(df: DataFrame, column: str, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Grouped by the stored value, shown as its text cut to 100 characters; most frequent first."""
    c = _q(column)
    g = df.filter(c.isNotNull()).groupBy(c.alias("_v")).agg(F.count(F.lit(1)).alias("count"))
    v = F.substring(F.col("_v").cast("string"), 1, 100)
    return g.select(v.alias("value"), "count").orderBy(F.col("count").desc(), F.col("value").asc()).limit(limit)


def with_shares(dist: DataFrame) -> DataFrame:
    """Adds share of each returned value, number of values returned and their total count.

    ``dist`` is already limited (at most ``limit`` rows), so the whole-frame window is bounded.
    """
    w = Window.partitionBy()
    total = F.sum("count").over(w)
    return dist.select(
        "value", "count", (F.col("count") / total * F.lit(100.0)).alias("percentage"),
        F.count(F.lit(1)).over(w).alias("unique_values"), total.cast("bigint").alias("total_values"),
        *[c for c in dist.columns if c not in ("value", "count")])


def column_distribution(df: DataFrame, column: str, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """The distribution whose form follows the column's type, with shares and totals."""
    kind = _kind(df.schema[column].dataType)
    if kind == "numeric":
        return with_shares(_smallest(df, column, limit)).orderBy("v").drop("v")
    if kind == "date":
        return with_shares(dist_date(df, column, limit)).orderBy("value")
    form = dist_text if kind == "text" else dist_other
    return with_shares(form(df, column, limit)).orderBy(F.col("count").desc(), F.col("value").asc())


def approx_top_values(df: DataFrame, column: str, k: int = 20, tracked: int = 10_000) -> DataFrame:
    """The ``k`` most frequent non-NULL values of a very large column, with approximate counts.

    Tasks keep summaries of at most ``tracked`` values, and only these are shuffled. Counts are exact for columns
    with fewer values; otherwise they are off by a few rows in ``tracked`` at most, and no frequent value is missed.
    """
    values = df.select(_q(column).cast("string").alias("value")).filter(F.col("value").isNotNull())
    found = values.agg(F.expr(f"approx_top_k(value, {tracked}, {tracked})").alias("top")).select(F.inline("top"))
    return found.select(F.col("item").alias("value"), "count").orderBy(F.col("count").desc(), F.col("value").asc()).limit(k)


# -- jobs ------------------------------------------------------------------------------------------

def profile_preview(spark: SparkSession, source, table: str = "work_orders", n: int = 100) -> DataFrame:
    return preview(_src(spark, source).read(table), n)


def profile_row_count(spark: SparkSession, source, tables: Sequence[str] = DATASET_TABLES) -> DataFrame:
    s = _src(spark, source)
    return row_counts({t: s.read(t) for t in tables})


def profile_null_counts(spark: SparkSession, source, tables: Sequence[str] = DATASET_TABLES) -> DataFrame:
    s = _src(spark, source)
    return null_counts({t: s.read(t) for t in tables})


def profile_column_stats(spark: SparkSession, source, table: str = "work_hours") -> DataFrame:
    return column_stats(_src(spark, source).read(table))


def profile_column_stats_approx(spark: SparkSession, source, table: str = "work_hours") -> DataFrame:
    return column_stats(_src(spark, source).read(table), approx=True).drop("is_nullable")


def profile_dist_text(spark: SparkSession, source, table: str = "work_hours", column: str = "device",
                      limit: int = DEFAULT_LIMIT) -> DataFrame:
    return dist_text(_src(spark, source).read(table), column, limit)


def profile_dist_numeric(spark: SparkSession, source, table: str = "work_hours", column: str = "at_qty",
                         limit: int = DEFAULT_LIMIT) -> DataFrame:
    return dist_numeric(_src(spark, source).read(table), column, limit)


def profile_dist_date(spark: SparkSession, source, table: str = "work_hours", column: str = "report_time",
                      limit: int = DEFAULT_LIMIT) -> DataFrame:
    return dist_date(_src(spark, source).read(table), column, limit)


def profile_dist_other(spark: SparkSession, source, table: str = "step_records", column: str = "done",
                       limit: int = DEFAULT_LIMIT) -> DataFrame:
    return dist_other(_src(spark, source).read(table), column, limit)


def profile_dist_percent(spark: SparkSession, source, table: str = "work_hours", column: str = "device",
                         limit: int = DEFAULT_LIMIT) -> DataFrame:
    d = dist_text(_src(spark, source).read(table), column, limit)
    return with_shares(d).orderBy(F.col("count").desc(), F.col("value").asc())


def profile_dist_top20(spark: SparkSession, source, table: str = "work_hours", column: str = "device") -> DataFrame:
    d = dist_text(_src(spark, source).read(table), column, DEFAULT_LIMIT)
    return d.orderBy(F.col("count").desc(), F.col("value").asc()).limit(20)


def profile_column_distribution(spark: SparkSession, source, table: str = "work_hours", column: str = "device",
                                limit: int = DEFAULT_LIMIT) -> DataFrame:
    return column_distribution(_src(spark, source).read(table), column, limit)


def profile_column_distributions(spark: SparkSession, source) -> DataFrame:
    """The type-driven distribution of four columns of different types, tagged by table and column."""
    s = _src(spark, source)
    parts = []
    for table, column in (("work_hours", "device"), ("work_hours", "at_qty"), ("work_hours", "report_time"),
                          ("step_records", "done")):
        d = column_distribution(s.read(table), column)
        parts.append(d.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "*"))
    return _union(parts)


def profile_dist_text_approx(spark: SparkSession, source, table: str = "work_hours", column: str = "component",
                             k: int = 20) -> DataFrame:
    return approx_top_values(_src(spark, source).read(table), column, k)


# -- SQL forms (DuckDB dialect) --------------------------------------------------------------------

def preview_sql(table: str = "work_orders", key: str = "manufacturing_od", n: int = 100) -> str:
    return f"SELECT * FROM {table} ORDER BY {key} LIMIT {n}"


def row_count_sql(tables: Sequence[str] = DATASET_TABLES) -> str:
    return " UNION ALL ".join(f"SELECT '{t}' AS table_name, COUNT(*) AS row_count FROM {t}" for t in tables)


def dist_text_sql(table="work_hours", column="device", limit=DEFAULT_LIMIT) -> str:
    return (f"SELECT CAST({column} AS VARCHAR) AS value, COUNT(*) AS count FROM {table} WHERE {column} IS NOT NULL "
            f"GROUP BY 1 ORDER BY count DESC, value ASC LIMIT {limit}")


def dist_numeric_sql(table="work_hours", column="at_qty", limit=DEFAULT_LIMIT) -> str:
    return (f"SELECT CAST(v AS VARCHAR) AS value, count FROM (SELECT {column} AS v, COUNT(*) AS count FROM {table} "
            f"WHERE {column} IS NOT NULL GROUP BY 1 ORDER BY v LIMIT {limit}) x ORDER BY v")


def dist_date_sql(table="work_hours", column="report_time", limit=DEFAULT_LIMIT) -> str:
    return (f"SELECT strftime({column}, '%Y-%m-%d') AS value, COUNT(*) AS count FROM {table} "
            f"WHERE {column} IS NOT NULL GROUP BY 1 ORDER BY value LIMIT {limit}")


def dist_other_sql(table="step_records", column="done", limit=DEFAULT_LIMIT) -> str:
    return (f"SELECT substr(lower(CAST(v AS VARCHAR)), 1, 100) AS value, count FROM (SELECT {column} AS v, COUNT(*) "
            f"AS count FROM {table} WHERE {column} IS NOT NULL GROUP BY 1) x ORDER BY count DESC, value ASC "
            f"LIMIT {limit}")


def dist_percent_sql(inner: str) -> str:
    return (f"SELECT value, count, count / SUM(count) OVER () * 100.0 AS percentage, COUNT(*) OVER () AS "
            f"unique_values, CAST(SUM(count) OVER () AS BIGINT) AS total_values FROM ({inner}) d")


DIST_TOP20_SQL = f"SELECT * FROM ({dist_text_sql()}) d ORDER BY count DESC, value ASC LIMIT 20"
