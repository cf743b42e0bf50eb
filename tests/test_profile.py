"""Profiling against SQL and brute-force counts."""

import decimal

import pytest

from shoplens.plans import profile as pr


def test_preview(spark, sf, same_rows):
    same_rows(pr.profile_preview(spark, sf), sf, pr.preview_sql(), ordered=True)
    same_rows(pr.profile_preview(spark, sf, n=5), sf, pr.preview_sql(n=5), ordered=True)
    for bad in (4, 1001, 10.5):
        with pytest.raises(ValueError):
            pr.profile_preview(spark, sf, n=bad)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_counts(spark, data_root, same_rows, scale, duck_rows):
    folder = f"{data_root}/{scale}"
    same_rows(pr.profile_row_count(spark, folder), folder, pr.row_count_sql())
    got = {r.table_name: r.null_cells for r in pr.profile_null_counts(spark, folder).collect()}
    for t in pr.DATASET_TABLES:
        cols, _ = duck_rows(folder, f"SELECT * FROM {t} LIMIT 0")
        expr = " + ".join(f"COUNT(*) FILTER (WHERE \"{c}\" IS NULL)" for c in cols)
        assert got[t] == duck_rows(folder, f"SELECT {expr} FROM {t}")[1][0][0], t


@pytest.mark.parametrize("approx", [False, True])
def test_column_stats(spark, sf, approx, duck_rows):
    df = pr.column_stats(spark.read.parquet(f"{sf}/work_hours.parquet"), approx=approx)
    rows = df.collect()
    assert [r.ordinal_position for r in rows] == list(range(1, 16))
    types = {r.column_name: r.data_type for r in rows}
    assert types["at_qty"] == "decimal(18,2)" and types["report_time"] == "timestamp_ntz"
    assert types["group_id"] == "bigint" and types["at_sub"] == "string" and types["step_id"] == "int"
    for r in rows:
        (nulls, distinct), = duck_rows(sf, f"SELECT COUNT(*) FILTER (WHERE {r.column_name} IS NULL), "
                                           f"COUNT(DISTINCT {r.column_name}) FROM work_hours")[1]
        assert r.null_count == nulls
        if approx and distinct >= 1000:
            assert abs(r.distinct_count - distinct) <= 0.05 * distinct
        else:
            assert r.distinct_count == distinct, r.column_name
    if not approx:
        assert {r.is_nullable for r in rows} <= {"是", "否"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distributions(spark, data_root, same_rows, scale):
    f = f"{data_root}/{scale}"
    same_rows(pr.profile_dist_text(spark, f), f, pr.dist_text_sql(), ordered=True)
    same_rows(pr.profile_dist_numeric(spark, f), f, pr.dist_numeric_sql(), ordered=True)
    same_rows(pr.profile_dist_date(spark, f), f, pr.dist_date_sql(), ordered=True)
    same_rows(pr.profile_dist_other(spark, f), f, pr.dist_other_sql(), ordered=True)
    same_rows(pr.profile_dist_percent(spark, f), f, pr.dist_percent_sql(pr.dist_text_sql()))
    same_rows(pr.profile_dist_top20(spark, f), f, pr.DIST_TOP20_SQL, ordered=True)
    wh = spark.read.parquet(f"{f}/work_hours.parquet")
    sr = spark.read.parquet(f"{f}/step_records.parquet")
    for df, col, inner in ((wh, "device", pr.dist_text_sql()), (wh, "at_qty", pr.dist_numeric_sql()),
                           (wh, "report_time", pr.dist_date_sql()), (sr, "done", pr.dist_other_sql())):
        same_rows(pr.column_distribution(df, col), f, pr.dist_percent_sql(inner))


def test_small_limit_and_only_nulls(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), (None,), ("",)], "v string")
    assert [tuple(r) for r in pr.dist_text(df, "v", 2).collect()] == [("b", 2), ("", 1)]
    nulls = spark.createDataFrame([(None,), (None,)], "v int")
    assert pr.column_distribution(nulls, "v").count() == 0


def test_approx_top_values(spark, sf):
    wh = spark.read.parquet(f"{sf}/work_hours.parquet").repartition(7)
    got = pr.approx_top_values(wh, "component", 20).collect()
    n = wh.filter("component IS NOT NULL").count()
    exact = {r[0]: r[1] for r in wh.filter("component IS NOT NULL").groupBy("component").count().collect()}
    for r in got:
        assert abs(r["count"] - exact[r.value]) <= 0.001 * n
    heavy = {v for v, c in exact.items() if c >= 0.01 * n}
    assert heavy <= {r.value for r in got}
    assert [r["count"] for r in got] == sorted((r["count"] for r in got), reverse=True)


def test_approx_top_values_bounded_summary(spark):
    # made-up skewed column: one value holds 30 %, ten values 3 % each, the rest is a long tail of
    # unique values, so a summary of 400 counters must shed values while it runs
    n = 20_000
    rows = [("hot",)] * 6_000 + [(f"warm{i}",) for i in range(10) for _ in range(600)]
    rows += [(f"tail{i}",) for i in range(n - len(rows))]
    df = spark.createDataFrame(rows, "component string").repartition(4)
    got = pr.approx_top_values(df, "component", k=11, tracked=400).collect()
    exact = {r[0]: r[1] for r in df.groupBy("component").count().collect()}
    assert {r.value for r in got} == {"hot", *(f"warm{i}" for i in range(10))}
    for r in got:
        assert abs(r["count"] - exact[r.value]) <= 0.01 * n
    assert got[0].value == "hot"
    assert pr.approx_top_values(df.limit(0), "component").count() == 0


def test_distribution_of_large_numbers(spark):
    digits = [10**37, 10**37 + 1, -5, 10**37]
    wide = spark.createDataFrame([(decimal.Decimal(d), float(d)) for d in digits] + [(None, None)], "d decimal(38,0), f double")
    assert [(r.value, r["count"], r.total_values) for r in pr.column_distribution(wide, "d").collect()] == [
        ("-5", 1, 4), (str(10**37), 2, 4), (str(10**37 + 1), 1, 4)]
    assert [(float(r.value), r["count"]) for r in pr.column_distribution(wide, "f").collect()] == [(-5.0, 1), (1e37, 3)]
