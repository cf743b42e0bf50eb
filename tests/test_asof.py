"""The window form of the strict backward as-of lookup against a brute-force join."""

from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.operators.asof import _hot_keys, _points, backward_asof

LEFT = T.StructType([T.StructField("k", T.StringType()), T.StructField("s", T.IntegerType()),
                     T.StructField("tag", T.StringType())])
RIGHT = T.StructType([T.StructField("k", T.StringType()), T.StructField("s", T.IntegerType()),
                      T.StructField("v", T.DecimalType(18, 2))])


def backward_asof_brute_force(left, right, keys, order, values=(), *, out="asof"):
    """The same lookup as a join on keys with ``right.order < left.order`` and an arg-max.

    It builds every (left, earlier right) pair, which is only fit for these small inputs.
    """
    keys = list(keys)
    lid = left.withColumn("_lid", F.monotonically_increasing_id())
    rec = F.struct(F.col("_r_order").alias(order), *[F.col(f"_r_{v}").alias(v) for v in values])
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], F.col(order).alias("_r_order"),
                     *[F.col(v).alias(f"_r_{v}") for v in values])
    cond = [lid[k] == r[f"_r_{k}"] for k in keys] + [r["_r_order"] < lid[order]]
    pairs = lid.join(r, cond, "left").withColumn("_rec", F.when(F.col("_r_order").isNotNull(), rec))
    best = pairs.groupBy("_lid").agg(F.max("_rec").alias(out))
    return lid.join(best, "_lid").drop("_lid")


def _rows(df):
    rows = [(r.k, r.s, r.tag, None if r.a is None else (r.a.s, r.a.v)) for r in df.collect()]
    return sorted(rows, key=lambda t: tuple((x is None, str(x)) for x in t))


def test_small_cases(spark):
    left = spark.createDataFrame([
        ("a", 10, "x"), ("a", 20, "y"), ("a", 30, "z"), ("a", 30, "z2"),  # repeated step
        ("b", 10, "p"), (None, 10, "nullkey"), ("c", 5, "no records"),
    ], LEFT)
    right = spark.createDataFrame([
        ("a", 10, Decimal("1.00")), ("a", 25, None),  # a record with a NULL value stays NULL
        ("a", 30, Decimal("3.00")), ("b", 10, Decimal("9.00")), (None, 1, Decimal("5.00")),
        ("c", 5, Decimal("7.00")),  # the row's own step is never used
    ], RIGHT)
    got = _rows(backward_asof(left, right, ["k"], "s", ["v"], out="a"))
    assert got == _rows(backward_asof_brute_force(left, right, ["k"], "s", ["v"], out="a"))
    as_map = {(k, s, t): a for k, s, t, a in got}
    assert as_map[("a", 10, "x")] is None
    assert as_map[("a", 20, "y")] == (10, Decimal("1.00"))
    assert as_map[("a", 30, "z")] == (25, None)
    assert as_map[("b", 10, "p")] is None and as_map[(None, 10, "nullkey")] is None
    assert as_map[("c", 5, "no records")] is None


def test_hot_key_split_is_exact(spark):
    # one key holds most rows; a tiny threshold forces the range split
    import random

    rnd = random.Random(7)
    left = [("hot", rnd.randint(0, 400), f"l{i}") for i in range(600)] + [("cold", i, f"c{i}") for i in range(20)]
    left += [("hot", 10**9 - i, f"far{i}") for i in range(3)]  # sparse values far from the rest
    right = [("hot", rnd.randint(0, 400), Decimal(i)) for i in range(300)] + [("cold", 3, Decimal(1))]
    right = list({(k, s): (k, s, v) for k, s, v in right}.values())
    L = spark.createDataFrame(left, LEFT)
    R = spark.createDataFrame(right, RIGHT)
    want = _rows(backward_asof_brute_force(L, R, ["k"], "s", ["v"], out="a"))
    for hot_rows in (50, 7, 1, 1_000_000):
        assert _rows(backward_asof(L, R, ["k"], "s", ["v"], out="a", hot_rows=hot_rows)) == want


def test_copies_and_repeated_points(spark):
    # many copies of one record and many left rows on one point, plus the record at the point itself
    left = [("a", 20, f"l{i}") for i in range(300)] + [("a", 10, "first"), ("a", 30, "last"), ("b", 1, None)]
    right = [("a", 10, Decimal("1.00"))] * 500 + [("a", 20, Decimal("2.00")), ("a", 20, Decimal("2.50")),
                                                  ("b", 1, None)]
    L = spark.createDataFrame(left, LEFT)
    R = spark.createDataFrame(right, RIGHT)
    got = backward_asof(L, R, ["k"], "s", ["v"], out="a", same="own")
    assert got.columns == ["k", "s", "tag", "a", "own"]
    assert _rows(got.drop("own")) == _rows(backward_asof_brute_force(L, R, ["k"], "s", ["v"], out="a"))
    assert got.count() == len(left)
    own = {(r.k, r.s): (None if r.own is None else (r.own.s, r.own.v)) for r in got.collect()}
    assert own[("a", 20)] == (20, Decimal("2.50")) and own[("a", 10)] == (10, Decimal("1.00"))
    assert own[("a", 30)] is None and own[("b", 1)] == (1, None)


def test_many_rows_few_points_is_not_hot(spark):
    # key "a" has 800 rows but only 3 points: over a row threshold of 10, yet no range split is needed
    left = [("a", 20, f"l{i}") for i in range(300)] + [("a", 10, "first"), ("a", 30, "last")]
    right = [("a", 10, Decimal("1.00"))] * 500 + [("a", 20, Decimal("2.00"))]
    L = spark.createDataFrame(left, LEFT)
    R = spark.createDataFrame(right, RIGHT)
    pts = _points(L, R, ["k"], "s", ["v"])
    assert _hot_keys(L, R, pts, ["k"], "s", 10) == []
    assert [r["k"] for r in _hot_keys(L, R, pts, ["k"], "s", 2)] == ["a"]
    want = _rows(backward_asof_brute_force(L, R, ["k"], "s", ["v"], out="a"))
    for hot_rows in (10, 2, 1):
        assert _rows(backward_asof(L, R, ["k"], "s", ["v"], out="a", hot_rows=hot_rows)) == want


def test_rows_are_dealt_out_once(spark):
    left = spark.createDataFrame([("a", 10, "x"), ("a", 20, "y")], LEFT)
    right = spark.createDataFrame([("a", 10, Decimal("1.00"))], RIGHT)
    found = backward_asof(left, right, ["k"], "s", ["v"], out="a", same="own")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan
