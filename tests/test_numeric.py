"""Exact rounding: Spark expressions against Python fractions."""

from __future__ import annotations

import random
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F
from pyspark.sql import types as T

from affordability.functions.numeric import growth_pct, mean_money, ratio, rounded_quotient, units_affordable


def half_away(q: Fraction, places: int) -> Decimal:
    scaled = q * 10**places
    n = abs(scaled)
    whole = int(n)
    if n - whole >= Fraction(1, 2):
        whole += 1
    signed = -whole if scaled < 0 else whole
    return Decimal(signed).scaleb(-places)


def test_rounded_quotient_matches_fractions(spark):
    rng = random.Random(7)
    cases = []
    for _ in range(3000):
        d = rng.choice([rng.randint(1, 50), rng.randint(1, 10**9), -rng.randint(1, 10**6)])
        # Many exact ties: numerators that are (k + 1/2) * d / 100.
        n = rng.randint(-10**12, 10**12) if rng.random() < 0.7 else (2 * rng.randint(-10**6, 10**6) + 1) * d
        cases.append((n, d))
    schema = T.StructType([T.StructField("n", T.DecimalType(38, 0)), T.StructField("d", T.DecimalType(38, 0))])
    df = spark.createDataFrame([(Decimal(n), Decimal(d)) for n, d in cases], schema)
    got = df.select("n", "d", rounded_quotient("n", "d", 2).alias("q2"), rounded_quotient("n", "d", 0).alias("q0"))
    for r in got.collect():
        exact = Fraction(int(r.n), int(r.d))
        assert r.q2 == half_away(exact, 2), (r.n, r.d)
        assert r.q0 == half_away(exact, 0), (r.n, r.d)


def test_zero_divisor_and_null_give_null(spark):
    df = spark.createDataFrame(
        [(Decimal("5.00"), Decimal("0.00")), (None, Decimal("1.00")), (Decimal("1.00"), None)],
        "a decimal(18,2), b decimal(18,2)",
    )
    got = df.select(growth_pct("a", "b").alias("g"), ratio("a", "b").alias("r"), units_affordable("a", "b").alias("u"))
    assert [tuple(r) for r in got.collect()] == [(None, None, None)] * 3


def test_mean_is_not_rounded_twice(spark):
    # 10,000 values of 0.01 and 10,001 of 0.00: true mean 0.0049997..., so 0.00.
    values = [(Decimal("0.01"),)] * 10000 + [(Decimal("0.00"),)] * 10001
    df = spark.createDataFrame(values, "v decimal(18,2)").repartition(7)
    assert df.agg(mean_money("v").alias("m")).first().m == Decimal("0.00")


def test_mean_tie_rounds_away_from_zero(spark):
    df = spark.createDataFrame(
        [(1, Decimal("10000.00")), (1, Decimal("10000.01")), (2, Decimal("-0.01")), (2, Decimal("0.00"))],
        "g int, v decimal(18,2)",
    )
    got = dict(tuple(r) for r in df.groupBy("g").agg(mean_money("v")).collect())
    assert got == {1: Decimal("10000.01"), 2: Decimal("-0.01")}


def test_all_null_group_mean_is_null(spark):
    df = spark.createDataFrame([(None,), (None,)], "v decimal(18,2)")
    assert df.agg(mean_money("v").alias("m")).first().m is None


def test_growth_threshold_edges(spark):
    # Flat wage; price from 1000.00 to 1100.04 / 1100.05: 10.00 and 10.01 points.
    df = spark.createDataFrame(
        [(Decimal("1100.04"), Decimal("1000.00")), (Decimal("1100.05"), Decimal("1000.00"))],
        "cur decimal(18,2), prev decimal(18,2)",
    )
    assert [r.g for r in df.select(growth_pct("cur", "prev").alias("g")).collect()] == [
        Decimal("10.00"),
        Decimal("10.01"),
    ]


def test_expressions_stay_in_the_jvm(spark):
    df = spark.range(3).select(F.col("id").cast("decimal(18,2)").alias("x"))
    plan = df.select(growth_pct("x", "x")).select(F.col("*"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
