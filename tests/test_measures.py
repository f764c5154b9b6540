"""Exact means and rounded ratios against Python's decimal arithmetic."""

from __future__ import annotations

import random
from decimal import ROUND_DOWN, ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from erpwise.functions.measures import full_name, int_avg, money_avg, ratio2, truncated_mean


def test_int_avg_truncates(spark):
    df = spark.createDataFrame([(15,), (16,), (None,)], "x int")
    assert df.agg(int_avg("x").alias("m")).first().m == 15


def test_int_avg_all_null_is_null(spark):
    df = spark.createDataFrame([(None,)], "x int")
    assert df.agg(int_avg("x").alias("m")).first().m is None


def test_money_avg_truncates_to_four_places(spark):
    df = spark.createDataFrame([(Decimal("0"),), (Decimal("1"),), (Decimal("1"),)], "x decimal(19,4)")
    assert df.agg(money_avg("x").alias("m")).first().m == Decimal("0.6666")


def test_money_avg_negative_truncates_toward_zero(spark):
    df = spark.createDataFrame([(Decimal("-1"),), (Decimal("0"),), (Decimal("0"),)], "x decimal(19,4)")
    assert df.agg(money_avg("x").alias("m")).first().m == Decimal("-0.3333")


def test_ratio2_examples(spark):
    rows = [(Decimal(100), 32), (Decimal(1), 8), (Decimal(-1), 8), (Decimal(5), 0), (Decimal(0), 3), (None, 3)]
    df = spark.createDataFrame(rows, "n decimal(19,2), d bigint")
    got = [r.r for r in df.select(ratio2(F.col("n"), F.col("d")).alias("r")).collect()]
    assert got == [Decimal("3.13"), Decimal("0.13"), Decimal("-0.13"), None, Decimal("0.00"), None]


def test_ratio2_matches_decimal_rounding(spark):
    rng = random.Random(7)
    rows = []
    for _ in range(400):
        n = Decimal(rng.randint(-10**7, 10**7)).scaleb(-2)
        d = rng.choice([1, 2, 3, 7, 8, 16, 32, 400, 999, rng.randint(1, 10**6)]) * rng.choice([1, -1])
        rows.append((n, d))
    df = spark.createDataFrame(rows, "n decimal(19,2), d bigint")
    got = [r.r for r in df.select(ratio2(F.col("n"), F.col("d")).alias("r")).collect()]
    for (n, d), r in zip(rows, got):
        assert r == (n / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP), (n, d, r)


def test_truncated_mean_matches_decimal(spark):
    rng = random.Random(11)
    rows = [(Decimal(rng.randint(-10**9, 10**9)).scaleb(-4), rng.randint(1, 10**5)) for _ in range(300)]
    df = spark.createDataFrame(rows, "t decimal(29,4), n bigint")
    got = [r.m for r in df.select(truncated_mean(F.col("t"), F.col("n")).alias("m")).collect()]
    for (t, n), m in zip(rows, got):
        assert m == (t / n).quantize(Decimal("0.0001"), rounding=ROUND_DOWN), (t, n, m)


def test_full_name_reads_null_as_empty(spark):
    df = spark.createDataFrame([("Ann", None), (None, "Lee"), (None, None)], "f string, l string")
    assert [r.n for r in df.select(full_name("f", "l").alias("n")).collect()] == ["Ann ", " Lee", " "]
