"""Distributed ranking and bucketing against Spark's one-task window functions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shopvalue.operators.ranking import bucket_of, exact_quantiles, global_rank


@pytest.mark.parametrize("n", [1, 7, 37, 100, 1001])
def test_rank_and_buckets_equal_row_number_and_ntile(spark, n):
    rnd = random.Random(n)
    # Made-up values with many ties, to exercise the tie-breaking key.
    rows = [(f"user{i:05d}", float(rnd.randint(-5, 5))) for i in range(n)]
    df = spark.createDataFrame(rows, "user_id string, v double").repartition(5)
    order = [F.col("v").desc(), F.col("user_id").asc()]
    ranked = global_rank(df, order, "r", "c")
    for buckets in (10, 100):
        ranked = ranked.withColumn(f"b{buckets}", bucket_of(F.col("r"), F.col("c"), buckets))
    w = Window.orderBy(*order)
    brute = (df.withColumn("r", F.row_number().over(w))
               .withColumn("b10", F.ntile(10).over(w)).withColumn("b100", F.ntile(100).over(w)))
    got = sorted(tuple(r) for r in ranked.select("user_id", "r", "b10", "b100").collect())
    want = sorted(tuple(r) for r in brute.select("user_id", "r", "b10", "b100").collect())
    assert got == want


def test_exact_quantiles_match_sorted_list(spark):
    values = [float(x) for x in range(-50, 151, 3)]
    df = spark.createDataFrame([(v,) for v in reversed(values)], "v double").repartition(4)
    got = {r["q_percent"]: r["net_value"] for r in exact_quantiles(df, "v", [1, 50, 75, 90, 95, 100]).collect()}
    ordered = sorted(values)
    n = len(ordered)
    for p, v in got.items():
        assert v == ordered[-(-p * n // 100) - 1]
