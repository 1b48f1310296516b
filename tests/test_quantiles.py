"""Finding the range of a value among sorted cut points."""

from bisect import bisect_left

import pytest
from pyspark.sql import functions as F

from claimstar.operators.quantiles import _count_below


@pytest.mark.parametrize("size", [1, 2, 7, 8, 255])
def test_cut_points_below_a_value(spark, size):
    cuts = [float(i // 2) for i in range(size)]
    values = [-1.0, 0.0, 0.5, 1.0, 63.0, 63.5, size / 2, 1e9]
    df = spark.createDataFrame([(v, cuts) for v in values], "v double, cuts array<double>")
    found = df.select("v", _count_below(F.col("cuts"), F.col("v"), size).alias("n"))
    assert {r["v"]: r["n"] for r in found.collect()} == {v: bisect_left(cuts, v) for v in values}
    assert "filter(" not in found._jdf.queryExecution().optimizedPlan().toString()
