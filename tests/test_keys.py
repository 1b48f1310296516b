"""Surrogate keys stay dense and unique however the input is partitioned."""

from pyspark.sql import functions as F

from claimstar import jobs
from claimstar.operators.keys import assign_surrogate_keys
from claimstar.plans.model import prepare_lines
from claimstar.schemas import STAGING_MEDICARE


def _keys(df, col):
    return sorted(r[0] for r in df.select(col).collect())


def test_assign_surrogate_keys_dense_for_any_partitioning(spark):
    base = spark.range(0, 5000).select((F.col("id") % 1700).alias("k"), F.lit("x").alias("v"))
    for layout in [base, base.repartition(1), base.repartition(13, "k"), base.coalesce(3)]:
        keyed = assign_surrogate_keys(layout, "sk", buckets=7)
        assert _keys(keyed, "sk") == list(range(1, 5001))


def test_assign_surrogate_keys_repeatable_for_distinct_rows(spark):
    base = spark.range(0, 300).select(F.col("id").alias("k"))
    a = {r["k"]: r["sk"] for r in assign_surrogate_keys(base.repartition(5), "sk", buckets=4).collect()}
    b = {r["k"]: r["sk"] for r in assign_surrogate_keys(base.repartition(2), "sk", buckets=4).collect()}
    assert a == b


def test_claim_ids_come_from_one_scan(spark):
    lines = spark.createDataFrame([], STAGING_MEDICARE)
    plan = prepare_lines(lines).select("claim_id")._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan


def test_lines_are_hashed_to_groups_before_any_sort(spark, sample_dir):
    keyed = jobs.assign_surrogate_keys(spark, sample_dir)
    assert _keys(keyed, "procedure_id") == list(range(1, keyed.count() + 1))
    assert "_paid_n" in keyed._jdf.queryExecution().optimizedPlan().toString()
