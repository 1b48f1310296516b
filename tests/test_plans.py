"""Physical plans: pruned scans, broadcast lookups, partial top-n, and no
Python UDFs or cartesian products."""

from claimstar import jobs
from claimstar.plans import analytics, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_billing_plans_stay_in_the_jvm(spark, sample_dir):
    star = jobs.model(spark, sample_dir)
    frames = [
        analytics.specialty_collection_rate(star.fact, star.doctors),
        analytics.top_providers_by_specialty(star.fact, star.doctors),
        analytics.department_concentration(star.fact, star.doctors, star.departments),
        reports.top_billers(star.fact, star.doctors),
    ]
    for df in frames:
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_top_n_is_limited_before_the_shuffle(spark, sample_dir):
    star = jobs.model(spark, sample_dir)
    df = analytics.top_providers_by_specialty(star.fact, star.doctors)
    df.explain()
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan


def test_fact_scan_reads_only_needed_columns(spark, sample_dir):
    lines = jobs.staging(spark, sample_dir).medicare
    from claimstar.plans.model import prepare_lines

    plan = prepare_lines(lines).select("claim_id", "paid_amount")._jdf.queryExecution().executedPlan().toString()
    assert "ruca_desc" not in plan and "street1" not in plan


def test_questions_scan_the_stored_fact(spark, sample_dir):
    star = jobs.model(spark, sample_dir)
    plan = _plan(analytics.specialty_collection_rate(star.fact, star.doctors))
    assert "_lookup_key" not in plan and "_sk_part" not in plan
