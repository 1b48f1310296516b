"""The command-line entry point lists the jobs and writes a job's result."""

import os

import pytest

from claimstar.__main__ import job_names, job_settings, main


def test_job_names_cover_the_billing_questions():
    names = job_names()
    for job in ["specialty_collection_rate", "build_star_schema", "kpi_summary", "dim_hospitals"]:
        assert job in names
    assert "model" not in names and "staging" not in names


def test_main_writes_a_result(spark, sample_dir, tmp_dir):
    out = os.path.join(tmp_dir, "kpi")
    main(["kpi_summary", sample_dir, "--output", out])
    assert spark.read.parquet(out).count() == 1


def test_parameters_of_a_job(spark, sample_dir, tmp_dir):
    assert job_settings("city_spend", ["min_claims=10"]) == {"min_claims": 10}
    with pytest.raises(ValueError, match="it has: departments"):
        job_settings("department_slice", ["department=Surgery"])
    out = [os.path.join(tmp_dir, name) for name in ("one", "other", "both")]
    for path, buckets in zip(out, ["Diagnostics", "surgery", "Surgery, Diagnostics"], strict=True):
        main(["department_slice", sample_dir, "--set", f"departments={buckets}", "--output", path])
    one, other, both = (spark.read.parquet(path).count() for path in out)
    assert one + other == both and one and other
