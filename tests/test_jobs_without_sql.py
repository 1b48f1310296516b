"""Jobs with no expected-result SQL, checked by brute force or by laws."""

import bisect
import json

import pytest
from staging_rows import make_actions, make_lines
from pyspark.sql import functions as F

from claimstar import jobs
from claimstar.operators.profiling import approx_describe_numeric
from claimstar.plans import quality
from claimstar.plans.model import dim_diagnoses
from claimstar.schemas import MEASURE_COLUMNS, STAGING_ICD10


def test_approximate_quartiles_are_column_values_near_the_exact_rank(spark, sample_dir):
    fact = jobs.fact_claims(spark, sample_dir)
    got = {r["column_name"]: r for r in approx_describe_numeric(fact, MEASURE_COLUMNS).collect()}
    for c in MEASURE_COLUMNS:
        values = sorted(float(r[0]) for r in fact.select(c).where(F.col(c).isNotNull()).collect())
        n = len(values)
        row = got[c]
        assert row["n"] == n
        assert row["mean"] == pytest.approx(sum(values) / n, rel=1e-9)
        assert (row["min"], row["max"]) == (values[0], values[-1])
        for q, key in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
            v = row[key]
            lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v)
            assert lo < hi, f"{c} {key} is not a value of the column"
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_exploratory_report_stacks_the_five_answers(spark, sample_dir):
    report = jobs.exploratory_report(spark, sample_dir)
    counts = {r[0]: r[1] for r in report.groupBy("question").count().collect()}
    assert counts == {
        "specialty_collection_rate": jobs.specialty_collection_rate(spark, sample_dir).count(),
        "top_providers_by_specialty": jobs.top_providers_by_specialty(spark, sample_dir).count(),
        "procedure_write_offs": jobs.procedure_write_offs(spark, sample_dir).count(),
        "city_spend": jobs.city_spend(spark, sample_dir).count(),
        "department_concentration": jobs.department_concentration(spark, sample_dir).count(),
    }
    first = report.where("question = 'specialty_collection_rate' AND row_number = 1").first()
    expected = jobs.specialty_collection_rate(spark, sample_dir).first()
    assert json.loads(first["answer"])["specialty"] == expected["specialty"]


def test_dashboard_refresh_writes_each_report_table(spark, sample_dir, tmp_dir):
    written = {r[0]: r[1] for r in jobs.dashboard_tables_refresh(spark, sample_dir, target=tmp_dir).collect()}
    assert written["kpi_summary"] == 1
    assert written["top_billers"] == jobs.top_billers(spark, sample_dir).count()
    assert written["payments_by_city"] == jobs.payments_by_city(spark, sample_dir).count()
    assert spark.read.parquet(f"{tmp_dir}/worst_collection_rates").count() == written["worst_collection_rates"]


def test_drop_empty_columns_keeps_the_others_in_order(spark, sample_dir):
    kept = [(r[0], r[1]) for r in jobs.drop_empty_columns(spark, sample_dir).orderBy("position").collect()]
    names = [c for c, _ in kept]
    assert "hospital_id" not in names and names[0] == "claim_id"
    assert [p for _, p in kept] == list(range(1, len(kept) + 1))


def test_diagnosis_chapters_and_skipped_lines(spark):
    # Made-up code lines for the test, including empty, NULL and digit-first lines.
    lines = spark.createDataFrame(
        [("a000    lower-case letter",), ("S0000   injury",), ("",), (None,), ("1BAD    digit first",),
         ("Z99",), ("Xæ’x    x",)], STAGING_ICD10)
    got = sorted((r["icd10_code"], r["description"], r["category"]) for r in dim_diagnoses(lines).collect())
    assert got == [
        ("1BAD", "digit first", "Other"), ("S0000", "injury", "Injury/Trauma"), ("Xæ’x", "x", "External causes"),
        ("Z99", "", "Health status factors"), ("a000", "lower-case letter", "Infectious diseases"),
    ]
    ids = sorted(r[0] for r in dim_diagnoses(lines).select("diagnosis_id").collect())
    assert ids == [1, 2, 3, 4, 5]


def test_staging_checks_on_odd_rows(spark):
    # Made-up provider numbers and codes for the test.
    lines = make_lines(spark, [dict(npi=v, hcpcs_code=c) for v, c in
                               [("", "A1"), (None, "a1"), ("  ", "B2"), ("PENDING", None), ("1", "b2 ")]])
    assert quality.missing_npi_count(lines).first()[0] == 2
    # NPIs: "", "  ", "pending", "1"; codes: "a1", "b2", "b2 " (padding counts).
    assert tuple(quality.key_cardinality(lines).first()) == (4, 3)
    # Made-up enforcement actions for the test.
    actions = make_actions(spark, [
        ("C1", "A", "x", "c", "IL", "CMP Notice", ""), ("C2", "B", "x", "c", "WI", "cmp notice", ""),
        ("C3", "C", "x", "c", "IL", None, ""), ("C4", "D", "x", "c", "IL", "Termination", ""),
    ])
    assert [tuple(r) for r in quality.action_distribution(actions).collect()] == [
        ("cmp notice", 2), (None, 1), ("Termination", 1)]
