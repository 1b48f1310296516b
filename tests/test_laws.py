"""Invariants of the jobs on the sample tables."""

from pyspark.sql import functions as F

from claimstar import jobs
from claimstar.operators.keys import assign_surrogate_keys
from claimstar.plans import quality
from claimstar.plans.model import build_model, prepare_lines, procedure_groups
from claimstar.session import store_table


def test_kept_removed_undecidable_add_up(spark, sample_dir):
    r = jobs.cleaning_reconciliation(spark, sample_dir).first()
    assert r["kept"] + r["removed"] + r["undecidable"] == r["original"]
    both = r["paid_gt_billed"] + r["allowed_gt_billed"] - r["removed"]
    assert both >= 0


def test_unresolved_lines_plus_fact_is_staging(spark, sample_dir):
    s = jobs.staging(spark, sample_dir)
    star = build_model(s.medicare, store=store_table)
    keyed = quality.line_keys(s.medicare)
    codes = star.procedures.select(F.lower("hcpcs_code").alias("_code")).distinct()
    names = star.departments.select(F.lower("department_name").alias("_spec")).distinct()
    resolved = keyed.where(F.col("_npi").isNotNull()).join(codes, "_code", "left_semi").join(names, "_spec", "left_semi")
    assert resolved.count() == star.fact.count()


def test_conflicts_match_extra_doctor_rows(spark, sample_dir):
    conflicts = jobs.provider_attribute_conflicts(spark, sample_dir)
    doctors = jobs.dim_doctors(spark, sample_dir)
    extra = doctors.where("npi_number IS NOT NULL").groupBy("npi_number").count().where("count > 1")
    assert sorted(r[0] for r in conflicts.select("npi_number").collect()) == sorted(
        r[0] for r in extra.select("npi_number").collect())


def test_quarantine_covers_every_row(spark, sample_dir):
    flagged = jobs.quarantine_invalid_claims(spark, sample_dir).count()
    kept = jobs.clean_claims(spark, sample_dir).count()
    assert flagged + kept == jobs.fact_claims(spark, sample_dir).count()


def test_procedure_keys_dense(spark, sample_dir):
    groups = procedure_groups(prepare_lines(jobs.staging(spark, sample_dir).medicare))
    for parts in (1, 4):
        keyed = assign_surrogate_keys(groups.repartition(parts), "procedure_id")
        ids = sorted(r[0] for r in keyed.select("procedure_id").collect())
        assert ids == list(range(1, groups.count() + 1))


def test_star_schema_written_and_read_back(spark, sample_dir):
    counts = {r["tbl"]: r["rows_loaded"] for r in jobs.build_star_schema(spark, sample_dir).collect()}
    assert set(counts) == {"dim_doctors", "dim_procedures", "dim_departments", "dim_hospitals",
                           "dim_diagnoses", "fact_claims"}
    schemas = jobs.write_star_schema(spark, sample_dir)
    assert schemas.where("tbl = 'fact_claims' AND column_name = 'billed_amount'").first()["data_type"] == "decimal(12,2)"
    fact = jobs.read_modelled_table(spark, sample_dir)
    assert fact.count() == counts["fact_claims"]
    assert fact.select("claim_id").distinct().count() == fact.count()


def test_written_tables_register_in_a_catalog_database(spark, sample_dir, tmp_dir):
    import os

    from claimstar.sources import tables

    target = os.path.join(tmp_dir, "star")
    tables.write_star_schema(jobs.model(spark, sample_dir), target)
    back = tables.read_star_schema(spark, target)
    assert back.fact.count() == jobs.model(spark, sample_dir).fact.count()
    assert back.doctors.columns[0] == "doctor_id"
    names = tables.register_star_schema(spark, target, "claims_test_db")
    assert "claims_test_db.fact_claims" in names
    counted = spark.sql("SELECT count(*) FROM claims_test_db.fact_claims").first()[0]
    assert counted == spark.read.parquet(os.path.join(target, "fact_claims")).count()
