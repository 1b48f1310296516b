"""Reconciling service lines, and publishing and extending a star schema."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from staging_rows import make_lines

from claimstar import schemas
from claimstar.operators.joins import join_lookup
from claimstar.plans.model import build_model
from claimstar.plans.publishing import extend_star_schema, publish_star_schema, read_published_star
from claimstar.plans.reconciling import reconcile_service_lines
from claimstar.session import store_table
from claimstar.sources.versions import publications, read_version_table


def line(npi, code="A1", **more):
    """A made-up service line."""
    return dict(npi=npi, hcpcs_code=code, hcpcs_desc="Visit", provider_type="Cardiology", last_name="Lee", city="Peoria",
                total_services="2", avg_submitted_charge="$10.00", avg_allowed_amount="$5.00", avg_payment_amount="$4.00") | more


def test_reconciling_takes_the_most_frequent_value(spark):
    rows = [line("1", city="Peoria"), line(" 1", city="PEORIA"), line("1", city="PEORIA"), line("1", city=None),
            line("2", last_name="Ash", credentials=None), line("2", last_name="ash", credentials=None),  # a tie
            line("PENDING", city="x"), line("PENDING", city="y"),
            line("3", code="b7", hcpcs_desc="Old"), line("3", code="B7", hcpcs_desc=None), line("3", code=None, hcpcs_desc="kept")]
    found = reconcile_service_lines(make_lines(spark, rows), store_table)
    by_npi = {}
    for r in found.lines.collect():
        by_npi.setdefault(r["npi"].strip(), []).append((r["city"], r["last_name"], r["credentials"], r["hcpcs_desc"]))
    assert by_npi["1"] == [("PEORIA", "Lee", "", "Visit")] * 4
    assert by_npi["2"] == [("Peoria", "ash", None, "Visit")] * 2
    assert sorted(by_npi["PENDING"]) == [("x", "Lee", "", "Visit"), ("y", "Lee", "", "Visit")]
    assert sorted(r[3] for r in by_npi["3"]) == ["Old", "Old", "kept"]
    assert {tuple(r) for r in found.replacements.collect()} == {
        ("npi", "1", "city", "Peoria", "PEORIA", 1), ("npi", "1", "city", None, "PEORIA", 1),
        ("npi", "2", "last_name", "Ash", "ash", 1), ("hcpcs_code", "b7", "hcpcs_desc", None, "Old", 1)}
    again = reconcile_service_lines(found.lines, store_table)
    assert again.replacements.count() == 0
    assert Counter(map(tuple, again.lines.collect())) == Counter(map(tuple, found.lines.collect()))


def test_reconciling_with_shuffled_lookups_gives_the_same(spark, sample_dir):
    lines = spark.read.parquet(os.path.join(sample_dir, "provider_service_lines.parquet"))
    small = reconcile_service_lines(lines, store_table).lines
    large = reconcile_service_lines(lines, store_table, max_broadcast_rows=0, hot_share=0.05).lines
    assert small.exceptAll(large).count() == large.exceptAll(small).count() == 0
    assert small.count() == lines.count()


def test_left_lookup_keeps_lines_without_a_match_or_key(spark):
    lines = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d"), (3, "e")], "k int, v string")
    lookup = spark.createDataFrame([(1, "one"), (2, "two")], "_lookup_key int, name string")
    hot = spark.createDataFrame([(1,)], "_lookup_key int")
    want = {("a", "one"), ("b", "one"), ("c", "two"), ("d", None), ("e", None)}
    for limit in (10, 0):
        joined = join_lookup(lines, "k", lookup, limit, hot, how="left")
        assert {(r["v"], r["name"]) for r in joined.collect()} == want


FIRST = [line("1"), line("1", code="B2", avg_payment_amount="$1.00"), line("2", provider_type=" Rare"), line(None)]
SECOND = [line("3", avg_payment_amount="$7.01", hcpcs_desc="visit"), line("4", provider_type="Rare"), line("1", city="peoria"),
          line("5", provider_type="  Rare")]


def without_keys(star_tables) -> dict:
    """The tables' rows with natural keys in place of surrogate keys."""
    doctors, procedures, departments, fact = (df.collect() for df in star_tables)
    npi = {r["doctor_id"]: r["npi_number"] for r in doctors}
    code = {r["procedure_id"]: r["hcpcs_code"] for r in procedures}
    name = {r["department_id"]: r["department_name"] for r in departments}
    claims = Counter((npi[r["doctor_id"]], code[r["procedure_id"]], name[r["department_id"]], *r[5:]) for r in fact)
    return {"dims": [Counter(tuple(r)[1:] for r in t) for t in (doctors, procedures, departments)], "claims": claims}


def test_extended_tables_equal_those_built_at_once(spark, tmp_dir):
    names = ["dim_doctors", "dim_procedures", "dim_departments", "fact_claims"]
    read = lambda: [read_version_table(spark, tmp_dir, n, schemas.MODEL_TABLES[n]) for n in names]
    extend_star_schema(make_lines(spark, FIRST), tmp_dir)
    before = [{r[0]: r for r in df.collect()} for df in read()]
    report = {r["tbl"]: tuple(r)[1:] for r in extend_star_schema(make_lines(spark, SECOND), tmp_dir).collect()}
    star = build_model(make_lines(spark, FIRST + SECOND))
    assert without_keys(read()) == without_keys([star.doctors, star.procedures, star.departments, star.fact])
    # The second line of code A1 changes its mean and its shown description. The line of
    # " Rare" joins the fact once "Rare" is known.
    assert report == {"dim_doctors": (3, 3, 1, 6), "dim_procedures": (2, 0, 1, 2), "dim_departments": (2, 2, 0, 4),
                      "fact_claims": (2, 5, 0, 7)}
    for old, new in zip(before, read(), strict=True):
        now = {r[0]: r for r in new.collect()}
        assert set(old) <= set(now) and len(now) == new.count()
    assert {k: r["npi_number"] for k, r in before[0].items()}.items() <= {
        r["doctor_id"]: r["npi_number"] for r in read()[0].collect()}.items()


def test_refused_extension_changes_nothing(spark, tmp_dir):
    extend_star_schema(make_lines(spark, FIRST), tmp_dir)
    before = read_version_table(spark, tmp_dir, "fact_claims").count()
    with pytest.raises(ValueError, match="npi_number"):
        extend_star_schema(make_lines(spark, [line("1", last_name="Other")]), tmp_dir)
    assert read_version_table(spark, tmp_dir, "fact_claims").count() == before
    assert [(r["accepted"], r["reason"] is None) for r in publications(spark, tmp_dir).orderBy("version").collect()] == [
        (True, True), (False, False)]


def test_readers_keep_the_last_accepted_star(spark, tmp_dir):
    with pytest.raises(ValueError, match="no published table"):
        read_published_star(spark, tmp_dir)
    publish_star_schema(spark, build_model(make_lines(spark, FIRST[:2])), tmp_dir)
    assert read_published_star(spark, tmp_dir).fact.count() == 2
    with pytest.raises(ValueError, match="hcpcs_code"):
        publish_star_schema(spark, build_model(make_lines(spark, [line("1"), line("1", hcpcs_desc="Other")])), tmp_dir)
    assert read_published_star(spark, tmp_dir).fact.count() == 2
    publish_star_schema(spark, build_model(make_lines(spark, FIRST[:1])), tmp_dir)
    assert read_published_star(spark, tmp_dir).fact.count() == 1
