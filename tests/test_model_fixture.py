"""Six hand-built service lines whose results are worked out by hand.

Every job's threshold is set to 0 so that all groups count.
"""

from decimal import Decimal

import pytest
from staging_rows import make_actions, make_lines
from pyspark.sql import functions as F

from claimstar.plans import analytics, quality, reports
from claimstar.plans.model import build_model, dim_hospitals
from claimstar.session import store_table

# Made-up providers, codes and amounts for the test.
SIX_LINES = [
    dict(npi="1000000001", first_name="Ann", last_name="Lee", entity_code="I", city="Peoria",
         provider_type="Cardiology", hcpcs_code="X0001", hcpcs_desc="Office visit", place_of_service="O",
         total_services="1,000", avg_submitted_charge="$100.00", avg_allowed_amount="$50.00",
         avg_payment_amount="$40.00"),
    dict(npi="1000000001", first_name="Ann", last_name="Lee", entity_code="I", city="Peoria",
         provider_type="Cardiology", hcpcs_code="X0002", hcpcs_desc="Knee repair", place_of_service="F",
         total_services="10.495", avg_submitted_charge="$1,000.00", avg_allowed_amount="$250.00",
         avg_payment_amount="$200.00"),
    dict(npi="1000000002", first_name="Bo", last_name="Ray", entity_code="I", city="PEORIA",
         provider_type="Cardiology", hcpcs_code="X0001", hcpcs_desc="Office visit", place_of_service="O",
         total_services="844", avg_submitted_charge="$200.00", avg_allowed_amount="$60.00",
         avg_payment_amount="$50.00"),
    dict(npi="1000000003", first_name="", last_name="Acme Labs, Inc.", entity_code="O", city="Chicago",
         provider_type="Clinical Laboratory", hcpcs_code="X0003", hcpcs_desc="Blood panel",
         place_of_service="O", total_services="20", avg_submitted_charge="$10.00",
         avg_allowed_amount="$15.00", avg_payment_amount="$12.00"),
    dict(npi="1000000003", first_name="", last_name="Acme Labs, Inc.", entity_code="O", city="Chicago",
         provider_type="Clinical Laboratory", hcpcs_code="X0002", hcpcs_desc="Knee repair",
         place_of_service="F", total_services="5", avg_submitted_charge="$99,999.99",
         avg_allowed_amount="$25,000.00", avg_payment_amount="$20,000.00"),
    dict(npi="1000000004", first_name="Cy", last_name="Fox", entity_code="I", city="Chicago",
         provider_type="Neuropsychiatry", hcpcs_code="X0001", hcpcs_desc="Office visit", place_of_service="F",
         total_services="12", avg_submitted_charge="$50.00", avg_allowed_amount="$55.00",
         avg_payment_amount="$0.00"),
]


@pytest.fixture(scope="module")
def star(spark):
    lines = make_lines(spark, SIX_LINES)
    return build_model(lines, store=store_table)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_model_sizes(star):
    assert (star.doctors.count(), star.procedures.count(), star.departments.count(), star.fact.count()) == (4, 3, 3, 6)
    # Claim ids rise with the lines' order and have gaps.
    services = dict(enumerate((r["total_services"] for r in star.fact.orderBy("claim_id").collect()), 1))
    assert services[2] == 11


def test_keys_are_dense(star):
    for df, key in [(star.doctors, "doctor_id"), (star.procedures, "procedure_id"),
                    (star.departments, "department_id")]:
        assert sorted(r[0] for r in df.select(key).collect()) == list(range(1, df.count() + 1))
    assert star.fact.select("claim_id").distinct().count() == star.fact.count()


def test_procedure_mean_payment(star):
    got = {r["hcpcs_code"]: r["avg_medicare_payment"] for r in star.procedures.collect()}
    assert got == {"X0001": Decimal("30.00"), "X0002": Decimal("10100.00"), "X0003": Decimal("12.00")}


def test_specialty_collection_rate_order_and_text(star):
    got = rows(analytics.specialty_collection_rate(star.fact, star.doctors, min_claims=0))
    assert [(r[0], r[4]) for r in got] == [
        ("Neuropsychiatry", "0.0%"), ("Clinical Laboratory", "20.0%"), ("Cardiology", "30.2%")]


def test_top_providers_ties_share_rank(star):
    got = rows(analytics.top_providers_by_specialty(star.fact, star.doctors))
    cardio = [r for r in got if r[0] == "Cardiology"]
    assert sorted((r[1], r[3], r[4]) for r in cardio) == [
        ("Ann Lee", Decimal("42200.00"), 1), ("Bo Ray", Decimal("42200.00"), 1)]
    lab = [r for r in got if r[0] == "Clinical Laboratory"]
    assert lab[0][1] == " Acme Labs, Inc."


def test_procedure_write_offs(star):
    got = rows(analytics.procedure_write_offs(star.fact, star.procedures, min_billed=0))
    assert [r[4] for r in got] == [Decimal("408799.95"), Decimal("187200.00"), Decimal("-40.00")]


def test_city_spend_groups_spellings(star):
    got = {r[0].lower(): r[1:] for r in rows(analytics.city_spend(star.fact, star.doctors, min_claims=0))}
    assert got["chicago"] == (2, 3, Decimal("100240.00"), 20.0)
    assert got["peoria"] == (2, 3, Decimal("84400.00"), 30.2)


def test_department_concentration(star):
    got = rows(analytics.department_concentration(star.fact, star.doctors, star.departments))
    shares = sorted((r[0], r[4]) for r in got)
    assert shares == [("Cardiology", 50.0), ("Cardiology", 50.0), ("Diagnostics", 100.0), ("Mental Health", None)]


def test_headline_financials(star):
    assert rows(analytics.headline_financials(star.fact)) == [(6, 1892, "$780,600", "$184,640", "23.7%")]


def test_rule_counts_and_cleaning(star):
    assert rows(quality.rule_violation_counts(star.fact)) == [(1, 2, 0, 0)]
    assert rows(quality.cleaning_reconciliation(star.fact)) == [(6, 4, 1, 2, 2, 0)]
    clean = analytics.clean_claims(star.fact)
    # The zero-paid line also has allowed above billed, so cleaning removes it.
    assert rows(quality.retained_anomalies(clean)) == [(0, 1000, 1)]


def test_place_of_service_summary(star):
    got = {r[0]: r[1:] for r in rows(analytics.place_of_service_summary(analytics.clean_claims(star.fact)))}
    assert got["O"][0] == 2 and got["O"][1] == pytest.approx(150.0) and got["O"][4] == pytest.approx(0.325)
    assert got["F"][0] == 2 and got["F"][1] == pytest.approx(50499.995)
    assert got["F"][4] == pytest.approx(0.2000000100, rel=1e-8)


def test_reports_reconcile_with_kpis(star):
    total = rows(reports.kpi_summary(star.fact))[0][0]
    by_city = sum(r[1] for r in rows(reports.payments_by_city(star.fact, star.doctors)))
    by_dept = sum(r[1] for r in rows(reports.payments_by_department(star.fact, star.departments)))
    assert total == by_city == by_dept == Decimal("184640.00")


def test_department_slices_partition_the_fact(star):
    diag = reports.department_slice(star.fact, star.departments, ["diagnostics"])
    rest = reports.department_slice(star.fact, star.departments, ["Cardiology", "Mental Health"])
    everything = reports.department_slice(star.fact, star.departments,
                                          ["Surgery", "Cardiology", "Diagnostics", "Oncology", "Primary Care",
                                           "Mental Health", "Therapy & Rehab", "Emergency & Acute",
                                           "Support Services", "Specialty Medicine"])
    assert diag.count() + rest.count() == 6 == everything.count()
    assert diag.join(rest, "claim_id").count() == 0


def test_top_billers_keep_ties(star):
    got = rows(reports.top_billers(star.fact, star.doctors, n=2))
    assert [(r[1], r[5]) for r in got] == [(" Acme Labs, Inc.", 1), ("Ann Lee", 2), ("Bo Ray", 2)]


def test_thresholds_are_strict(star):
    # Cardiology has exactly 3 claims: a threshold of 3 excludes it.
    got = rows(analytics.specialty_collection_rate(star.fact, star.doctors, min_claims=2))
    assert [r[0] for r in got] == ["Cardiology"]
    assert rows(analytics.specialty_collection_rate(star.fact, star.doctors, min_claims=3)) == []


def test_conflicting_provider_stops_the_fact(spark):
    lines = SIX_LINES + [dict(SIX_LINES[0], city="Springfield")]
    star = build_model(make_lines(spark, lines))
    audit = quality.constraint_violations(star, tables=["dim_doctors"])
    assert audit.where("rule = 'unique:npi_number'").first()["violations"] == 1
    with pytest.raises(Exception, match="matches two dimension rows"):
        star.fact.agg(F.sum("paid_amount")).collect()


def test_padded_specialty_and_null_amounts(spark):
    lines = SIX_LINES + [
        dict(SIX_LINES[5], npi="1000000009", provider_type=" Sleep Medicine"),
        dict(SIX_LINES[0], npi="1000000010", first_name="Di", avg_submitted_charge=""),
    ]
    star = build_model(make_lines(spark, lines))
    unresolved = {r[0]: r[1:] for r in rows(quality.unresolved_service_lines(
        make_lines(spark, lines), star.procedures, star.departments))}
    assert unresolved == {"specialty": (1, 1)}
    assert star.fact.count() == 7
    assert rows(quality.cleaning_reconciliation(star.fact)) == [(7, 4, 1, 2, 2, 1)]


def test_hospital_status_is_greatest_listed_action(spark):
    # Made-up enforcement actions for the test.
    actions = make_actions(spark, [
        ("C1", "Mercy Hospital", "1 Main St", "Peoria", "IL", "Closure Notice", "2025-01-02"),
        ("C2", "MERCY HOSPITAL ", "1 Main St", "Peoria ", "il", "cmp notice", "2025-01-03"),
        ("C3", "Lake Clinic", "2 Lake Rd", "Chicago", "IL", "Warning Notice", "2025-01-04"),
        ("C4", "Lake Clinic", "2 Lake Rd", "Chicago", "IL", "Met Requirements", "2025-03-04"),
        ("C5", "River Clinic", "3 River Rd", "Gary", "IN", "Warning Notice", "2025-01-04"),
        ("C6", "Hill Clinic", "4 Hill Rd", "Peoria", "IL", "Termination", "2025-01-04"),
        ("C7", "Bluff Clinic", "5 Bluff Rd", "Peoria", "Ill.", "CAP Request", "2025-01-04"),
    ])
    got = {r["hospital_name"]: r["compliance_status"] for r in dim_hospitals(actions).collect()}
    assert got == {"Mercy Hospital": "CMP Notice", "Lake Clinic": "Warning Notice"}


def test_audit_reports_instead_of_failing_on_repeated_keys(spark):
    lines = SIX_LINES + [dict(SIX_LINES[0], city="Springfield")]
    star = build_model(make_lines(spark, lines))
    audit = {(r[0], r[1]): r[2] for r in quality.constraint_violations(star, make_lines(spark, lines)).collect()}
    assert audit[("dim_doctors", "unique:npi_number")] == 1
    assert audit[("fact_claims", "foreign_key:doctor_id")] is None
    assert audit[("provider_service_lines", "orphan:line")] is None
    keys = {r[0]: r[1] for r in quality.duplicate_keys(star).collect()}
    assert keys["fact_claims.claim_id"] == 0 and keys["dim_doctors.npi_number"] == 1
