"""What drives payments, worked out by hand on made-up claims."""

from __future__ import annotations

import random
from decimal import Decimal
from statistics import median, median_low

import pytest
from pyspark.sql import functions as F
from staging_rows import make_lines

from claimstar.operators.quantiles import group_middles
from claimstar.plans import payments
from claimstar.plans.analytics import clean_claims
from claimstar.plans.model import build_model
from claimstar.session import store_table


def line(npi, code, services, billed, allowed, paid, **more):
    return dict(npi=npi, provider_type="Surgery", state="IL", city="Peoria", hcpcs_code=code, total_services=services,
                avg_submitted_charge=billed, avg_allowed_amount=allowed, avg_payment_amount=paid, place_of_service="O") | more


def test_group_middles_equal_sorting(spark):
    draw = random.Random(5)
    rows = [(draw.choice(["a", "b", None]), Decimal(draw.choice([-30000, 5, 1999999, 2000001, 123456789])) / 100, draw.randint(1, 4))
            for _ in range(300)] + [("one", Decimal("7.25"), 1), ("two", Decimal("1.00"), 1), ("two", Decimal("90000.00"), 1), ("none", None, 3)]
    df = spark.createDataFrame(rows, "k string, v decimal(12,2), times int")
    found = {r["k"]: (r["n"], r["lower"], r["upper"]) for r in group_middles(df, ["k"], "v", F.col("times")).collect()}
    assert set(found) == {"a", "b", None, "one", "two"}
    for key, (n, lower, upper) in found.items():
        values = [v for k, v, times in rows if k == key for _ in range(times)]
        assert (n, lower, (lower + upper) / 2) == (len(values), median_low(values), median(values))


def test_unpaid_dollars_add_up(spark):
    star = build_model(make_lines(spark, [line("1", "A", "2", "100", "60", "50"), line("1", "A", "1", "40", "30", "0"),
                                          line("2", "A", "", "40", "30", "20"), line("2", "A", "5", "10", "30", "20")]))
    found = payments.unpaid_billing_breakdown(clean_claims(star.fact), star.procedures, star.departments).collect()
    assert [tuple(r)[3:] for r in found] == [(2, 240, 100, 40, 80, 20)]


def test_usual_bills_have_index_one(spark):
    star = build_model(make_lines(spark, [line("1", "A", "3", "100", "1", "1"), line("2", "A", "2", "150", "1", "1"),
                                          line("3", "B", "4", "0", "0", "0"), line("2", "B", "0", "9", "1", "1")]))
    found = {r["npi_number"]: tuple(r)[2:] for r in payments.provider_charge_index(star.fact, star.doctors).collect()}
    assert found == {1: (3, 300, 300, 1.0), 2: (2, 300, 200, 1.5), 3: (4, 0, 0, None)}


def test_invalid_claims_are_no_peers(spark):
    rows = [line("1", "A", "1", "100", "50", "40"), line("1", "A", "1", "200", "70", "0"), line("2", "A", "1", "15", "60", "10"),
            line("2", "A", "1", "3", "6000", "10"), line("2", "B", "1", "1", "2", "1", place_of_service=None)]
    star = build_model(make_lines(spark, rows))
    found = payments.invalid_claim_causes(star.fact, star.doctors, star.procedures).orderBy("billed_amount").collect()
    assert [tuple(r)[6:] for r in found] == [(0, None, None, None), (2, 0.02, 100.0, 0.5), (2, 0.1, 1.0, 0.5)]


def test_state_shares(spark):
    rows = [line("1", "A", "1", "99", "99", "60"), line("2", "A", "2", "99", "99", "10", state="il", city="PEORIA"),
            line("3", "A", "1", "99", "99", "20", city=None, provider_type="Psychiatry"), line("4", "A", "1", "9", "9", "0", state=None)]
    star = build_model(make_lines(spark, rows))
    found = {(r[0], r[1]): tuple(r)[2:] for r in payments.state_concentration(star.fact, star.doctors, star.departments).collect()}
    assert found["il", "All"] == (3, 100, 0.6, 0.8)
    assert found["il", "Mental Health"] == (1, 20, 1.0, 1.0)
    assert found[None, "All"] == (1, 0, None, None)
    assert len(found) == 5


def test_change_in_payments_is_explained(spark):
    before = [line("1", "A", "10", "9", "9", "5"), line("1", "B", "1", "9", "9", "7"), line("2", "A", "0", "9", "9", "5")]
    after = [line("1", "A", "12", "9", "9", "6"), line("2", "A", "3", "9", "9", "5"), line("1", "A", "1", "9", "9", "")]
    star = payments.yearly_claims({1: make_lines(spark, before), 2: make_lines(spark, after)}, store_table)
    assert star.fact.select("claim_id").distinct().count() == 6 and star.doctors.count() == 2
    (found,) = payments.payment_change_drivers(star.fact, star.departments, 1, 2).collect()
    assert tuple(found)[1:] == pytest.approx((57, 87, 15, 7, 10, 12))
    assert found["paid_after"] == 57 + 15 - 7 + 10 + 12
