"""Hospital compliance over time and city ratios by provider mix, worked out by hand."""

from __future__ import annotations

from datetime import date

import pytest
from staging_rows import make_actions, make_lines

from claimstar.plans.model import build_model, dim_hospitals
from claimstar.plans.reports import city_rates_by_provider_mix, hospital_compliance_history


def test_compliance_history(spark):
    # Made-up enforcement actions for the test.
    rows = [("1", "Ash ", "1 Elm", "Peoria", "IL", "cmp notice", " 2025-03-07 "), ("2", "ASH", "1 Elm", "Peoria", "il", "Warning Notice", "3/7/2025"),
            ("3", "Ash", "1 Elm", "Peoria", "IL", "CMP Notice", "03/07/2025"), ("4", "Ash", "1 Elm", "Peoria", "IL", "CAP Request", "2024-02-29"),
            ("5", "Ash", "1 Elm", "Peoria", "IL", "CAP Request", "2025-02-29"), ("6", "Ash", "1 Elm", "Peoria", "IL", "CAP Request", None),
            ("7", "Ash", "1 Elm", "Peoria", "IL", "Termination", "2026-01-01"), ("8", "Oak", None, "Peoria", "IL", "Met Requirements", "7.3.2025"),
            ("9", "Elm", "x", "Peoria", "WI", "CMP Notice", "2025-01-01")]
    actions = make_actions(spark, rows)
    found = {r["hospital_name"]: tuple(r)[4:] for r in hospital_compliance_history(actions).collect()}
    # 2025 has no 29 February, so that row is undated, as is the one without a date.
    assert found == {"Ash": ("Warning Notice", 4, date(2024, 2, 29), date(2025, 3, 7), "Warning Notice"),
                     "Oak": ("Met Requirements", 1, None, None, None)}
    assert dim_hospitals(actions).count() == 2


def test_city_ratios_by_mix(spark):
    # Made-up providers: cardiology is paid 40 of 200 billed overall, surgery 150 of 300.
    def line(npi, city, specialty, billed, paid):
        return dict(npi=npi, city=city, provider_type=specialty, hcpcs_code="A1", total_services="1",
                    avg_submitted_charge=billed, avg_payment_amount=paid)
    rows = [line("1", "Peoria", "Cardiology", "100", "10"), line("2", "Aledo", "cardiology", "100", "30"),
            line("3", "PEORIA", "Surgery", "300", "150"), line("4", "Aledo", "Free", "0", "5"), line("5", None, "Surgery", "", "0")]
    star = build_model(make_lines(spark, rows))
    found = {r["city"]: tuple(r)[1:] for r in city_rates_by_provider_mix(star.fact, star.doctors).collect()}
    assert found["Peoria"] == pytest.approx((400, 160, 170, 0.4, 0.425))
    assert found["Aledo"] == pytest.approx((100, 35, 20, 0.35, 0.2))
    assert found[None][0] is None and found[None][2:] == (None, None, None)
    assert sum(r[2] for r in found.values() if r[2]) == pytest.approx(10 + 30 + 150)
