"""Report tables behind the two dashboard pages: financial overview
(headline measures, payments by department, worst rates, slicing by
department) and provider and geography (payments by city, paid versus rate,
top billers), and the data of a hospital compliance page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimstar.functions import fold, ratio
from claimstar.operators.joins import broadcast_if_small
from claimstar.operators.ranking import top_n_with_ties
from claimstar.plans.analytics import billed_dollars, city_totals, paid_dollars, provider_totals, specialty_rates, totals_by
from claimstar.plans.model import hospital_groups, listed_actions, listed_spelling
from claimstar.schemas import TOTAL


def kpi_summary(fact: DataFrame) -> DataFrame:
    """One row: total paid, total billed, claim count and weighted rate."""
    t = fact.agg(F.sum(paid_dollars()).alias("paid"), F.sum(billed_dollars()).alias("billed"), F.count(F.lit(1)).alias("n"))
    return t.select(
        F.col("paid").cast(TOTAL).alias("total_paid"),
        F.col("billed").cast(TOTAL).alias("total_billed"),
        F.col("n").cast("long").alias("claim_count"),
        ratio("paid", "billed").alias("collection_rate"),
    )


def payments_by_department(fact: DataFrame, departments: DataFrame) -> DataFrame:
    """Amount paid per department bucket."""
    per_dept = totals_by(fact, "department_id")
    joined = per_dept.join(departments.select("department_id", "department_type"), "department_id")
    return joined.groupBy("department_type").agg(F.sum("paid").cast(TOTAL).alias("total_paid"))


def department_slice(fact: DataFrame, departments: DataFrame, types: list[str] | None = None) -> DataFrame:
    """Fact rows whose department bucket is one of `types`, case ignored."""
    wanted = [t.lower() for t in (types or ["Diagnostics"])]
    chosen = departments.where(fold("department_type").isin(wanted)).select("department_id")
    return fact.join(broadcast_if_small(chosen), "department_id", "left_semi").select(*fact.columns)


def worst_collection_rates(fact: DataFrame, doctors: DataFrame, n: int = 15, min_claims: int = 100) -> DataFrame:
    """The n specialties with the lowest numeric weighted rate (NULL first)."""
    rates = specialty_rates(fact, doctors, min_claims)
    return rates.orderBy(F.col("rate").asc_nulls_first(), F.col("specialty").asc_nulls_first()).limit(n).select(
        "specialty",
        F.col("total_claims").cast("long").alias("total_claims"),
        F.col("total_billed").cast(TOTAL).alias("total_billed"),
        F.col("total_paid").cast(TOTAL).alias("total_paid"),
        F.col("rate").alias("collection_rate"),
    )


def payments_by_city(fact: DataFrame, doctors: DataFrame) -> DataFrame:
    """Amount paid per provider city, case ignored, no threshold."""
    return city_totals(fact, doctors).select("city", F.col("total_paid").cast(TOTAL).alias("total_paid"))


def city_paid_vs_rate(fact: DataFrame, doctors: DataFrame) -> DataFrame:
    """Paid, billed, claims and weighted rate per city, no threshold."""
    return city_totals(fact, doctors).select(
        "city",
        F.col("total_paid").cast(TOTAL).alias("total_paid"),
        F.col("total_billed").cast(TOTAL).alias("total_billed"),
        F.col("claims").cast("long").alias("claims"),
        ratio("total_paid", "total_billed").alias("collection_rate"),
    )


def top_billers(fact: DataFrame, doctors: DataFrame, n: int = 10) -> DataFrame:
    """Providers ranked by amount paid overall; rank <= n, ties kept."""
    ranked = top_n_with_ties(provider_totals(fact, doctors), [F.col("total_paid").desc_nulls_last()], n)
    return ranked.select(
        "npi_number", "provider_name", "specialty", "city",
        F.col("total_paid").cast(TOTAL).alias("total_paid"),
        F.col("rank").cast("int").alias("rank"),
    ).orderBy("rank", F.col("npi_number").asc_nulls_first())


def action_date(text: Column | str) -> Column:
    """A date written YYYY-MM-DD or M/D/YYYY, surrounding spaces ignored; NULL for any other text."""
    t = F.trim(text)
    slashed = F.split(t, "/")
    iso = F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), t).when(
        t.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"),
        F.concat_ws("-", F.get(slashed, F.lit(2)), F.lpad(F.get(slashed, F.lit(0)), 2, "0"), F.lpad(F.get(slashed, F.lit(1)), 2, "0")))
    return iso.try_cast("date")


def hospital_compliance_history(actions: DataFrame) -> DataFrame:
    """Each hospital's enforcement actions over time, beside the status the model stores.

    actions counts distinct pairs of action and date, all undated rows of an action
    being one. Of several actions on the latest date, the alphabetically greatest
    is shown. Hospitals without any dated action have NULL dates.
    """
    dated = listed_actions(actions).withColumn("day", action_date("date_of_action"))
    latest = F.max(F.when(F.col("day").isNotNull(), F.struct("day", "action_key")))
    return hospital_groups(
        dated, "day", actions=F.count_distinct(F.struct("action_key", "day")), first_day=F.min("day"), latest=latest,
    ).select(
        "hospital_name", "address", "city", "state", listed_spelling(F.col("status_key")).alias("compliance_status"),
        F.col("actions").cast("long").alias("actions"), F.col("first_day").alias("first_action_date"),
        F.col("latest.day").alias("latest_action_date"), listed_spelling(F.col("latest.action_key")).alias("latest_action"),
    )


def city_rates_by_provider_mix(fact: DataFrame, doctors: DataFrame) -> DataFrame:
    """Each city's payment ratio beside the one its specialties would give at
    their overall ratios, to tell low-paying cities from a costly mix of providers.

    Specialties without an overall ratio (nothing billed) add nothing to expected_paid.
    """
    per_doctor = totals_by(fact, "doctor_id").join(doctors.select("doctor_id", "city", "specialty"), "doctor_id")
    mix = per_doctor.groupBy(fold("city").alias("_city"), fold("specialty").alias("_spec")).agg(
        F.max("city").alias("city"), F.sum("billed").alias("billed"), F.sum("paid").alias("paid"))
    overall = mix.groupBy(F.col("_spec").alias("_overall")).agg(ratio(F.sum("paid"), F.sum("billed")).alias("rate"))
    return mix.join(overall, F.col("_spec").eqNullSafe(F.col("_overall"))).groupBy("_city").agg(
        F.max("city").alias("city"), F.sum("billed").alias("total_billed"), F.sum("paid").alias("total_paid"),
        F.sum(F.col("billed").cast("double") * F.col("rate")).alias("expected_paid"),
    ).select(
        "city", F.col("total_billed").cast(TOTAL).alias("total_billed"), F.col("total_paid").cast(TOTAL).alias("total_paid"),
        "expected_paid", ratio("total_paid", "total_billed").alias("collection_rate"),
        ratio("expected_paid", "total_billed").alias("expected_rate"),
    )
