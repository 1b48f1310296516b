"""The billing questions over the star schema.

Money per service times services gives dollars; totals are exact decimal sums
over lines whose two factors are known. Every question first sums the fact by
surrogate key with map-side partial aggregation and only then joins the much
smaller per-provider (or per-procedure) totals to a dimension, so a hot
provider never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimstar.functions import dollars_text, fold, percent, percent_text, ratio, weighted
from claimstar.operators.ranking import top_n_with_ties
from claimstar.schemas import TOTAL



def paid_dollars():
    """A line's paid dollars: paid per service times services."""
    return weighted("paid_amount")


def billed_dollars():
    """A line's billed dollars: billed per service times services."""
    return weighted("billed_amount")


def totals_by(fact: DataFrame, *keys: str) -> DataFrame:
    """Per key: claims (rows), services, billed and paid dollar totals."""
    return fact.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("claims"),
        F.sum("total_services").alias("services"),
        F.sum(billed_dollars()).alias("billed"),
        F.sum(paid_dollars()).alias("paid"),
    )


def _by_folded(df: DataFrame, text_col: str, *aggs) -> DataFrame:
    """Group case-insensitively on `text_col`, shown as the largest spelling."""
    return df.groupBy(fold(text_col).alias("_fold")).agg(F.max(text_col).alias(text_col), *aggs)


def specialty_rates(fact: DataFrame, doctors: DataFrame, min_claims: int = 100) -> DataFrame:
    """Per specialty above the claim threshold: claims, billed, paid, and the
    unrounded weighted payment-to-charge ratio (`rate`)."""
    per_doctor = totals_by(fact, "doctor_id")
    joined = per_doctor.join(doctors.select("doctor_id", "specialty"), "doctor_id")
    spec = _by_folded(
        joined, "specialty",
        F.sum("claims").alias("total_claims"), F.sum("billed").alias("total_billed"),
        F.sum("paid").alias("total_paid"),
    )
    return spec.where(F.col("total_claims") > min_claims).withColumn(
        "rate", ratio("total_paid", "total_billed")
    )


def specialty_collection_rate(fact: DataFrame, doctors: DataFrame, min_claims: int = 100,
                              limit: int = 15) -> DataFrame:
    """Specialties with the lowest payment-to-charge ratio, as display text.

    Sorted by the unrounded ratio (NULL first), ties by specialty.
    """
    worst = specialty_rates(fact, doctors, min_claims).orderBy(
        F.col("rate").asc_nulls_first(), F.col("specialty").asc_nulls_first()
    ).limit(limit)
    return worst.select(
        "specialty",
        F.col("total_claims").cast("long").alias("total_claims"),
        dollars_text("total_billed").alias("total_billed"),
        dollars_text("total_paid").alias("total_paid"),
        percent_text(percent("total_paid", "total_billed")).alias("collection_rate"),
    )


def provider_totals(fact: DataFrame, doctors: DataFrame) -> DataFrame:
    """Per doctor with fact rows: paid total with the doctor's attributes."""
    per_doctor = fact.groupBy("doctor_id").agg(F.sum(paid_dollars()).alias("total_paid"))
    return per_doctor.join(
        doctors.select("doctor_id", "npi_number", "first_name", "last_name", "specialty", "city"),
        "doctor_id",
    ).withColumn(
        "provider_name", F.concat(F.col("first_name"), F.lit(" "), F.col("last_name"))
    )


def top_providers_by_specialty(fact: DataFrame, doctors: DataFrame, n: int = 3,
                               store: Callable[..., DataFrame] | None = None) -> DataFrame:
    """The top `n` providers by amount paid within each specialty, ties kept.

    The per-provider totals feed both the ranking and each specialty's shown
    spelling; `store` (such as session.store_table) writes them once so the
    fact is read once.
    """
    providers = provider_totals(fact, doctors).withColumn("_fold", fold("specialty"))
    if store is not None:
        providers = store(providers, "provider_totals")
    shown = providers.groupBy("_fold").agg(F.max("specialty").alias("specialty_shown"))
    top = top_n_with_ties(
        providers, [F.col("total_paid").desc_nulls_last()], n, "rank_in_specialty",
        partition_by=[F.col("_fold")],
    )
    return top.join(shown, "_fold").select(
        F.col("specialty_shown").alias("specialty"),
        "provider_name", "city",
        F.col("total_paid").cast(TOTAL).alias("total_paid"),
        F.col("rank_in_specialty").cast("int").alias("rank_in_specialty"),
    ).orderBy(F.col("specialty").asc_nulls_first(), "rank_in_specialty")


def procedure_write_offs(fact: DataFrame, procedures: DataFrame, min_billed: float = 1_000_000,
                         limit: int = 15) -> DataFrame:
    """Material procedures leaving the most unpaid (billed minus paid)."""
    per_proc = totals_by(fact, "procedure_id")
    joined = per_proc.join(procedures.select("procedure_id", "hcpcs_code", "description"), "procedure_id")
    grouped = joined.groupBy("hcpcs_code", "description").agg(
        F.sum("services").alias("times_performed"),
        F.sum("billed").alias("total_billed"), F.sum("paid").alias("total_paid"),
    ).where(F.col("total_billed") > F.lit(min_billed))
    out = grouped.select(
        "hcpcs_code", "description",
        F.col("times_performed").cast("long").alias("times_performed"),
        F.col("total_billed").cast(TOTAL).alias("total_billed"),
        F.col("total_paid").cast(TOTAL).alias("total_paid"),
        (F.col("total_billed") - F.col("total_paid")).cast(TOTAL).alias("amount_written_off"),
        percent("total_paid", "total_billed").alias("collection_pct"),
    )
    return out.orderBy(
        F.col("amount_written_off").desc_nulls_last(), F.col("hcpcs_code").asc_nulls_first()
    ).limit(limit).drop("hcpcs_code")


def city_totals(fact: DataFrame, doctors: DataFrame) -> DataFrame:
    """Per provider city (case ignored): providers, claims, billed and paid."""
    per_doctor = totals_by(fact, "doctor_id")
    joined = per_doctor.join(doctors.select("doctor_id", "city"), "doctor_id")
    # One row per doctor here, so counting rows counts distinct doctors.
    return _by_folded(
        joined, "city",
        F.count(F.lit(1)).alias("providers"), F.sum("claims").alias("claims"),
        F.sum("billed").alias("total_billed"), F.sum("paid").alias("total_paid"),
    )


def city_spend(fact: DataFrame, doctors: DataFrame, min_claims: int = 500, limit: int = 20) -> DataFrame:
    """Cities with the most paid among those above the claim threshold."""
    cities = city_totals(fact, doctors).where(F.col("claims") > min_claims)
    return cities.select(
        "city",
        F.col("providers").cast("long").alias("providers"),
        F.col("claims").cast("long").alias("claims"),
        F.col("total_paid").cast(TOTAL).alias("total_paid"),
        percent("total_paid", "total_billed").alias("collection_pct"),
    ).orderBy(F.col("total_paid").desc_nulls_last(), F.col("city").asc_nulls_first()).limit(limit)


def department_concentration(fact: DataFrame, doctors: DataFrame, departments: DataFrame,
                             store: Callable[..., DataFrame] | None = None) -> DataFrame:
    """Each department bucket's top provider by amount paid and its share.

    The bucket total and the top amount come from one aggregation over the
    per-provider totals; the top providers (ties kept) are found by joining
    back on the bucket, whose number is bounded by the bucket list. `store`
    (such as session.store_table) writes the per-provider totals once so the
    fact is read once.
    """
    per_pair = fact.groupBy("department_id", "doctor_id").agg(F.sum(paid_dollars()).alias("paid"))
    typed = per_pair.join(departments.select("department_id", "department_type"), "department_id")
    per_provider = typed.groupBy("department_type", "doctor_id").agg(F.sum("paid").alias("provider_paid"))
    if store is not None:
        per_provider = store(per_provider, "department_provider_totals")
    buckets = per_provider.groupBy("department_type").agg(
        F.sum("provider_paid").alias("dept_total"), F.max("provider_paid").alias("_top")
    )
    top = per_provider.join(F.broadcast(buckets), "department_type").where(
        F.col("provider_paid").eqNullSafe(F.col("_top"))
    )
    named = top.join(doctors.select("doctor_id", "first_name", "last_name"), "doctor_id")
    return named.select(
        "department_type",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("top_provider"),
        F.col("provider_paid").cast(TOTAL).alias("top_provider_paid"),
        F.col("dept_total").cast(TOTAL).alias("dept_total"),
        percent("provider_paid", "dept_total").alias("market_share_pct"),
    ).orderBy(F.col("market_share_pct").desc_nulls_last(), F.col("department_type"))


def headline_financials(fact: DataFrame) -> DataFrame:
    """One row of headline totals over every fact row, as display text."""
    t = fact.agg(
        F.count(F.lit(1)).alias("total_claims"),
        F.sum("total_services").alias("total_services_performed"),
        F.sum(billed_dollars()).alias("billed"), F.sum(paid_dollars()).alias("paid"),
    )
    return t.select(
        F.col("total_claims").cast("long").alias("total_claims"),
        F.col("total_services_performed").cast("long").alias("total_services_performed"),
        dollars_text("billed").alias("total_billed"),
        dollars_text("paid").alias("total_paid"),
        percent_text(percent("paid", "billed")).alias("payment_to_charge_rate"),
    )


def clean_claims(fact: DataFrame) -> DataFrame:
    """Fact rows whose paid and allowed amounts do not exceed the billed amount.

    A comparison with a NULL side is not true, so such rows are not kept;
    paid above allowed does not remove a row.
    """
    ok = (F.col("paid_amount") <= F.col("billed_amount")) & (F.col("allowed_amount") <= F.col("billed_amount"))
    return fact.where(ok)


def row_rate() -> "F.Column":
    """A row's paid / billed; NULL when billed is 0 or either side NULL."""
    return ratio("paid_amount", "billed_amount")


def place_of_service_summary(clean: DataFrame) -> DataFrame:
    """Unweighted means per place of service over cleaned rows."""
    return clean.where(F.col("place_of_service").isNotNull()).groupBy("place_of_service").agg(
        F.count(F.lit(1)).alias("claims"),
        F.avg(F.col("billed_amount").cast("double")).alias("avg_billed"),
        F.avg(F.col("allowed_amount").cast("double")).alias("avg_allowed"),
        F.avg(F.col("paid_amount").cast("double")).alias("avg_paid"),
        F.avg(row_rate()).alias("avg_collection_rate"),
    )


def specialty_place_of_service_rates(fact: DataFrame, doctors: DataFrame) -> DataFrame:
    """Weighted payment-to-charge ratio per specialty and place of service.

    Over every fact row (invalid ones included, as in the specialty question),
    one row per specialty (case ignored, largest spelling) and non-NULL place
    of service: claims, billed and paid totals and their unrounded ratio. It
    shows whether the facility/office gap holds within specialties or comes
    from their mix.
    """
    per_doctor = fact.where(F.col("place_of_service").isNotNull()).groupBy("doctor_id", "place_of_service").agg(
        F.count(F.lit(1)).alias("claims"), F.sum(billed_dollars()).alias("billed"), F.sum(paid_dollars()).alias("paid"))
    joined = per_doctor.join(doctors.select("doctor_id", "specialty"), "doctor_id")
    grouped = joined.groupBy(fold("specialty").alias("_fold"), "place_of_service").agg(
        F.max("specialty").alias("specialty"), F.sum("claims").alias("claims"),
        F.sum("billed").alias("total_billed"), F.sum("paid").alias("total_paid"))
    return grouped.select(
        "specialty", "place_of_service",
        F.col("claims").cast("long").alias("claims"),
        F.col("total_billed").cast(TOTAL).alias("total_billed"),
        F.col("total_paid").cast(TOTAL).alias("total_paid"),
        ratio("total_paid", "total_billed").alias("collection_rate"),
    )
