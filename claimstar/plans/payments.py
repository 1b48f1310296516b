"""Why providers are paid what they are paid: where billed dollars are lost, who
bills above the usual charge, which amount of an invalid claim is out of line, how
concentrated payments are, and what drives their change from year to year."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimstar.functions import fold, ratio, weighted
from claimstar.operators.joins import broadcast_if_small
from claimstar.operators.quantiles import group_middles
from claimstar.plans import model
from claimstar.plans.analytics import billed_dollars, clean_claims, paid_dollars
from claimstar.plans.quality import outcome
from claimstar.schemas import TOTAL

AMOUNTS = ["billed_amount", "allowed_amount", "paid_amount"]

Store = Callable[..., DataFrame]


def _total(column: str):
    """Sum of a column as dollars, 0 where there is nothing to add."""
    return F.coalesce(F.sum(column), F.lit(0)).cast(TOTAL)


def unpaid_billing_breakdown(clean: DataFrame, procedures: DataFrame, departments: DataFrame) -> DataFrame:
    """Where billed dollars fail to become paid dollars, by place of service,
    department and kind of procedure.

    denied is what claims without any payment billed. For the others, price_reduction
    is billed minus allowed and patient_share allowed minus paid. So total_billed is
    total_paid and the three together. Rows without a service count are left out.
    """
    denied = F.col("paid_amount") == 0
    keys = clean.where(F.col("total_services").isNotNull()).groupBy("place_of_service", "procedure_id", "department_id").agg(
        F.count(F.lit(1)).alias("claims"), F.sum(billed_dollars()).alias("billed"), F.sum(paid_dollars()).alias("paid"),
        F.sum(F.when(denied, billed_dollars())).alias("denied"),
        F.sum(F.when(~denied, billed_dollars() - weighted("allowed_amount"))).alias("reduced"),
        F.sum(F.when(~denied, weighted("allowed_amount") - paid_dollars())).alias("shared"))
    return (keys.join(broadcast_if_small(procedures.select("procedure_id", "category")), "procedure_id")
            .join(broadcast_if_small(departments.select("department_id", "department_type")), "department_id")
            .groupBy("place_of_service", "department_type", "category")
            .agg(F.sum("claims").cast("long").alias("claims"), _total("billed").alias("total_billed"),
                 _total("paid").alias("total_paid"), _total("denied").alias("denied"),
                 _total("reduced").alias("price_reduction"), _total("shared").alias("patient_share")))


def _with_service(rows: DataFrame, services: DataFrame, how: str = "inner") -> DataFrame:
    """Join one row per procedure and place of service (NULL being a place), whose
    columns must not clash with those of `rows`."""
    named = services.withColumnsRenamed({"procedure_id": "_procedure", "place_of_service": "_place"})
    same = (F.col("procedure_id") == F.col("_procedure")) & F.col("place_of_service").eqNullSafe(F.col("_place"))
    return rows.join(broadcast_if_small(named), same, how).drop("_procedure", "_place")


def provider_charge_index(fact: DataFrame, doctors: DataFrame, store: Store = lambda df, name: df) -> DataFrame:
    """What each provider billed against the usual charges for the same services.

    The usual charge of a procedure and place of service is the median billed amount,
    every service counting once (of two middle amounts the lower). An index above 1
    means high prices, whatever the mix of procedures. Rows without a billed amount
    or with no services are left out.
    """
    rows = fact.where(F.col("billed_amount").isNotNull() & (F.col("total_services") > 0))
    usual = store(group_middles(rows, ["procedure_id", "place_of_service"], "billed_amount", F.col("total_services"), store)
                  .select("procedure_id", "place_of_service", F.col("lower").alias("usual")), "usual_charges")
    per_service = rows.groupBy("doctor_id", "procedure_id", "place_of_service").agg(
        F.sum("total_services").alias("services"), F.sum(billed_dollars()).alias("billed"))
    per_doctor = _with_service(per_service, usual).groupBy("doctor_id").agg(
        F.sum("services").cast("long").alias("services"), _total("billed").alias("total_billed"),
        F.sum(weighted("usual", F.col("services").cast("decimal(20,0)"))).cast(TOTAL).alias("usual_billed"))
    return per_doctor.join(doctors.select("doctor_id", "npi_number", "specialty"), "doctor_id").select(
        "npi_number", "specialty", "services", "total_billed", "usual_billed",
        ratio("total_billed", "usual_billed").alias("charge_index"))


def invalid_claim_causes(fact: DataFrame, doctors: DataFrame, procedures: DataFrame,
                         store: Store = lambda df, name: df) -> DataFrame:
    """For every claim allowed or paid above its billed amount, each amount divided by
    its median among valid claims for the same procedure and place of service.

    The ratio far from 1 points to the wrong amount. Only valid claims are peers, so
    invalid ones never change each other's ratios. A ratio is NULL without an amount,
    without peers, or with a median of 0.
    """
    amounts = F.inline(F.array(*[F.struct(F.lit(c).alias("amount"), F.col(c).alias("value")) for c in AMOUNTS]))
    keys = ["procedure_id", "place_of_service"]
    middles = group_middles(clean_claims(fact).select(*keys, amounts), [*keys, "amount"], "value", store=store)
    median = (F.col("lower") + F.col("upper")).cast("double") / 2
    peers = store(middles.groupBy(*keys).agg(
        F.max("n").cast("long").alias("peers"),
        *[F.max(F.when(F.col("amount") == c, median)).alias(f"median_{c}") for c in AMOUNTS]), "peer_medians")
    invalid = _with_service(fact.where(outcome() == "removed"), peers, "left")
    # Looked up by broadcast where they fit, as one provider may hold most invalid claims.
    named = (invalid.join(broadcast_if_small(doctors.select("doctor_id", "npi_number")), "doctor_id")
             .join(broadcast_if_small(procedures.select("procedure_id", "hcpcs_code")), "procedure_id"))
    return named.select(
        "npi_number", "hcpcs_code", "place_of_service", *AMOUNTS, F.coalesce("peers", F.lit(0)).cast("long").alias("peers"),
        *[ratio(c, f"median_{c}").alias(c.replace("amount", "ratio")) for c in AMOUNTS])


def state_concentration(fact: DataFrame, doctors: DataFrame, departments: DataFrame) -> DataFrame:
    """How much of each state's payments go to one provider and to one city, by
    department and for all departments together ('All').

    States and cities are compared ignoring case, NULL being one of each. Rows without
    a paid amount or service count are left out.
    """
    paid = (fact.where(F.col("paid_amount").isNotNull() & F.col("total_services").isNotNull())
            .groupBy("doctor_id", "department_id").agg(F.sum(paid_dollars()).alias("paid")))
    placed = paid.join(broadcast_if_small(departments.select("department_id", "department_type")), "department_id").join(
        doctors.select("doctor_id", fold("state").alias("_state"), fold("city").alias("_city")), "doctor_id")
    both = placed.withColumn("department_type", F.explode(F.array(F.col("department_type"), F.lit("All"))))
    # A doctor has one state and city, so totals nest: doctors in cities in states.
    group = ["_state", "department_type"]
    per_doctor = both.groupBy(*group, "_city", "doctor_id").agg(F.sum("paid").alias("paid"))
    per_city = per_doctor.groupBy(*group, "_city").agg(
        F.count(F.lit(1)).alias("providers"), F.max("paid").alias("top"), F.sum("paid").alias("paid"))
    found = per_city.groupBy(*group).agg(
        F.sum("providers").cast("long").alias("providers"), _total("paid").alias("total_paid"),
        F.max("top").alias("top_provider"), F.max("paid").alias("top_city"))
    spellings = doctors.groupBy(fold("state").alias("_state")).agg(F.max("state").alias("state"))
    return found.join(spellings, "_state", "left").select(
        "state", "department_type", "providers", "total_paid", ratio("top_provider", "total_paid").alias("top_provider_share"),
        ratio("top_city", "total_paid").alias("top_city_share"))


# ---------------------------------------------------------------- from year to year


def yearly_claims(years: dict[int, DataFrame], store: Store) -> model.StarSchema:
    """One star schema over the service lines of several years.

    The fact has a further column, year. All years share the dimensions, so a
    provider, procedure or department has the same key in each. The lines must give
    every provider and procedure code one description over all years (see reconciling).
    """
    prepared = None
    for year, lines in years.items():
        one = model.prepare_lines(lines).withColumn("year", F.lit(year))
        prepared = one if prepared is None else prepared.unionByName(one)
    # Numbered again over all years, and stored before anything refers to the ids.
    prepared = store(prepared.withColumn("claim_id", F.monotonically_increasing_id()), "prepared_years")
    described = store(model.number_doctors(model.doctor_groups(prepared)), "doctor_groups")
    doctors = described.drop("service_lines")
    procedures = store(model.number_procedures(model.procedure_groups(prepared)), "dim_procedures")
    departments = store(model.number_departments(model.department_groups(prepared)), "dim_departments")
    fact = None
    for year in years:
        one = model.fact_from_prepared(prepared.where(F.col("year") == year), doctors, procedures, departments,
                                       hot_doctors=model.hot_provider_keys(described, 0.001)).withColumn("year", F.lit(year))
        fact = one if fact is None else fact.unionByName(one)
    spark = prepared.sparkSession
    return model.StarSchema(doctors, procedures, departments, spark.createDataFrame([], model.DIM_HOSPITALS),
                            spark.createDataFrame([], model.DIM_DIAGNOSES), store(fact, "yearly_claims"))


def payment_change_drivers(fact: DataFrame, departments: DataFrame, before: int, after: int) -> DataFrame:
    """Split each department's change in payments between two years into its causes.

    An item is a provider's procedure at one place of service. arrived and departed are
    the payments for items of one year only. For the others, volume is the change in
    services at the earlier price, and price the change in price for the later services.
    So paid_after = paid_before + arrived - departed + volume + price. Rows without a
    paid amount or with no services are left out.
    """
    def in_year(year, value):
        return F.sum(F.when(F.col("year") == year, value))

    items = (fact.where(F.col("year").isin(before, after) & F.col("paid_amount").isNotNull() & (F.col("total_services") > 0))
             .groupBy("department_id", "doctor_id", "procedure_id", "place_of_service")
             .agg(in_year(before, paid_dollars()).alias("paid_before"), in_year(after, paid_dollars()).alias("paid_after"),
                  in_year(before, F.col("total_services")).alias("_before"), in_year(after, F.col("total_services")).alias("_after")))
    at_old_price = F.col("paid_before").cast("double") * F.col("_after") / F.col("_before")
    # With one of the years missing, both effects are NULL and add nothing.
    caused = items.withColumns({
        "arrived": F.when(F.col("_before").isNull(), F.col("paid_after")),
        "departed": F.when(F.col("_after").isNull(), F.col("paid_before")),
        "volume": at_old_price - F.col("paid_before").cast("double"),
        "price": F.col("paid_after").cast("double") - at_old_price,
    })
    effects = [F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ("volume", "price")]
    return caused.join(broadcast_if_small(departments.select("department_id", "department_type")), "department_id").groupBy(
        "department_type").agg(*[_total(c).alias(c) for c in ("paid_before", "paid_after", "arrived", "departed")], *effects)
