"""Data-quality jobs: staging checks, model counts, the constraint audit, the
per-service amount rules and the cleaning that follows from them.

Each job is one or a few aggregation passes returning a small DataFrame.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimstar import schemas
from claimstar.functions import fold, parse_amount, parse_count, parse_whole_number, trim_spaces
from claimstar.operators.joins import broadcast_if_small
from claimstar.operators.profiling import QUARTILES
from claimstar.operators.quantiles import exact_quantiles
from claimstar.plans.analytics import place_of_service_summary, row_rate
from claimstar.plans.model import StarSchema, line_keys
from claimstar.rules import SENTINEL_BILLED

# ---------------------------------------------------------------- staging checks


def _labelled_counts(label_col: str, count_col: str, tables: dict[str, DataFrame]) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias(count_col)).select(F.lit(name).alias(label_col), count_col)
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def staging_row_counts(medicare: DataFrame, hospitals: DataFrame, icd10: DataFrame) -> DataFrame:
    """Rows of the three staging tables, labelled medicare, hospitals, icd10."""
    return _labelled_counts("source", "total_rows", {"medicare": medicare, "hospitals": hospitals, "icd10": icd10})


def missing_npi_count(lines: DataFrame) -> DataFrame:
    """Lines whose NPI is NULL or exactly ''."""
    npi = F.col("npi")
    return lines.agg(F.count_if(npi.isNull() | (npi == "")).cast("long").alias("missing_npi"))


def key_cardinality(lines: DataFrame) -> DataFrame:
    """Distinct NPIs and procedure codes, raw text compared ignoring case."""
    return lines.agg(
        F.count_distinct(fold("npi")).cast("long").alias("unique_providers"),
        F.count_distinct(fold("hcpcs_code")).cast("long").alias("unique_procedures"),
    )


def action_distribution(actions: DataFrame) -> DataFrame:
    """Rows per enforcement action (case ignored, all states), most frequent first."""
    spellings = actions.groupBy("action").agg(F.count(F.lit(1)).alias("_n"))
    return spellings.groupBy(fold("action")).agg(
        F.max("action").alias("action"), F.sum("_n").cast("long").alias("cnt")
    ).select("action", "cnt").orderBy(F.col("cnt").desc(), F.col("action").asc_nulls_first())


def longest_diagnosis_line(code_lines: DataFrame) -> DataFrame:
    """Greatest length of a raw line in UTF-8 bytes."""
    return code_lines.agg(F.max(F.octet_length("raw_line")).cast("int").alias("longest_line"))


# ---------------------------------------------------------------- model checks


def model_row_counts(star: StarSchema) -> DataFrame:
    """Rows of the six modelled tables."""
    return _labelled_counts("tbl", "rows_loaded", star.tables())


def _count_per(df: DataFrame, col: str, out: str) -> DataFrame:
    return df.groupBy(col).agg(F.count(F.lit(1)).cast("long").alias(out))


def entity_type_counts(doctors: DataFrame) -> DataFrame:
    """Providers per entity type (Individual, Organization, Unknown)."""
    return _count_per(doctors, "entity_type", "providers")


def department_type_counts(departments: DataFrame) -> DataFrame:
    """Raw specialties per department bucket, largest bucket first."""
    return _count_per(departments, "department_type", "specialties").orderBy(
        F.col("specialties").desc(), "department_type"
    )


def compliance_status_counts(hospitals: DataFrame) -> DataFrame:
    """Hospitals per compliance status."""
    return _count_per(hospitals, "compliance_status", "hospitals")


def _repeats(df: DataFrame, col: str) -> "F.Column":
    c = F.col(col)
    key = fold(c) if isinstance(df.schema[col].dataType, T.StringType) else c
    return (F.count(c) - F.count_distinct(key)).cast("long")


def fact_buildable(star: StarSchema) -> bool:
    """Whether every key the fact build looks up is held by one dimension row:
    provider numbers, procedure codes and department names (case ignored).
    One small aggregation over the three claims dimensions."""
    checks = [
        (star.doctors, F.col("npi_number")),
        (star.procedures, fold("hcpcs_code")),
        (star.departments, fold("department_name")),
    ]
    parts = [df.where(k.isNotNull()).groupBy(k.alias("k")).count().where("count > 1").select(F.lit(1).alias("bad"))
             for df, k in checks]
    repeated = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return repeated.limit(1).count() == 0


def duplicate_keys(star: StarSchema) -> DataFrame:
    """Non-NULL values minus distinct non-NULL values of each declared unique key."""
    keys = {
        "fact_claims.claim_id": (star.fact, "claim_id"),
        "dim_doctors.npi_number": (star.doctors, "npi_number"),
        "dim_procedures.hcpcs_code": (star.procedures, "hcpcs_code"),
        "dim_diagnoses.icd10_code": (star.diagnoses, "icd10_code"),
    }
    with_fact = fact_buildable(star)
    parts = []
    for name, (df, col) in keys.items():
        if df is star.fact and not with_fact:
            # Repeated dimension keys stop the fact build, but every line has an id of its own.
            parts.append(star.doctors.sparkSession.createDataFrame(
                [(name, 0)], "key_name string, duplicates bigint"))
            continue
        parts.append(df.agg(_repeats(df, col).alias("duplicates")).select(F.lit(name).alias("key_name"), "duplicates"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def constraint_violations(star: StarSchema, lines: DataFrame | None = None,
                          tables: list[str] | None = None) -> DataFrame:
    """Audit of the declared rules: primary keys, unique keys (case ignored),
    NOT NULL columns, the fact's foreign keys, text widths and, when staging
    `lines` are given, service lines the fact drops (orphan:line).

    One row per rule, zero counts included: table_name, rule (KIND:COLUMN),
    violations. Each table is scanned once for its own rules; foreign keys are
    checked on the fact's distinct key values. When repeated dimension keys
    stop the fact build, the fact's rules report NULL (unknown) instead.
    """
    frames = star.tables()
    chosen = tables or list(frames)
    with_fact = "fact_claims" not in chosen or fact_buildable(star)
    parts = []
    for name in chosen:
        if name == "fact_claims" and not with_fact:
            parts.append(_unknown_fact_rules(star, lines is not None))
            continue
        df = frames[name]
        schema = schemas.MODEL_TABLES[name]
        pk = schema.fields[0].name
        rules_: list[tuple[str, "F.Column"]] = [
            (f"primary_key:{pk}", (F.count_if(F.col(pk).isNull()) + F.count(F.lit(1)) - F.count_distinct(pk)))
        ]
        if name in schemas.UNIQUE_KEYS:
            rules_.append((f"unique:{schemas.UNIQUE_KEYS[name]}", _repeats(df, schemas.UNIQUE_KEYS[name])))
        if name in schemas.NOT_NULL:
            c = schemas.NOT_NULL[name]
            rules_.append((f"not_null:{c}", F.count_if(F.col(c).isNull())))
        for c, width in schemas.DECLARED_WIDTHS.get(name, {}).items():
            rules_.append((f"width:{c}", F.count_if(F.char_length(c) > width)))
        wide = df.agg(*[e.cast("long").alias(f"r{i}") for i, (_, e) in enumerate(rules_)])
        rows = F.array(*[F.struct(F.lit(r).alias("rule"), F.col(f"r{i}").alias("violations"))
                         for i, (r, _) in enumerate(rules_)])
        parts.append(wide.select(F.lit(name).alias("table_name"), F.inline(rows)))
    if "fact_claims" in chosen and with_fact:
        for col, dim_name in schemas.FACT_FOREIGN_KEYS.items():
            keys = star.fact.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
            dim_ids = frames[dim_name].select(F.col(schemas.MODEL_TABLES[dim_name].fields[0].name).alias(col))
            absent = keys.join(dim_ids, col, "left_anti").agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("violations"))
            parts.append(absent.select(F.lit("fact_claims").alias("table_name"),
                                       F.lit(f"foreign_key:{col}").alias("rule"), "violations"))
        if lines is not None:
            # Staging lines minus fact rows: each fact row is exactly one line.
            signed = lines.select(F.lit(1).alias("d")).unionByName(star.fact.select(F.lit(-1).alias("d")))
            orphans = signed.agg(F.coalesce(F.sum("d"), F.lit(0)).cast("long").alias("violations")).select(
                F.lit("provider_service_lines").alias("table_name"), F.lit("orphan:line").alias("rule"),
                "violations",
            )
            parts.append(orphans)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _unknown_fact_rules(star: StarSchema, with_lines: bool) -> DataFrame:
    """The fact's rules with NULL counts, for a fact that cannot be built."""
    fact_schema = schemas.MODEL_TABLES["fact_claims"]
    rules_ = [("fact_claims", f"primary_key:{fact_schema.fields[0].name}")]
    rules_ += [("fact_claims", f"width:{c}") for c in schemas.DECLARED_WIDTHS["fact_claims"]]
    rules_ += [("fact_claims", f"foreign_key:{c}") for c in schemas.FACT_FOREIGN_KEYS]
    if with_lines:
        rules_.append(("provider_service_lines", "orphan:line"))
    return star.doctors.sparkSession.createDataFrame(
        [(t, r, None) for t, r in rules_], "table_name string, rule string, violations bigint")


BLOCKING_RULES = {("dim_doctors", "unique:npi_number"), ("dim_procedures", "unique:hcpcs_code")}


def check_blocking_rules(audit: DataFrame) -> list:
    """Raise ValueError if a provider or procedure key repeats: the fact would
    multiply. Returns the other broken rules."""
    rows = audit.where(F.col("violations") > 0).collect()
    bad = [(r["table_name"], r["rule"], r["violations"]) for r in rows
           if (r["table_name"], r["rule"]) in BLOCKING_RULES]
    if bad:
        raise ValueError(f"repeated dimension keys, fact not built: {bad}")
    return rows


def unresolved_service_lines(lines: DataFrame, procedures: DataFrame, departments: DataFrame) -> DataFrame:
    """Lines the fact build drops, per reason (npi, procedure, specialty):
    failing lines and distinct raw values of the failing column.

    A line's NPI fails when it is not a whole number; its procedure when the
    code matches no procedure (NULL included); its specialty when the trimmed
    value equals no department name, case ignored. Lookups are semi-joined
    on their distinct keys.
    """
    keyed = line_keys(lines)
    codes = procedures.select(fold("hcpcs_code").alias("_code")).distinct().withColumn("_proc_ok", F.lit(True))
    names = departments.select(fold("department_name").alias("_spec")).distinct().withColumn("_spec_ok", F.lit(True))
    flagged = keyed.join(broadcast_if_small(codes), "_code", "left").join(
        broadcast_if_small(names), "_spec", "left").select(
        F.col("_npi").isNull().alias("npi"), F.col("_proc_ok").isNull().alias("procedure"),
        F.col("_spec_ok").isNull().alias("specialty"),
        F.col("npi").alias("v_npi"), F.col("hcpcs_code").alias("v_procedure"),
        F.col("provider_type").alias("v_specialty"),
    )
    reasons = ["npi", "procedure", "specialty"]
    stacked = flagged.select(F.inline(F.array(*[
        F.struct(F.lit(r).alias("reason"), F.col(r).alias("failed"), F.col(f"v_{r}").alias("value"))
        for r in reasons
    ]))).where(F.col("failed"))
    per_value = stacked.groupBy("reason", "value").agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy("reason").agg(
        F.sum("n").cast("long").alias("service_lines"), F.count(F.lit(1)).cast("long").alias("distinct_values")
    )


def provider_attribute_conflicts(lines: DataFrame) -> DataFrame:
    """Provider numbers whose lines disagree on names, specialty, credentials,
    city, state or entity code once padding and case are ignored."""
    npi = parse_whole_number("npi")
    tuple_cols = [fold(trim_spaces(c)) for c in ["first_name", "last_name", "provider_type", "credentials", "city"]]
    tuple_cols += [fold("state"), fold("entity_code")]
    variants = lines.where(npi.isNotNull()).groupBy(
        npi.alias("npi_number"), *[c.alias(f"_t{i}") for i, c in enumerate(tuple_cols)]
    ).agg(F.count(F.lit(1)).alias("n"))
    return variants.groupBy("npi_number").agg(
        F.count(F.lit(1)).cast("long").alias("variants"), F.sum("n").cast("long").alias("service_lines")
    ).where(F.col("variants") > 1)


# ---------------------------------------------------------------- text cleaning checks


def clean_currency(lines: DataFrame) -> DataFrame:
    """Each distinct money text of the four amount columns and its amount."""
    cols = ["avg_submitted_charge", "avg_allowed_amount", "avg_payment_amount", "avg_standardized_amount"]
    texts = lines.select(F.explode(F.array(*[F.col(c) for c in cols])).alias("raw_text"))
    return texts.where(F.col("raw_text").isNotNull()).distinct().select(
        "raw_text", parse_amount("raw_text").alias("amount")
    )


def clean_counts(lines: DataFrame) -> DataFrame:
    """Each distinct count text of the two count columns and its count."""
    texts = lines.select(F.explode(F.array("total_beneficiaries", "total_services")).alias("raw_text"))
    return texts.where(F.col("raw_text").isNotNull()).distinct().select(
        "raw_text", parse_count("raw_text").alias("count")
    )


# ---------------------------------------------------------------- amount rules



def paid_gt_billed():
    return F.col("paid_amount") > F.col("billed_amount")


def allowed_gt_billed():
    return F.col("allowed_amount") > F.col("billed_amount")


def paid_gt_allowed():
    return F.col("paid_amount") > F.col("allowed_amount")


def billed_zero():
    return F.col("billed_amount") == 0


AMOUNT_RULES = {"paid_gt_billed": paid_gt_billed, "allowed_gt_billed": allowed_gt_billed}


def rule_violation_counts(fact: DataFrame) -> DataFrame:
    """Rows breaking each per-service amount rule; NULL comparisons don't count."""
    return fact.agg(
        F.count_if(paid_gt_billed()).cast("long").alias("paid_gt_billed"),
        F.count_if(allowed_gt_billed()).cast("long").alias("allowed_gt_billed"),
        F.count_if(paid_gt_allowed()).cast("long").alias("paid_gt_allowed"),
        F.count_if(billed_zero()).cast("long").alias("billed_zero"),
    )


def distinct_places_of_service(fact: DataFrame) -> DataFrame:
    """The distinct place-of-service values of the fact, compared as raw text."""
    return fact.select("place_of_service").distinct()


_LINE_DETAIL = ["place_of_service", "total_services", "billed_amount", "allowed_amount", "paid_amount"]


def with_natural_keys(rows: DataFrame, doctors: DataFrame, procedures: DataFrame) -> DataFrame:
    """Fact rows labelled with their provider NPI and procedure code."""
    return rows.join(doctors.select("doctor_id", "npi_number"), "doctor_id").join(
        procedures.select("procedure_id", "hcpcs_code"), "procedure_id"
    )


def violation_rows(fact: DataFrame, doctors: DataFrame, procedures: DataFrame,
                   rule: str = "paid_gt_billed", limit: int | None = None) -> DataFrame:
    """Fact rows breaking one rule, with NPI and procedure code."""
    broken = fact.where(AMOUNT_RULES[rule]())
    if limit is not None:
        broken = broken.limit(limit)
    return with_natural_keys(broken, doctors, procedures).select("npi_number", "hcpcs_code", *_LINE_DETAIL)


def outcome() -> "F.Column":
    """'removed' when a rule is broken, 'kept' when both hold, else 'undecidable'."""
    broken = paid_gt_billed() | allowed_gt_billed()
    return (F.when(broken, "removed")
            .when((F.col("paid_amount") <= F.col("billed_amount"))
                  & (F.col("allowed_amount") <= F.col("billed_amount")), "kept")
            .otherwise("undecidable"))


def cleaning_reconciliation(fact: DataFrame) -> DataFrame:
    """Original, kept, each rule, removed (either rule) and undecidable rows."""
    o = outcome()
    return fact.agg(
        F.count(F.lit(1)).cast("long").alias("original"),
        F.count_if(o == "kept").cast("long").alias("kept"),
        F.count_if(paid_gt_billed()).cast("long").alias("paid_gt_billed"),
        F.count_if(allowed_gt_billed()).cast("long").alias("allowed_gt_billed"),
        F.count_if(o == "removed").cast("long").alias("removed"),
        F.count_if(o == "undecidable").cast("long").alias("undecidable"),
    )


def quarantine_invalid_claims(fact: DataFrame, doctors: DataFrame, procedures: DataFrame,
                              target: str | None = None) -> DataFrame:
    """Split the fact into kept, removed and undecidable rows.

    With a `target` folder, the rows are written once under
    target/claims_by_outcome, partitioned by outcome (outcome=kept, =removed,
    =undecidable), replacing that table's earlier contents. Returns the removed
    and undecidable rows with their rule outcomes.
    """
    labelled = fact.withColumn("outcome", outcome())
    if target is not None:
        path = os.path.join(target, "claims_by_outcome")
        labelled.write.mode("overwrite").partitionBy("outcome").parquet(path)
        labelled = labelled.sparkSession.read.parquet(path)
    flagged = labelled.where(F.col("outcome") != "kept")
    return with_natural_keys(flagged, doctors, procedures).select(
        "npi_number", "hcpcs_code", *_LINE_DETAIL, "outcome",
        paid_gt_billed().alias("paid_over_billed"), allowed_gt_billed().alias("allowed_over_billed"),
    )


def collection_rate_profile(clean: DataFrame,
                            store: Callable[..., DataFrame] = lambda df, name: df) -> DataFrame:
    """Profile of cleaned rows' paid / billed: count, mean, sample std, min,
    exact interpolated quartiles, max, and rows with a rate above one."""
    rates = clean.select(row_rate().alias("rate"))
    stats = rates.agg(
        F.count("rate").cast("long").alias("count"),
        F.avg("rate").alias("mean"), F.stddev_samp("rate").alias("std"), F.min("rate").alias("min"),
        F.max("rate").alias("max"), F.count_if(F.col("rate") > 1).cast("long").alias("above_one"),
    ).withColumn("column_name", F.lit("rate"))
    quartiles = exact_quantiles(rates, ["rate"], QUARTILES, store=store).drop("n")
    return stats.join(quartiles, "column_name", "left").select(
        "count", "mean", "std", "min", F.col("q0").alias("p25"), F.col("q1").alias("p50"),
        F.col("q2").alias("p75"), "max", "above_one")


def sentinel_rows(clean: DataFrame, doctors: DataFrame, procedures: DataFrame,
                  value: str = SENTINEL_BILLED) -> DataFrame:
    """Cleaned rows billed exactly at a suspected placeholder amount."""
    hit = clean.where(F.col("billed_amount") == F.lit(value).cast(schemas.MONEY))
    return with_natural_keys(hit, doctors, procedures).select("npi_number", "hcpcs_code", *_LINE_DETAIL)


def retained_anomalies(clean: DataFrame, value: str = SENTINEL_BILLED) -> DataFrame:
    """What cleaning keeps on purpose: zero-paid rows, the largest service
    count and placeholder-billed rows."""
    return clean.agg(
        F.count_if(F.col("paid_amount") == 0).cast("long").alias("zero_paid"),
        F.max("total_services").cast("int").alias("max_total_services"),
        F.count_if(F.col("billed_amount") == F.lit(value).cast(schemas.MONEY)).cast("long").alias("sentinel_billed"),
    )


def rate_cross_check(clean: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Mean row rate per place of service computed through the DataFrame API
    and through SQL text, and their absolute difference."""
    spark = spark or clean.sparkSession
    rate_a = place_of_service_summary(clean).select(
        "place_of_service", F.col("avg_collection_rate").alias("rate_a"))
    view = f"clean_claims_{abs(hash(id(clean)))}"
    clean.createOrReplaceTempView(view)
    rate_b = spark.sql(f"""
        SELECT place_of_service,
               AVG(try_divide(CAST(paid_amount AS DOUBLE), CAST(billed_amount AS DOUBLE))) AS rate_b
        FROM {view}
        WHERE place_of_service IS NOT NULL
        GROUP BY place_of_service
    """)
    # The query is resolved when it is created, so the view can go now.
    spark.catalog.dropTempView(view)
    return rate_a.join(rate_b, "place_of_service").select(
        "place_of_service", "rate_a", "rate_b", F.abs(F.col("rate_a") - F.col("rate_b")).alias("difference"),
    )

