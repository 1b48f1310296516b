"""Runnable jobs: each takes a SparkSession and a folder holding the raw
tables (`provider_service_lines.parquet`, `enforcement_actions.parquet`,
`diagnosis_code_lines.parquet`) and returns the job's result DataFrame.

They chain the library's steps with default parameters: read staging, build
the star schema (prepared lines and claims dimensions stored once in the
checkpoint folder), and answer one question or run one check. Jobs that write
tables put them in a new folder under the session's checkpoint folder.
"""

from __future__ import annotations

import logging
import os
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimstar.operators import profiling
from claimstar.operators.joins import MAX_BROADCAST_ROWS
from claimstar.operators.keys import assign_surrogate_keys as _number
from claimstar.plans import analytics, payments, publishing, quality, reconciling, reports
from claimstar.plans import model as _model
from claimstar.plans.model import StarSchema, build_model
from claimstar.schemas import MEASURE_COLUMNS
from claimstar.session import scratch_path, store_table
from claimstar.sources import tables
from claimstar.sources.lines import malformed_lines, merge_redelivered

log = logging.getLogger(__name__)


def staging(spark: SparkSession, folder: str) -> tables.Staging:
    """The three all-text staging tables of `folder`."""
    return tables.read_staging(spark, folder)


# Built models of this process, one per Spark application, folder and state of
# the input files. The prepared lines and claims dimensions behind them are
# stored in the checkpoint folder, so later jobs on the same input reuse them
# instead of parsing the raw text again.
_MODELS: dict[tuple, StarSchema] = {}


def _input_key(spark: SparkSession, folder: str) -> tuple:
    """What identifies an input: the paths, sizes and times of its files, summed
    up on the executors without reading their contents."""
    files = (spark.read.format("binaryFile").load([f"{folder}/{name}.parquet" for name, _ in tables.STAGING_FILES.values()])
             .select(F.xxhash64("path", "length", "modificationTime").alias("file")))
    state = tuple(files.agg(F.count("*"), F.bit_xor("file"), F.bit_xor(F.xxhash64("file", F.lit(1)))).first())
    return (spark.sparkContext.applicationId, folder, state, tuple(sorted(model_settings(spark).items())))


def model_settings(spark: SparkSession) -> dict:
    """Model-build settings from the session configuration:
    claimstar.lookup.maxBroadcastRows (row limit for broadcasting a dimension
    lookup) and claimstar.lookup.hotShare (share of all lines above which a
    provider's lines are joined by broadcast when the lookup is shuffled)."""
    return {
        "max_broadcast_rows": int(spark.conf.get("claimstar.lookup.maxBroadcastRows", str(MAX_BROADCAST_ROWS))),
        "hot_share": float(spark.conf.get("claimstar.lookup.hotShare", "0.001")),
    }


def model(spark: SparkSession, folder: str, reconciled: bool = False) -> StarSchema:
    """The star schema of the raw tables in `folder`, built once per input.

    reconciled: first give every provider and procedure code one description, so
    that the fact can be built whatever the service lines say.
    The hospital and diagnosis dimensions stand alone (the fact does not
    refer to them) and stay lazy until a job reads them.
    """
    s = staging(spark, folder)
    key = (*_input_key(spark, folder), reconciled)
    if key not in _MODELS:
        lines = reconciling.reconcile_service_lines(s.medicare, store_table).lines if reconciled else s.medicare
        star = build_model(lines, s.hospitals, s.icd10, store=store_table, scan=s.medicare, **model_settings(spark))
        # Store the fact once too, so questions scan it instead of repeating
        # the lookups. With repeated dimension keys it stays lazy: jobs that
        # need it fail by rule, and the audits can still report the keys.
        if quality.fact_buildable(star):
            star = replace(star, fact=store_table(star.fact, "fact_claims"))
        _MODELS[key] = star
    return _MODELS[key]


# ---------------------------------------------------------------- loading checks


def staging_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the three staging tables, to confirm every file arrived whole."""
    s = staging(spark, folder)
    return quality.staging_row_counts(s.medicare, s.hospitals, s.icd10)


def missing_npi_count(spark: SparkSession, folder: str) -> DataFrame:
    """Service lines with no provider number (NULL or empty)."""
    return quality.missing_npi_count(staging(spark, folder).medicare)


def key_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct provider numbers and procedure codes in the raw lines."""
    return quality.key_cardinality(staging(spark, folder).medicare)


def action_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """How often each enforcement action occurs, most frequent first."""
    return quality.action_distribution(staging(spark, folder).hospitals)


def longest_diagnosis_line(spark: SparkSession, folder: str) -> DataFrame:
    """Longest raw diagnosis line in bytes, against the declared 600-character width."""
    return quality.longest_diagnosis_line(staging(spark, folder).icd10)


# ---------------------------------------------------------------- cleaning primitives


def parse_fixed_width_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Diagnosis lines split into code and description."""
    return _model.parse_fixed_width_lines(staging(spark, folder).icd10).drop("raw_line")


def clean_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct money text and the amount it parses to."""
    return quality.clean_currency(staging(spark, folder).medicare)


def clean_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct count text and the whole count it parses to."""
    return quality.clean_counts(staging(spark, folder).medicare)


def assign_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Dense keys 1..n for the procedure groups, independent of partitioning."""
    prepared = _model.prepare_lines(staging(spark, folder).medicare)
    # Numbered with their mean payments: without these, Spark drops the first, hashed
    # grouping and sorts all lines to find the largest spellings.
    return _number(_model.procedure_groups(prepared), "procedure_id").select("hcpcs_code", "description", "procedure_id")


# ---------------------------------------------------------------- dimensions and fact


def dim_diagnoses(spark: SparkSession, folder: str) -> DataFrame:
    """The diagnosis dimension: code, description and chapter."""
    return _model.dim_diagnoses(staging(spark, folder).icd10)


def dim_hospitals(spark: SparkSession, folder: str) -> DataFrame:
    """The hospital dimension: IL facilities with their compliance status."""
    return _model.dim_hospitals(staging(spark, folder).hospitals)


def dim_doctors(spark: SparkSession, folder: str) -> DataFrame:
    """The provider dimension: that of the model if it is built, else built alone."""
    star = _MODELS.get((*_input_key(spark, folder), False))
    if star:
        return star.doctors
    prepared = _model.store_prepared(staging(spark, folder).medicare, store_table)
    return tables.conform(store_table(_model.number_doctors(_model.doctor_groups(prepared)), "dim_doctors"), "dim_doctors")


def dim_procedures(spark: SparkSession, folder: str) -> DataFrame:
    """The procedure dimension with the mean paid amount per service."""
    return model(spark, folder).procedures


def dim_departments(spark: SparkSession, folder: str) -> DataFrame:
    """The department dimension: raw specialties and their buckets."""
    return model(spark, folder).departments


def fact_claims(spark: SparkSession, folder: str) -> DataFrame:
    """The claims fact: one row per resolvable service line."""
    return model(spark, folder).fact


def provider_attribute_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Provider numbers whose lines disagree on the provider's description."""
    return quality.provider_attribute_conflicts(staging(spark, folder).medicare)


def reconcile_service_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Service lines with one description per provider and procedure code. The
    replaced values are written beside them, in a folder that is logged."""
    found = reconciling.reconcile_service_lines(staging(spark, folder).medicare, store_table)
    target = scratch_path(spark, "replacements")
    found.replacements.write.parquet(target)
    log.info("replaced values: %s", target)
    return found.lines


def malformed_source_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered CSV lines with too few or too many fields."""
    return malformed_lines(spark.read.parquet(f"{folder}/source_csv_lines.parquet"))


def merge_redelivered_lines(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Lay re-delivered CSV lines over staging. Staging with the rows it lacked and
    the malformed lines are written under `target`; one row per re-delivered row
    tells how often it was delivered, staged and added."""
    s = staging(spark, folder)
    target = target or scratch_path(spark, "merged")
    merged = merge_redelivered(spark.read.parquet(f"{folder}/source_csv_lines.parquet"),
                               {"medicare": s.medicare, "hospitals": s.hospitals}, store_table)
    merged.malformed.write.mode("overwrite").parquet(f"{target}/malformed_lines.parquet")
    tables.write_staging(tables.Staging(merged.staging["medicare"], merged.staging["hospitals"], s.icd10), target)
    return merged.rows


def unresolved_service_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Service lines the fact build drops, per reason."""
    star = model(spark, folder)
    return quality.unresolved_service_lines(staging(spark, folder).medicare, star.procedures, star.departments)


# ---------------------------------------------------------------- star schema as a whole


def write_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Write the six tables and report their schemas as read back."""
    target = scratch_path(spark, "star")
    tables.write_star_schema(model(spark, folder), target)
    return tables.written_schemas(spark, target)


def build_star_schema(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Build, audit and publish the star schema; report each table's rows.

    The six tables of `target` are replaced together. A repeated provider or
    procedure key stops the job before the fact is written, and readers keep the
    version they had (see plans.publishing). The session's model stays in its own
    folder, so `target` can be built again or from other input.
    """
    return quality.model_row_counts(publishing.publish_star_schema(
        spark, model(spark, folder), target or scratch_path(spark, "star")))


def read_modelled_table(spark: SparkSession, folder: str) -> DataFrame:
    """The stored fact read back under its declared schema."""
    return tables.conform(model(spark, folder).fact, "fact_claims")


def model_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the six modelled tables."""
    return quality.model_row_counts(model(spark, folder))


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Audit of keys, uniqueness, NOT NULL, foreign keys, widths and dropped lines."""
    s = staging(spark, folder)
    return quality.constraint_violations(model(spark, folder), s.medicare)


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Repeats of the declared unique keys."""
    return quality.duplicate_keys(model(spark, folder))


def entity_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Providers per entity type."""
    return quality.entity_type_counts(dim_doctors(spark, folder))


def department_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw specialties per department bucket."""
    return quality.department_type_counts(dim_departments(spark, folder))


def compliance_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Hospitals per compliance status."""
    return quality.compliance_status_counts(dim_hospitals(spark, folder))


# ---------------------------------------------------------------- billing questions


def _claims(spark: SparkSession, folder: str) -> StarSchema:
    return model(spark, folder)


def specialty_collection_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Specialties with the lowest payment-to-charge ratio, as display text."""
    star = _claims(spark, folder)
    return analytics.specialty_collection_rate(star.fact, star.doctors)


def entry_specialty_rates(spark: SparkSession, folder: str) -> DataFrame:
    """From raw service lines alone: clean, build the claims model, then
    answer the specialty collection-rate question."""
    lines = staging(spark, folder).medicare
    star = build_model(lines, store=store_table, **model_settings(spark))
    return analytics.specialty_collection_rate(star.fact, star.doctors)


def top_providers_by_specialty(spark: SparkSession, folder: str) -> DataFrame:
    """The top three providers by amount paid in each specialty, ties kept."""
    star = _claims(spark, folder)
    return analytics.top_providers_by_specialty(star.fact, star.doctors, store=store_table)


def procedure_write_offs(spark: SparkSession, folder: str) -> DataFrame:
    """Material procedures leaving the most unpaid."""
    star = _claims(spark, folder)
    return analytics.procedure_write_offs(star.fact, star.procedures)


def city_spend(spark: SparkSession, folder: str, min_claims: int = 500, limit: int = 20) -> DataFrame:
    """Cities with the most paid among those with more than `min_claims` claims."""
    star = _claims(spark, folder)
    return analytics.city_spend(star.fact, star.doctors, min_claims=min_claims, limit=limit)


def department_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Each department bucket's top provider and its share of the bucket."""
    star = _claims(spark, folder)
    return analytics.department_concentration(star.fact, star.doctors, star.departments, store=store_table)


def headline_financials(spark: SparkSession, folder: str) -> DataFrame:
    """Headline totals of the whole fact, as display text."""
    return analytics.headline_financials(_claims(spark, folder).fact)


def clean_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows whose paid and allowed amounts do not exceed the billed amount."""
    return analytics.clean_claims(_claims(spark, folder).fact)


def place_of_service_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Unweighted means of cleaned rows by place of service."""
    return analytics.place_of_service_summary(clean_claims(spark, folder))


def specialty_place_of_service_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted payment-to-charge ratio per specialty and place of service."""
    star = _claims(spark, folder)
    return analytics.specialty_place_of_service_rates(star.fact, star.doctors)


def exploratory_report(spark: SparkSession, folder: str) -> DataFrame:
    """The five billing questions over one built model, stacked as
    (question, row_number, answer) with each answer row as JSON."""
    star = _claims(spark, folder)
    answers = {
        "specialty_collection_rate": analytics.specialty_collection_rate(star.fact, star.doctors),
        "top_providers_by_specialty": analytics.top_providers_by_specialty(star.fact, star.doctors, store=store_table),
        "procedure_write_offs": analytics.procedure_write_offs(star.fact, star.procedures),
        "city_spend": analytics.city_spend(star.fact, star.doctors),
        "department_concentration": analytics.department_concentration(
            star.fact, star.doctors, star.departments, store=store_table),
    }
    return stack_answers(answers)


def stack_answers(answers: dict[str, DataFrame]) -> DataFrame:
    """Stack small ordered results into (question, row_number, answer JSON).

    Each answer is a top-n result of at most a few hundred rows, so numbering
    its rows in one partition is bounded; the id taken before numbering keeps
    the answer's own order.
    """
    in_order = Window.orderBy("_i")
    parts = []
    for name, df in answers.items():
        ordered = df.withColumn("_i", F.monotonically_increasing_id())
        parts.append(ordered.select(
            F.lit(name).alias("question"),
            F.row_number().over(in_order).cast("int").alias("row_number"),
            F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("answer"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- notebook checks


def _fact(spark: SparkSession, folder: str) -> DataFrame:
    return _claims(spark, folder).fact


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Columns, types and non-NULL counts of the stored fact."""
    return profiling.table_profile(_fact(spark, folder))


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs per column of the stored fact."""
    return profiling.null_counts(_fact(spark, folder))


def drop_empty_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Columns kept after dropping all-NULL ones, with a five-row preview of
    the narrowed table logged as a side output."""
    fact = _fact(spark, folder)
    empty = set(profiling.empty_columns(fact)) | {"hospital_id"}
    kept = [c for c in fact.columns if c not in empty]
    narrowed = fact.select(*kept)
    for row in narrowed.orderBy("claim_id").take(5):
        log.info("preview: %s", row.asDict())
    rows = [(c, i + 1) for i, c in enumerate(kept)]
    return spark.createDataFrame(rows, "column_name string, position int")


def duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows repeating another over every column but claim_id."""
    fact = _fact(spark, folder)
    return profiling.duplicate_rows(fact, [c for c in fact.columns if c != "claim_id"])


def describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, deviation, min, exact quartiles and max of each measure."""
    return profiling.describe_numeric(_fact(spark, folder), MEASURE_COLUMNS, store_table)


def approx_describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Exact count, mean, min and max with sketch-based quartiles of each measure."""
    return profiling.approx_describe_numeric(_fact(spark, folder), MEASURE_COLUMNS)


def distinct_places_of_service(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct place-of-service values of the fact."""
    return quality.distinct_places_of_service(_fact(spark, folder))


def rule_violation_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows breaking each per-service amount rule."""
    return quality.rule_violation_counts(_fact(spark, folder))


def violation_rows(spark: SparkSession, folder: str, rule: str = "paid_gt_billed") -> DataFrame:
    """Fact rows that break an amount rule (by default, paid above their billed
    amount), with provider and procedure codes."""
    if rule not in quality.AMOUNT_RULES:
        raise ValueError(f"unknown rule {rule!r}; known: {', '.join(quality.AMOUNT_RULES)}")
    star = _claims(spark, folder)
    return quality.violation_rows(star.fact, star.doctors, star.procedures, rule)


def cleaning_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Kept, removed and undecidable rows reconciled with the original count."""
    return quality.cleaning_reconciliation(_fact(spark, folder))


def quarantine_invalid_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Write rows by cleaning outcome; return the removed and undecidable ones."""
    star = _claims(spark, folder)
    return quality.quarantine_invalid_claims(star.fact, star.doctors, star.procedures,
                                             target=scratch_path(spark, "quarantine"))


def collection_rate_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of cleaned rows' paid-to-billed ratio."""
    return quality.collection_rate_profile(clean_claims(spark, folder), store_table)


def sentinel_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned rows billed at the placeholder amount 99,999.99."""
    star = _claims(spark, folder)
    return quality.sentinel_rows(analytics.clean_claims(star.fact), star.doctors, star.procedures)


def retained_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """What cleaning keeps on purpose: zero-paid, largest count, placeholder-billed."""
    return quality.retained_anomalies(clean_claims(spark, folder))


def rate_cross_check(spark: SparkSession, folder: str) -> DataFrame:
    """The mean row rate per place of service via the DataFrame API and via SQL."""
    return quality.rate_cross_check(clean_claims(spark, folder))


def claims_quality_notebook(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored fact back, profile it, check the amount rules, split
    kept, removed and undecidable rows, and summarise cleaned rows by place
    of service. The profile results are logged; the summary is returned."""
    star = _claims(spark, folder)
    fact, doctors, procedures = star.fact, star.doctors, star.procedures
    measures = [c for c in fact.columns if c != "claim_id"]
    clean = analytics.clean_claims(fact)
    steps = {
        "table_profile": profiling.table_profile(fact),
        "null_counts": profiling.null_counts(fact),
        "duplicate_rows": profiling.duplicate_rows(fact, measures),
        "describe_numeric": profiling.describe_numeric(fact, MEASURE_COLUMNS, store_table),
        "rule_violation_counts": quality.rule_violation_counts(fact),
        "cleaning_reconciliation": quality.cleaning_reconciliation(fact),
        "rows_by_outcome": fact.groupBy(quality.outcome().alias("outcome")).count(),
        "collection_rate_profile": quality.collection_rate_profile(clean, store_table),
        # Placeholder-billed rows are counted here; at scale there are too
        # many to bring to the driver, and sentinel_rows lists them.
        "sentinel_rows": quality.sentinel_rows(clean, doctors, procedures).agg(F.count(F.lit(1)).alias("rows")),
    }
    for name, df in steps.items():
        for row in df.collect():
            log.info("%s: %s", name, row.asDict())
    return analytics.place_of_service_summary(clean)


# ---------------------------------------------------------------- dashboard tables


def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Headline measures as numbers for the dashboard."""
    return reports.kpi_summary(_fact(spark, folder))


def payments_by_department(spark: SparkSession, folder: str) -> DataFrame:
    """Amount paid per department bucket."""
    star = _claims(spark, folder)
    return reports.payments_by_department(star.fact, star.departments)


def department_slice(spark: SparkSession, folder: str, departments: str = "Diagnostics") -> DataFrame:
    """Fact rows of some department buckets, separated by commas."""
    star = _claims(spark, folder)
    return reports.department_slice(star.fact, star.departments, [d.strip() for d in departments.split(",")])


def worst_collection_rates(spark: SparkSession, folder: str) -> DataFrame:
    """The fifteen specialties with the lowest numeric weighted rate."""
    star = _claims(spark, folder)
    return reports.worst_collection_rates(star.fact, star.doctors)


def payments_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Amount paid per provider city."""
    star = _claims(spark, folder)
    return reports.payments_by_city(star.fact, star.doctors)


def city_paid_vs_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Paid and weighted rate per city, no threshold."""
    star = _claims(spark, folder)
    return reports.city_paid_vs_rate(star.fact, star.doctors)


def hospital_compliance_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each hospital's enforcement actions over time, beside its stored status."""
    return reports.hospital_compliance_history(staging(spark, folder).hospitals)


def city_rates_by_provider_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Each city's payment ratio beside the one its mix of specialties would give."""
    star = _claims(spark, folder)
    return reports.city_rates_by_provider_mix(star.fact, star.doctors)


def unpaid_billing_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Where valid claims lose billed dollars: denial, price reduction or the patient's share."""
    star = model(spark, folder, reconciled=True)
    return payments.unpaid_billing_breakdown(analytics.clean_claims(star.fact), star.procedures, star.departments)


def provider_charge_index(spark: SparkSession, folder: str) -> DataFrame:
    """What each provider billed against the usual charges for the same services."""
    star = model(spark, folder, reconciled=True)
    return payments.provider_charge_index(star.fact, star.doctors, store_table)


def invalid_claim_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Each invalid claim's amounts against those of valid claims for the same service."""
    star = model(spark, folder, reconciled=True)
    return payments.invalid_claim_causes(star.fact, star.doctors, star.procedures, store_table)


def state_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """The largest provider's and city's share of each state's payments."""
    star = model(spark, folder, reconciled=True)
    return payments.state_concentration(star.fact, star.doctors, star.departments)


def top_billers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten providers paid the most overall, ties kept."""
    star = _claims(spark, folder)
    return reports.top_billers(star.fact, star.doctors)


def dashboard_tables_refresh(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Recompute the report tables of both dashboard pages and write each
    under `target` (replacing earlier contents); report rows written."""
    target = target or scratch_path(spark, "dashboard")
    star = _claims(spark, folder)
    f, d = star.fact, star.doctors
    report_tables = {
        "kpi_summary": reports.kpi_summary(f),
        "payments_by_department": reports.payments_by_department(f, star.departments),
        "worst_collection_rates": reports.worst_collection_rates(f, d),
        "payments_by_city": reports.payments_by_city(f, d),
        "city_paid_vs_rate": reports.city_paid_vs_rate(f, d),
        "top_billers": reports.top_billers(f, d),
    }
    counts = []
    for name, df in report_tables.items():
        path = os.path.join(target, name)
        df.write.mode("overwrite").parquet(path)
        counts.append(spark.read.parquet(path).agg(F.count(F.lit(1)).cast("long").alias("rows_written"))
                      .select(F.lit(name).alias("report_table"), "rows_written"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
