"""Building the star schema from the three staging tables.

Dimensions group the service lines (or actions, or code lines) with partial
aggregation, so only one row per group and task crosses the shuffle, and a hot
provider costs no more than any other. Text is grouped case-insensitively and
shown as each group's largest spelling. The fact swaps the lines' natural keys
for surrogate keys through size-checked lookups, cleans counts and amounts,
and gives each line an id of its own.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimstar import rules
from claimstar.functions import fold, parse_amount, parse_count, parse_whole_number, trim_spaces
from claimstar.operators.joins import MAX_BROADCAST_ROWS, join_lookup, unique_lookup
from claimstar.operators.keys import assign_surrogate_keys
from claimstar.session import scan_is_narrow
from claimstar.schemas import (
    DIM_DEPARTMENTS,
    DIM_DIAGNOSES,
    DIM_DOCTORS,
    DIM_HOSPITALS,
    DIM_PROCEDURES,
    FACT_CLAIMS,
    MONEY,
)

# ---------------------------------------------------------------- rules as expressions


def _decode(key: Column, mapping: dict[str, str], default: str) -> Column:
    """Simple CASE on a case-folded code."""
    out = None
    for code, label in mapping.items():
        cond = key == code.lower()
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out.otherwise(default)


def entity_type(entity_code: Column) -> Column:
    return _decode(fold(entity_code), rules.ENTITY_TYPES, rules.UNKNOWN_ENTITY)


def drug_category(drug_flag: Column) -> Column:
    return _decode(fold(drug_flag), rules.DRUG_CATEGORIES, rules.OTHER_CATEGORY)


def department_bucket(specialty: Column, rule_list: list[dict] | None = None,
                      default: str = rules.DEFAULT_DEPARTMENT) -> Column:
    """Searched CASE over ordered rules; the first match wins, case ignored."""
    key = fold(specialty)
    out = None
    for rule in rule_list or rules.DEPARTMENT_RULES:
        conds = [key.contains(s.lower()) for s in rule["contains"]]
        if rule["equals"]:
            conds.append(key.isin([s.lower() for s in rule["equals"]]))
        cond = conds[0]
        for c in conds[1:]:
            cond = cond | c
        out = F.when(cond, rule["bucket"]) if out is None else out.when(cond, rule["bucket"])
    return out.otherwise(default)


def diagnosis_chapter(raw_line: Column) -> Column:
    """Chapter category from the untrimmed line's first character, case ignored."""
    chapters = F.create_map(*[x for k, v in rules.DIAGNOSIS_CHAPTERS.items() for x in (F.lit(k.lower()), F.lit(v))])
    return F.coalesce(chapters[fold(F.substring(raw_line, 1, 1))], F.lit(rules.OTHER_CHAPTER))


def _select_schema(df: DataFrame, schema) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


# ---------------------------------------------------------------- diagnoses


def parse_fixed_width_lines(lines: DataFrame, raw: str = "raw_line") -> DataFrame:
    """Split fixed-width code lines: code from characters 1-7, description from
    character 9 on, both stripped of spaces; character 8 is dropped. NULL and
    empty lines are skipped; positions count characters."""
    r = F.col(raw)
    return lines.where(r.isNotNull() & (r != "")).select(
        trim_spaces(F.substring(r, 1, 7)).alias("icd10_code"),
        trim_spaces(F.substr(r, F.lit(9))).alias("description"),
        r.alias(raw),
    )


def dim_diagnoses(code_lines: DataFrame) -> DataFrame:
    """Diagnosis dimension: one row per kept code line (repeats kept)."""
    parsed = parse_fixed_width_lines(code_lines).select(
        "icd10_code", "description", diagnosis_chapter(F.col("raw_line")).alias("category"),
    )
    return _select_schema(assign_surrogate_keys(parsed, "diagnosis_id"), DIM_DIAGNOSES)


# ---------------------------------------------------------------- hospitals


def listed_actions(actions: DataFrame, state: str = rules.HOSPITAL_STATE, listed: list[str] | None = None) -> DataFrame:
    """Enforcement actions of one state that are listed (case ignored), with
    trimmed facility text and the case-folded action as action_key."""
    names = [a.lower() for a in listed or rules.COMPLIANCE_ACTIONS]
    return actions.where((fold("state") == state.lower()) & fold("action").isin(names)).select(
        trim_spaces("hosp_name").alias("name"), trim_spaces("hosp_address").alias("address"),
        trim_spaces("city").alias("city"), F.col("state"), fold("action").alias("action_key"), "date_of_action",
    )


def listed_spelling(action_key: Column, listed: list[str] | None = None) -> Column:
    """A case-folded action in its listed spelling."""
    return F.create_map(*[x for a in listed or rules.COMPLIANCE_ACTIONS for x in (F.lit(a.lower()), F.lit(a))])[action_key]


def hospital_groups(kept: DataFrame, *more: str, **aggregates: Column) -> DataFrame:
    """One row per facility: trimmed name, address and city and the state, case
    ignored, each shown as its largest spelling, and its compliance status.

    Actions first collapse to distinct spellings (and values of the columns in
    `more`) in a hash aggregate; `aggregates` are taken over those few rows.
    """
    spellings = kept.groupBy("name", "address", "city", "state", "action_key", *more).agg(F.count(F.lit(1)).alias("_n"))
    folded = [fold(c).alias(f"_{c}") for c in ["name", "address", "city", "state"]]
    return spellings.groupBy(*folded).agg(
        F.max("name").alias("hospital_name"), F.max("address").alias("address"),
        F.max("city").alias("city"), F.max("state").alias("state"),
        F.max("action_key").alias("status_key"), *[c.alias(name) for name, c in aggregates.items()],
    )


def dim_hospitals(actions: DataFrame, state: str = rules.HOSPITAL_STATE,
                  listed: list[str] | None = None) -> DataFrame:
    """Hospital dimension: facilities of one state with a listed action.

    The compliance status is the greatest listed action received, compared
    ignoring case and written in its listed spelling. Dates are not read, so the
    status is not necessarily the latest action (see reports.hospital_compliance_history).
    """
    groups = hospital_groups(listed_actions(actions, state, listed), actions=F.sum("_n")).select(
        "hospital_name", "address", "city", "state",
        listed_spelling(F.col("status_key"), listed).alias("compliance_status"), "actions",
    )
    return _select_schema(assign_surrogate_keys(groups, "hospital_id"), DIM_HOSPITALS)


# ---------------------------------------------------------------- prepared lines


def prepare_lines(lines: DataFrame, spread: int | None = None) -> DataFrame:
    """Parse each staging line once into the typed columns the model needs.

    claim_id is unique, with gaps. It depends on how the scan is split, so store
    the result where several steps refer to the same ids.
    Provider text is trimmed, codes and amounts parsed, and the lookup keys
    folded; every later step reads these columns instead of the raw text.
    spread: hash the numbered lines over this many partitions before parsing,
    for a scan with too few splits (one large row group) to parse in parallel.
    """
    numbered = lines.withColumn("claim_id", F.monotonically_increasing_id())
    if spread:
        numbered = numbered.repartition(spread, "claim_id")
    return numbered.select(
        "claim_id",
        parse_whole_number("npi").alias("npi_number"),
        trim_spaces("first_name").alias("first_name"),
        trim_spaces("last_name").alias("last_name"),
        trim_spaces("provider_type").alias("specialty"),
        trim_spaces("credentials").alias("credentials"),
        trim_spaces("city").alias("city"),
        F.col("state"),
        entity_type(F.col("entity_code")).alias("entity_type"),
        F.col("provider_type"),
        F.col("hcpcs_code"),
        trim_spaces("hcpcs_desc").alias("description"),
        F.col("hcpcs_drug_ind"),
        parse_count("total_beneficiaries").alias("total_beneficiaries"),
        parse_count("total_services").alias("total_services"),
        parse_amount("avg_submitted_charge").alias("billed_amount"),
        parse_amount("avg_allowed_amount").alias("allowed_amount"),
        parse_amount("avg_payment_amount").alias("paid_amount"),
        parse_amount("avg_standardized_amount").alias("standardized_amount"),
        F.col("place_of_service"),
        fold("hcpcs_code").alias("_code"),
        fold(trim_spaces("provider_type")).alias("_spec"),
    )


def store_prepared(lines: DataFrame, store: Callable[..., DataFrame], scan: DataFrame | None = None) -> DataFrame:
    """Parse the staging lines and store them once.

    scan: the table that `lines` come from, where they were joined since.

    A narrow scan (a single large row group) is spread over the session's cores
    first, so parsing and every later step run in parallel; a scan with enough
    splits is parsed where it is read.
    """
    spread = lines.sparkSession.sparkContext.defaultParallelism if scan_is_narrow(lines if scan is None else scan) else None
    return store(prepare_lines(lines, spread), "prepared_lines")


def line_keys(lines: DataFrame) -> DataFrame:
    """Staging lines with their lookup keys: NPI number, folded procedure code
    and folded trimmed specialty."""
    return lines.select(
        "*",
        parse_whole_number("npi").alias("_npi"),
        fold("hcpcs_code").alias("_code"),
        fold(trim_spaces("provider_type")).alias("_spec"),
    )


# ---------------------------------------------------------------- doctors

DOCTOR_TEXT = ["first_name", "last_name", "specialty", "credentials", "city", "state"]


def doctor_groups(prepared: DataFrame) -> DataFrame:
    """One row per distinct provider description, text compared ignoring case,
    with the number of service lines behind it (used to find hot providers).

    Lines first collapse to their distinct spellings in a hash aggregate (map-
    side combine, count only); the largest spelling of each case-folded group
    is then taken over those few rows, so no step sorts all lines.
    """
    variants = prepared.groupBy("npi_number", "entity_type", *DOCTOR_TEXT).agg(F.count(F.lit(1)).alias("_n"))
    folded = [fold(c).alias(f"_{c}") for c in DOCTOR_TEXT]
    return variants.groupBy("npi_number", *folded, "entity_type").agg(
        *[F.max(c).alias(c) for c in DOCTOR_TEXT],
        F.sum("_n").alias("service_lines"),
    ).select(
        "npi_number", *DOCTOR_TEXT, F.lit(None).cast("string").alias("gender"),
        "entity_type", "service_lines",
    )


def number_doctors(groups: DataFrame) -> DataFrame:
    return assign_surrogate_keys(groups, "doctor_id")


def dim_doctors(lines: DataFrame) -> DataFrame:
    """Provider dimension from staging lines (declared columns only)."""
    return _select_schema(number_doctors(doctor_groups(prepare_lines(lines))), DIM_DOCTORS)


# ---------------------------------------------------------------- procedures


def procedure_totals(prepared: DataFrame) -> DataFrame:
    """One row per procedure code, trimmed description and drug flag, compared
    ignoring case: the largest spellings, the folded flag as _flag, and the sum
    and count of valid paid amounts.

    Distinct spellings are hash-aggregated first (sum and count only), then
    each case-folded group takes its largest spelling over those rows.
    """
    variants = prepared.where(F.col("hcpcs_code").isNotNull()).groupBy(
        "hcpcs_code", "description", "hcpcs_drug_ind"
    ).agg(F.sum("paid_amount").alias("_paid_sum"), F.count("paid_amount").alias("_paid_n"))
    keys = [fold("hcpcs_code").alias("_code"), fold("description").alias("_desc"),
            fold("hcpcs_drug_ind").alias("_flag")]
    return variants.groupBy(*keys).agg(
        F.max("hcpcs_code").alias("hcpcs_code"), F.max("description").alias("description"),
        F.sum("_paid_sum").alias("_paid_sum"), F.sum("_paid_n").alias("_paid_n"),
    ).drop("_code", "_desc")


def with_procedure_columns(totals: DataFrame) -> DataFrame:
    """Add the category and the unweighted mean paid amount per service. The mean
    is divided in whole cents, so it is rounded once, half away from zero."""
    n = F.col("_paid_n")
    cents = (F.abs("_paid_sum") * 100).cast("decimal(36,0)")
    mean = F.call_function("div", cents * 2 + n, F.nullif(n * 2, F.lit(0)))
    signed = F.when(F.col("_paid_sum") < 0, -mean).otherwise(mean).cast("decimal(14,0)")
    return totals.withColumns({"category": drug_category(F.col("_flag")), "avg_medicare_payment": (signed / 100).cast(MONEY)})


def procedure_groups(prepared: DataFrame) -> DataFrame:
    """One row per procedure code, description and drug flag with its category and mean paid amount."""
    return with_procedure_columns(procedure_totals(prepared)).select(
        "hcpcs_code", "description", "category", "avg_medicare_payment")


def number_procedures(groups: DataFrame) -> DataFrame:
    return _select_schema(assign_surrogate_keys(groups, "procedure_id"), DIM_PROCEDURES)


def dim_procedures(lines: DataFrame) -> DataFrame:
    """Procedure dimension from staging lines (declared columns only)."""
    return number_procedures(procedure_groups(prepare_lines(lines)))


# ---------------------------------------------------------------- departments


def department_names(prepared: DataFrame) -> DataFrame:
    """One row per distinct raw specialty ignoring case (padding kept), shown as
    its largest spelling, with the number of service lines behind it."""
    spec = F.col("provider_type")
    # Distinct spellings with their line counts first (a hash aggregate), then
    # the largest spelling per case-folded name over those few rows.
    spellings = prepared.where(spec.isNotNull()).groupBy(spec).agg(F.count(F.lit(1)).alias("_n"))
    return spellings.groupBy(fold(spec).alias("_name")).agg(
        F.max(spec).alias("department_name"), F.sum("_n").alias("service_lines")).drop("_name")


def with_department_columns(names: DataFrame, rule_list: list[dict] | None = None) -> DataFrame:
    """Add each specialty's department bucket."""
    return names.withColumns({"department_type": department_bucket(F.col("department_name"), rule_list),
                              "floor": F.lit(None).cast("int")})


def department_groups(prepared: DataFrame, rule_list: list[dict] | None = None) -> DataFrame:
    """One row per distinct raw specialty, classified into a department bucket."""
    return with_department_columns(department_names(prepared), rule_list)


def number_departments(groups: DataFrame) -> DataFrame:
    return _select_schema(assign_surrogate_keys(groups, "department_id"), DIM_DEPARTMENTS)


def dim_departments(lines: DataFrame, rule_list: list[dict] | None = None) -> DataFrame:
    """Department dimension from staging lines (declared columns only)."""
    return number_departments(department_groups(prepare_lines(lines), rule_list))


# ---------------------------------------------------------------- fact


def hot_provider_keys(doctors_with_lines: DataFrame, share: float) -> Callable[[], DataFrame]:
    """Providers holding more than `share` of all lines; at most 1/share of them."""
    def hot() -> DataFrame:
        total = doctors_with_lines.agg(F.sum("service_lines")).first()[0] or 0
        return (doctors_with_lines.where(F.col("npi_number").isNotNull())
                .groupBy("npi_number").agg(F.sum("service_lines").alias("n"))
                .where(F.col("n") > total * share)
                .select(F.col("npi_number").alias("_lookup_key")))
    return hot


def fact_from_prepared(
    prepared: DataFrame,
    doctors: DataFrame,
    procedures: DataFrame,
    departments: DataFrame,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    hot_doctors: Callable[[], DataFrame] | None = None,
) -> DataFrame:
    """Claims fact from prepared lines: one row per line whose provider,
    procedure and specialty each resolve to exactly one dimension row.

    A line matching two doctors or two procedures fails the job. No line is
    filtered on its amounts.
    """
    keyed = prepared.select(
        "claim_id", F.col("npi_number").alias("_npi"), "_code", "_spec",
        "total_beneficiaries", "total_services", "billed_amount", "allowed_amount",
        "paid_amount", "standardized_amount", "place_of_service",
    )
    dept = unique_lookup(departments, fold("department_name"), "department_id", "dim_departments.department_name")
    proc = unique_lookup(procedures, fold("hcpcs_code"), "procedure_id", "dim_procedures.hcpcs_code")
    doc = unique_lookup(doctors, F.col("npi_number"), "doctor_id", "dim_doctors.npi_number")
    joined = join_lookup(keyed, "_spec", dept, max_broadcast_rows)
    joined = join_lookup(joined, "_code", proc, max_broadcast_rows)
    joined = join_lookup(joined, "_npi", doc, max_broadcast_rows, hot_keys=hot_doctors)
    return _select_schema(joined.withColumn("hospital_id", F.lit(None).cast("long")), FACT_CLAIMS)


def fact_claims(lines: DataFrame, doctors: DataFrame, procedures: DataFrame, departments: DataFrame,
                max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Claims fact from staging lines and the three claims dimensions."""
    return fact_from_prepared(prepare_lines(lines), doctors, procedures, departments, max_broadcast_rows)


# ---------------------------------------------------------------- the whole model


@dataclass
class StarSchema:
    """The five dimensions and the fact of the claims model."""

    doctors: DataFrame
    procedures: DataFrame
    departments: DataFrame
    hospitals: DataFrame
    diagnoses: DataFrame
    fact: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_doctors": self.doctors,
            "dim_procedures": self.procedures,
            "dim_departments": self.departments,
            "dim_hospitals": self.hospitals,
            "dim_diagnoses": self.diagnoses,
            "fact_claims": self.fact,
        }


def build_model(
    lines: DataFrame,
    actions: DataFrame | None = None,
    code_lines: DataFrame | None = None,
    store: Callable[[DataFrame], DataFrame] | None = None,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    hot_share: float = 0.001,
    scan: DataFrame | None = None,
) -> StarSchema:
    """Build the star schema from staging.

    store: a function (df, name, spread_by=None) -> DataFrame that
    materialises the prepared lines and each numbered claims dimension once,
    such as `session.store_table`, so the raw text is parsed once and the
    fact lookups and later questions reuse the stored copies; None keeps
    everything lazy.
    hot_share: providers above this share of all lines are joined by broadcast
    when the provider lookup is too large to broadcast whole.
    scan: the stored table that `lines` come from, where they were joined since.
    The hospital and diagnosis dimensions stay lazy; they do not feed the fact.
    """
    if store is not None:
        prepared = store_prepared(lines, store, scan)
        # The three dimensions are independent jobs over the stored lines;
        # submitting them together lets Spark fill idle cores.
        with ThreadPoolExecutor(max_workers=3) as pool:
            futures = [
                pool.submit(store, number_doctors(doctor_groups(prepared)), "doctor_groups"),
                pool.submit(store, number_procedures(procedure_groups(prepared)), "dim_procedures"),
                pool.submit(store, number_departments(department_groups(prepared)), "dim_departments"),
            ]
            doctors_full, procedures, departments = [f.result() for f in futures]
    else:
        prepared = prepare_lines(lines)
        doctors_full = number_doctors(doctor_groups(prepared))
        procedures = number_procedures(procedure_groups(prepared))
        departments = number_departments(department_groups(prepared))
    doctors = _select_schema(doctors_full, DIM_DOCTORS)
    fact = fact_from_prepared(
        prepared, doctors, procedures, departments, max_broadcast_rows,
        hot_doctors=hot_provider_keys(doctors_full, hot_share),
    )
    spark = lines.sparkSession
    hospitals = dim_hospitals(actions) if actions is not None else spark.createDataFrame([], DIM_HOSPITALS)
    diagnoses = dim_diagnoses(code_lines) if code_lines is not None else spark.createDataFrame([], DIM_DIAGNOSES)
    return StarSchema(doctors, procedures, departments, hospitals, diagnoses, fact)
