"""Publishing the star schema: whole deliveries that replace it, and further
service lines that extend it without renumbering what is there."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimstar import schemas
from claimstar.functions import fold
from claimstar.operators.joins import broadcast_if_small
from claimstar.operators.keys import assign_surrogate_keys
from claimstar.plans import model, quality
from claimstar.plans.model import StarSchema
from claimstar.session import scan_is_narrow, store_table
from claimstar.sources.tables import conform
from claimstar.sources.versions import (
    accept, current_version, read_folders, read_version_table, refuse, write_version_tables,
)

log = logging.getLogger(__name__)

# ---------------------------------------------------------------- whole deliveries


def read_published_star(spark: SparkSession, target: str) -> StarSchema:
    """The current version of a published star schema."""
    return StarSchema(*[read_version_table(spark, target, name, schema) for name, schema in (
        (n, schemas.MODEL_TABLES[n]) for n in ("dim_doctors", "dim_procedures", "dim_departments", "dim_hospitals",
                                               "dim_diagnoses", "fact_claims"))])


def _audit(star: StarSchema, dims: list[str], target: str) -> None:
    """Refuse the version if provider or procedure keys repeat; log other broken rules."""
    try:
        for r in quality.check_blocking_rules(quality.constraint_violations(star, tables=dims)):
            log.warning("constraint violation %s %s: %s", r["table_name"], r["rule"], r["violations"])
    except ValueError as error:
        refuse(star.doctors.sparkSession, target, str(error))
        raise


def publish_star_schema(spark: SparkSession, star: StarSchema, target: str) -> StarSchema:
    """Write the six tables and make them current together.

    The dimensions are written and audited first. A repeated provider or procedure
    key raises ValueError: no fact is written, the reason is recorded in the
    target's publications, and readers keep the version they had.
    """
    dims = {name: conform(df, name) for name, df in star.tables().items() if name != "fact_claims"}
    folders = write_version_tables(target, dims)
    written = {name: read_folders(spark, target, folders[name], schemas.MODEL_TABLES[name]) for name in dims}
    audited = StarSchema(written["dim_doctors"], written["dim_procedures"], written["dim_departments"],
                         written["dim_hospitals"], written["dim_diagnoses"], star.fact)
    _audit(audited, list(dims), target)
    accept(spark, target, folders | write_version_tables(target, {"fact_claims": conform(star.fact, "fact_claims")}))
    return read_published_star(spark, target)


# ---------------------------------------------------------------- extending

# Per claims dimension: the text compared ignoring case and shown in its largest
# spelling, what else identifies a row, and the totals kept up to date.
_SHOWN = {"dim_doctors": model.DOCTOR_TEXT, "dim_procedures": ["hcpcs_code", "description"], "dim_departments": ["department_name"]}
_SAME = {"dim_doctors": ["npi_number", "entity_type"], "dim_procedures": ["_flag"], "dim_departments": []}
_TOTALS = {"dim_doctors": ["service_lines"], "dim_procedures": ["_paid_sum", "_paid_n"], "dim_departments": ["service_lines"]}


def _combined(name: str, new: DataFrame, old: DataFrame | None) -> DataFrame:
    """Groups of earlier and new lines. Earlier rows keep their surrogate key; the
    others are numbered after the last."""
    id_col = schemas.MODEL_TABLES[name].fields[0].name
    new = new.select(*_SAME[name], *_SHOWN[name], *_TOTALS[name])
    if old is None:
        return assign_surrogate_keys(new, id_col)
    both = old.unionByName(new.withColumn(id_col, F.lit(None).cast("long")))
    groups = store_table(both.groupBy(*_SAME[name], *[fold(c).alias(f"_key_{c}") for c in _SHOWN[name]]).agg(
        F.max(id_col).alias(id_col), *[F.max(c).alias(c) for c in _SHOWN[name]],
        *[F.sum(c).cast(old.schema[c].dataType).alias(c) for c in _TOTALS[name]],
    ).select(id_col, *_SAME[name], *_SHOWN[name], *_TOTALS[name]), name)
    last = old.agg(F.max(id_col)).first()[0] or 0
    added = assign_surrogate_keys(groups.where(F.col(id_col).isNull()).drop(id_col), id_col)
    return groups.where(F.col(id_col).isNotNull()).unionByName(added.withColumn(id_col, F.col(id_col) + last))


def _changes(name: str, before: DataFrame | None, after: DataFrame) -> DataFrame:
    """One row: how many rows a dimension had, gained and changed."""
    id_col, *others = after.columns
    if before is None:
        before = after.limit(0)
    old = before.select(id_col, F.struct(*others).alias("_old"))
    new = after.select(id_col, F.struct(*others).alias("_new"))
    return new.join(old, id_col, "left").agg(
        F.count("_old").alias("rows_before"), F.count_if(F.col("_old").isNull()).alias("rows_added"),
        F.count_if(F.col("_old").isNotNull() & ~F.col("_old").eqNullSafe(F.col("_new"))).alias("rows_changed"),
    ).select(F.lit(name).alias("tbl"), "*")


def extend_star_schema(lines: DataFrame, target: str) -> DataFrame:
    """Add service lines to the doctors, procedures, departments and claims
    published in `target`; the first call starts them.

    Afterwards each table equals, surrogate keys aside, one built from all lines at
    once. Shown spellings and mean payments are brought up to date from stored
    totals, and earlier lines whose specialty had no department until now join the
    fact. Earlier rows keep their surrogate keys. The fact only gains rows, so its
    earlier files are kept as they are and never read.

    Repeated provider or procedure keys raise ValueError and change nothing; see
    reconciling.reconcile_service_lines. Returns one row per table: tbl,
    rows_before, rows_added, rows_changed, rows_after.
    """
    spark = lines.sparkSession
    version = current_version(spark, target)
    folders = version["folders"] if version else {}

    def earlier(name: str) -> DataFrame | None:
        return read_folders(spark, target, folders[name]) if name in folders else None

    # Claim ids hold the number of the scan's split above 33 bits. Later lines count on from the last split.
    splits = int(version["notes"]["claim_splits"]) if version else 0
    spread = spark.sparkContext.defaultParallelism if scan_is_narrow(lines) else None
    prepared = model.prepare_lines(lines, spread)
    prepared = store_table(prepared.withColumn("claim_id", F.col("claim_id") + F.shiftleft(F.lit(splits).cast("long"), 33)),
                           "prepared_lines")
    last_id = prepared.agg(F.max("claim_id")).first()[0]

    groups = {
        "dim_doctors": model.doctor_groups(prepared), "dim_procedures": model.procedure_totals(prepared),
        "dim_departments": model.department_names(prepared),
    }
    state = write_version_tables(target, {
        f"{name}_groups": _combined(name, new, earlier(f"{name}_groups")) for name, new in groups.items()})
    totals = {name: read_folders(spark, target, state[f"{name}_groups"]) for name in groups}
    dims = {
        "dim_doctors": totals["dim_doctors"].withColumn("gender", F.lit(None).cast("string")),
        "dim_procedures": model.with_procedure_columns(totals["dim_procedures"]),
        "dim_departments": model.with_department_columns(totals["dim_departments"]),
    }
    dims = {name: conform(df, name) for name, df in dims.items()}
    star = StarSchema(dims["dim_doctors"], dims["dim_procedures"], dims["dim_departments"],
                      *[spark.createDataFrame([], schemas.MODEL_TABLES[n]) for n in ("dim_hospitals", "dim_diagnoses")],
                      prepared)
    _audit(star, list(dims), target)

    waiting = earlier("waiting_lines")
    candidates = prepared if waiting is None else prepared.unionByName(waiting)
    fact = conform(model.fact_from_prepared(candidates, star.doctors, star.procedures, star.departments,
                                            hot_doctors=model.hot_provider_keys(totals["dim_doctors"], 0.001)), "fact_claims")
    # A line with all three keys finds its provider and procedure at once, but its
    # trimmed specialty only once some line carries that name without padding.
    names = star.departments.select(fold("department_name").alias("_spec"))
    keyed = candidates.where("npi_number IS NOT NULL AND _code IS NOT NULL AND _spec IS NOT NULL")
    new = state | write_version_tables(target, dims | {
        "fact_claims": fact, "waiting_lines": keyed.join(broadcast_if_small(names), "_spec", "left_anti").select(*prepared.columns)})

    # Counted before publishing: the new folders are complete, and readers still see the old ones.
    out = [_changes(name, earlier(name), read_folders(spark, target, new[name])) for name in dims]
    claims = earlier("fact_claims")
    out.append(spark.createDataFrame([(
        "fact_claims", claims.count() if claims is not None else 0, read_folders(spark, target, new["fact_claims"]).count(), 0,
    )], out[0].schema))
    report = store_table(reduce(DataFrame.unionByName, out).withColumn("rows_after", F.col("rows_before") + F.col("rows_added")),
                         "extension")
    accept(spark, target, new | {"fact_claims": [*folders.get("fact_claims", []), *new["fact_claims"]]},
           {"claim_splits": str(splits if last_id is None else (last_id >> 33) + 1)})
    return report
