"""Staging and modelled tables stored as Parquet.

A folder of staging tables holds `provider_service_lines`, `enforcement_actions`
and `diagnosis_code_lines`, each as `<name>.parquet`. The star schema is
written as one Parquet folder per table under a target folder.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimstar.plans.model import StarSchema
from claimstar.schemas import MODEL_TABLES, STAGING_HOSPITALS, STAGING_ICD10, STAGING_MEDICARE

STAGING_FILES = {
    "medicare": ("provider_service_lines", STAGING_MEDICARE),
    "hospitals": ("enforcement_actions", STAGING_HOSPITALS),
    "icd10": ("diagnosis_code_lines", STAGING_ICD10),
}


@dataclass
class Staging:
    """The three all-text staging tables."""

    medicare: DataFrame
    hospitals: DataFrame
    icd10: DataFrame


def read_staging(spark: SparkSession, folder: str) -> Staging:
    """Read the three staging tables from `folder` under their declared schemas."""
    frames = {
        key: spark.read.schema(schema).parquet(os.path.join(folder, f"{name}.parquet"))
        for key, (name, schema) in STAGING_FILES.items()
    }
    return Staging(**frames)


def write_staging(staging: Staging, target: str) -> Staging:
    """Write the staging tables under `target`, replacing earlier contents,
    and return them read back."""
    spark = staging.medicare.sparkSession
    out = {}
    for key, (name, schema) in STAGING_FILES.items():
        path = os.path.join(target, f"{name}.parquet")
        getattr(staging, key).write.mode("overwrite").parquet(path)
        out[key] = spark.read.schema(schema).parquet(path)
    return Staging(**out)


def conform(df: DataFrame, name: str) -> DataFrame:
    """Cast a modelled table to its declared column names, order and types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in MODEL_TABLES[name].fields])


def write_table(df: DataFrame, target: str, name: str) -> DataFrame:
    """Write one modelled table under `target`, replacing earlier contents, and
    return it read back under its declared schema."""
    path = os.path.join(target, name)
    conform(df, name).write.mode("overwrite").parquet(path)
    return read_modelled_table(df.sparkSession, target, name)


def write_star_schema(star: StarSchema, target: str, tables: list[str] | None = None) -> StarSchema:
    """Write the dimensions, then the fact, each replacing earlier contents of
    its folder under `target`; returns the written tables read back."""
    frames = star.tables()
    names = tables or list(MODEL_TABLES)
    # The tables are independent jobs; writing them together fills idle cores.
    with ThreadPoolExecutor(max_workers=max(1, len(names))) as pool:
        futures = {name: pool.submit(write_table, frames[name], target, name) for name in names}
        written = {name: f.result() for name, f in futures.items()}
    merged = {**frames, **written}
    return StarSchema(
        merged["dim_doctors"], merged["dim_procedures"], merged["dim_departments"],
        merged["dim_hospitals"], merged["dim_diagnoses"], merged["fact_claims"],
    )


def read_modelled_table(spark: SparkSession, target: str, name: str) -> DataFrame:
    """Read a written modelled table back whole under its declared schema."""
    return spark.read.schema(MODEL_TABLES[name]).parquet(os.path.join(target, name))


def register_star_schema(spark: SparkSession, target: str, database: str) -> list[str]:
    """Register the tables written under `target` as external tables of a
    catalog database (created if missing), so they can be queried by name,
    as `database.fact_claims`, from SQL or `spark.table`. No data is moved."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    names = []
    for name in MODEL_TABLES:
        qualified = f"`{database}`.`{name}`"
        spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        spark.catalog.createTable(f"{database}.{name}", path=os.path.join(target, name), source="parquet",
                                  schema=MODEL_TABLES[name])
        names.append(f"{database}.{name}")
    return names


def read_star_schema(spark: SparkSession, target: str) -> StarSchema:
    t = {name: read_modelled_table(spark, target, name) for name in MODEL_TABLES}
    return StarSchema(t["dim_doctors"], t["dim_procedures"], t["dim_departments"],
                      t["dim_hospitals"], t["dim_diagnoses"], t["fact_claims"])


def written_schemas(spark: SparkSession, target: str) -> DataFrame:
    """The schemas of the tables written under `target`, read back from the
    files: tbl, position, column_name, data_type (Spark short name)."""
    rows = []
    for name in MODEL_TABLES:
        schema = spark.read.parquet(os.path.join(target, name)).schema
        rows += [(name, i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "tbl string, position int, column_name string, data_type string")
