"""Loading raw payer files into staging tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimstar.plans.quality import staging_row_counts
from claimstar.sources.files import read_diagnosis_lines, read_enforcement_csv, read_service_lines_csv
from claimstar.sources.tables import Staging, write_staging


@dataclass
class LoadResult:
    staging: Staging
    counts: DataFrame
    malformed: DataFrame


def load_raw_sources(
    spark: SparkSession,
    service_lines_path: str | list[str],
    enforcement_path: str | list[str],
    diagnosis_path: str | list[str],
    target: str,
    multiline: bool | None = None,
) -> LoadResult:
    """Read the three raw sources as all-text tables, write them as staging
    tables under `target` (replacing earlier contents) and count their rows.

    Malformed CSV lines (too few or too many fields) stay in staging, as a
    bulk loader keeps them. They are also listed with their source, in
    `malformed_lines.parquet` beside the staging tables.
    """
    lines = read_service_lines_csv(spark, service_lines_path, multiline)
    actions = read_enforcement_csv(spark, enforcement_path, multiline)
    codes = read_diagnosis_lines(spark, diagnosis_path)
    written = write_staging(Staging(lines.table, actions.table, codes), target)
    malformed = lines.malformed.select(F.lit("medicare").alias("source"), "line").unionByName(
        actions.malformed.select(F.lit("hospitals").alias("source"), "line"))
    path = f"{target}/malformed_lines.parquet"
    malformed.write.mode("overwrite").parquet(path)
    malformed = spark.read.schema(malformed.schema).parquet(path)
    counts = staging_row_counts(written.medicare, written.hospitals, written.icd10)
    return LoadResult(written, counts, malformed)
