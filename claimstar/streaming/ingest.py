"""Append newly delivered raw files to a staging table, exactly once.

A file-source stream reads the landing folder with the same all-text schema
and CSV rules as the batch readers; each run takes only files the checkpoint
has not seen and appends them as Parquet. `availableNow` processes what has
landed and stops, so the job can run on a schedule like the batch load.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import types as T

from claimstar.sources.files import csv_options, staging_columns, with_malformed_column


def _staged_rows(spark: SparkSession, target: str, schema: T.StructType) -> int:
    """Rows of the staging table, 0 before its first run."""
    try:
        return spark.read.schema(schema).parquet(target).count()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0


def stage_new_files(
    spark: SparkSession,
    landing: str,
    schema: T.StructType,
    target: str,
    checkpoint: str,
    windows_1252: bool = False,
    max_files_per_batch: int | None = None,
    multiline: bool = False,
) -> int:
    """Append the CSV files in `landing` not yet staged to the Parquet table
    at `target`; return the number of rows appended by this run.

    multiline: set when quoted fields may hold line breaks (each file is then
    parsed whole); a stream cannot look at its files ahead of time.
    """
    reader = spark.readStream.schema(with_malformed_column(schema)).options(**csv_options(windows_1252, multiline))
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    rows = staging_columns(reader.csv(landing), schema, windows_1252)
    before = _staged_rows(spark, target, schema)
    query = (
        rows.writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return _staged_rows(spark, target, schema) - before
