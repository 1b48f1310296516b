"""Tables that are published together, version by version.

Each version's tables are written into a new folder. One small record then makes
them current all at once, so readers always find a complete version. A version
may keep folders of the one before, which lets large tables grow without being
rewritten. Refused versions are recorded with their reason and change nothing.

Layout of a target: `publications` holds one JSON line per accepted or refused
version; `data` holds the tables. One writer at a time may publish to a target.
"""

from __future__ import annotations

import os
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD = ("version long, accepted boolean, reason string, published timestamp, "
          "folders map<string, array<string>>, notes map<string, string>")


def publications(spark: SparkSession, target: str) -> DataFrame:
    """Every accepted or refused version of a target; empty for a new target."""
    try:
        return spark.read.schema(RECORD).json(os.path.join(target, "publications"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], RECORD)


def current_version(spark: SparkSession, target: str) -> Row | None:
    """The record of the last accepted version."""
    return publications(spark, target).where("accepted").orderBy(F.desc("version")).first()


def write_version_tables(target: str, tables: dict[str, DataFrame]) -> dict[str, list[str]]:
    """Write tables into a new folder of the target, where no reader looks yet.
    Returns each table's folder, to be passed to `accept`."""
    folder = f"data/{uuid.uuid4().hex}"
    with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
        jobs = [pool.submit(df.write.parquet, os.path.join(target, folder, name)) for name, df in tables.items()]
    for job in jobs:
        job.result()
    return {name: [f"{folder}/{name}"] for name in tables}


def read_folders(spark: SparkSession, target: str, folders: list[str], schema: T.StructType | None = None) -> DataFrame:
    """A table from its folders. Without a schema, the files' own is used."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*[os.path.join(target, f) for f in folders])


def read_version_table(spark: SparkSession, target: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """A table of the current version."""
    version = current_version(spark, target)
    if version is None or name not in version["folders"]:
        raise ValueError(f"{target} has no published table {name}")
    return read_folders(spark, target, version["folders"][name], schema)


def _record(spark: SparkSession, target: str, accepted: bool, reason: str | None, folders: dict, notes: dict) -> int:
    version = (publications(spark, target).agg(F.max("version")).first()[0] or 0) + 1
    row = spark.createDataFrame([(version, accepted, reason, None, folders, notes)], RECORD)
    # One file, moved into place as a whole.
    row.withColumn("published", F.current_timestamp()).coalesce(1).write.mode("append").json(
        os.path.join(target, "publications"))
    return version


def accept(spark: SparkSession, target: str, folders: dict[str, list[str]], notes: dict[str, str] | None = None) -> int:
    """Make the tables in `folders` current, all at once."""
    return _record(spark, target, True, None, folders, notes or {})


def refuse(spark: SparkSession, target: str, reason: str) -> int:
    """Record why a version was not published."""
    return _record(spark, target, False, reason, {}, {})
