"""Raw file readers.

Payer files arrive as comma-separated text with one header line and as a
fixed-width code list. Every column is declared as text and bound by
position; nothing is inferred, trimmed or cast. An empty field reads as ''
and the marker \\N as NULL. Lines with too few or too many fields are kept
(missing fields read as '') and reported separately.

Windows-1252 files are decoded through ISO-8859-1, the only single-byte
charset Spark's readers accept, and then repaired (see functions.charset).
Reading stays splittable: a file is cut into line-aligned splits. Where a quoted
field holds a line break, which a first pass over the lines detects, its lines are
joined to records first (see sources.records).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimstar.functions.charset import decode_windows_1252, repair_windows_1252
from claimstar.functions.csv import open_after
from claimstar.schemas import STAGING_HOSPITALS, STAGING_ICD10, STAGING_MEDICARE
from claimstar.sources.records import read_records

NULL_MARKER = "\\N"
CORRUPT = "_malformed_line"


@dataclass
class CsvRead:
    """A staging table read from CSV and the raw text of its malformed lines."""

    table: DataFrame
    malformed: DataFrame


def _field(c: Column, windows_1252: bool) -> Column:
    # The CSV reader returns NULL for an empty field (quoted or not); the
    # files mark a missing value as \N instead.
    value = F.when(c.isNull(), F.lit("")).when(c == NULL_MARKER, F.lit(None)).otherwise(c)
    return repair_windows_1252(value) if windows_1252 else value


def csv_options(windows_1252: bool, multiline: bool) -> dict[str, str]:
    """Reader options for all-text CSV with one header line per file."""
    return {
        "header": "true",
        "enforceSchema": "true",
        "quote": '"',
        "escape": '"',
        "encoding": "ISO-8859-1" if windows_1252 else "UTF-8",
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": CORRUPT,
        "multiLine": str(multiline).lower(),
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }


def with_malformed_column(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType(), True)])


def staging_columns(raw: DataFrame, schema: T.StructType, windows_1252: bool) -> DataFrame:
    """The staging table from raw CSV fields: '' for empty, NULL for \\N."""
    return raw.select(*[_field(F.col(f.name), windows_1252).alias(f.name) for f in schema.fields])


def files_with_quoted_line_breaks(spark: SparkSession, paths: str | list[str]) -> list[str]:
    """The files in which a line ends inside a quoted field.

    A quote sign within an unquoted field is plain text and opens none.
    """
    found = spark.read.text(paths).where(open_after("value", False)).select("_metadata.file_path").distinct()
    return [r[0] for r in found.collect()]


def read_text_csv(
    spark: SparkSession,
    paths: str | list[str],
    schema: T.StructType,
    windows_1252: bool = False,
    multiline: bool | None = None,
) -> CsvRead:
    """Read comma-separated files with one header line into an all-text table.

    Fields may be double-quoted, with inner quotes doubled. Line ends may be
    LF or CRLF. multiline: whether quoted fields may hold line breaks; None
    checks each file first. All files are read in pieces, those with such fields
    with another shuffle of their lines.
    """
    def joined(chosen: Column | None = None) -> DataFrame:
        records = read_records(spark, paths, chosen, "ISO-8859-1" if windows_1252 else "UTF-8")
        fields = ", ".join(f"`{f.name}` string" for f in with_malformed_column(schema))
        options = {k: v for k, v in csv_options(windows_1252, True).items() if k not in {"header", "enforceSchema", "encoding"}}
        return records.select(F.from_csv("record", fields, options).alias("row")).select("row.*")

    if multiline:
        raw = joined()
    else:
        raw = spark.read.schema(with_malformed_column(schema)).options(**csv_options(windows_1252, False)).csv(paths)
        broken = files_with_quoted_line_breaks(spark, paths) if multiline is None else []
        if broken:
            is_broken = F.col("_metadata.file_path").isin(broken)
            raw = raw.where(~is_broken).unionByName(joined(is_broken))
    names = [f.name for f in schema.fields]
    table = staging_columns(raw, schema, windows_1252)
    bad_text = F.col(CORRUPT)
    # The report reads every parsed field, even for a bare count: with fewer
    # columns, Spark's CSV column pruning parses only those, no longer checks
    # the field count, and refuses a query of the malformed column alone. The
    # length test is always true; it only makes the filter read every field.
    every_field = F.length(F.concat_ws("\u0001", *[F.col(n) for n in names])) >= 0
    malformed = raw.where(bad_text.isNotNull() & every_field).select(
        (repair_windows_1252(bad_text) if windows_1252 else bad_text).alias("line"),
        *[_field(F.col(n), windows_1252).alias(n) for n in names],
    )
    return CsvRead(table, malformed)


def read_service_lines_csv(spark: SparkSession, paths: str | list[str], multiline: bool | None = None) -> CsvRead:
    """Service lines from UTF-8 CSV (LF line ends): 28 text columns."""
    return read_text_csv(spark, paths, STAGING_MEDICARE, windows_1252=False, multiline=multiline)


def read_enforcement_csv(spark: SparkSession, paths: str | list[str], multiline: bool | None = None) -> CsvRead:
    """Enforcement actions from Windows-1252 CSV (CRLF line ends): 7 text columns."""
    return read_text_csv(spark, paths, STAGING_HOSPITALS, windows_1252=True, multiline=multiline)


def read_diagnosis_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Each line of Windows-1252 fixed-width files, whole, as raw_line.

    Lines split on CRLF only, so a lone CR or LF stays inside its line; spaces
    are kept and an empty line reads as ''. No header.
    """
    lines = spark.read.option("lineSep", "\r\n").text(paths)
    return lines.select(decode_windows_1252(F.col("value")).alias("raw_line"))


__all__ = [
    "CsvRead", "read_diagnosis_lines", "read_enforcement_csv", "read_service_lines_csv",
    "read_text_csv", "STAGING_ICD10",
]
