"""CSV records whose quoted fields hold line breaks, read by many tasks.

A file is cut into pieces at line ends, so a piece may begin inside a quoted field.
For each line it is known whether a field is open after it, both if one was open
before and if none was. Carried along a piece, this gives the same for the piece,
and carried along the pieces of a file, where each one begins. Lines between which
a field stays open are then joined to one record.

A quote sign that no later line closes is plain text: its line and all after it
stand alone. So one stray sign never turns the rest of a file into one record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimstar.functions.csv import open_after


def _carry(rows: DataFrame, group: list[str], order: str) -> DataFrame:
    """Whether a field is open after each row, if none (`since_out`) or one
    (`since_in`) was open before its group.

    `out` and `in` say the same of the row alone. Where they agree, the row decides;
    where both are reversed, it turns the state round.
    """
    so_far = Window.partitionBy(*group).orderBy(order)
    decides, turns = F.col("out") == F.col("in"), F.col("out") & ~F.col("in")
    rows = rows.withColumn("turns", F.sum(turns.cast("long")).over(so_far))
    rows = rows.withColumn("last", F.last(F.when(decides, F.struct("out", "turns")), ignorenulls=True).over(so_far))
    turned = (F.col("turns") - F.coalesce("last.turns", F.lit(0))) % 2 == 1
    return rows.withColumns({f"since_{name}": F.coalesce("last.out", F.lit(before)) != turned
                             for name, before in (("out", False), ("in", True))}).drop("turns", "last")


def _with_record_starts(lines: DataFrame) -> DataFrame:
    """Lines (file, piece, at, line) with `start`, the place of their record's first line."""
    end = F.rtrim("line", F.lit("\r"))
    in_piece, in_file = Window.partitionBy("file", "piece").orderBy("at"), Window.partitionBy("file").orderBy("piece")
    earlier, whole = in_file.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy("file")
    lines = _carry(lines.withColumns({"out": open_after(end, False), "in": open_after(end, True)}), ["file", "piece"], "at")

    last = F.max_by(F.struct("since_out", "since_in"), "at").alias("last")
    pieces = lines.groupBy("file", "piece").agg(last).select(
        "file", "piece", F.col("last.since_out").alias("out"), F.col("last.since_in").alias("in"))
    pieces = _carry(pieces, ["file"], "piece").select(
        "file", "piece", F.lag("since_out", 1, False).over(in_file).alias("inside"))
    lines = lines.join(pieces, ["file", "piece"]).withColumn("after", F.when(F.col("inside"), F.col("since_in")).otherwise(F.col("since_out")))
    lines = lines.withColumn("place", F.struct("piece", "at")).withColumn(
        "first", F.when(~F.coalesce(F.lag("after").over(in_piece), "inside"), F.col("place")))

    # A record may begin in an earlier piece. One that is still open at the file's end falls apart.
    begun = lines.groupBy("file", "piece").agg(F.max("first").alias("first"), F.max_by("after", "at").alias("after")).select(
        "file", "piece", F.max("first").over(earlier).alias("begun"),
        F.when(F.max_by("after", "piece").over(whole), F.max("first").over(whole)).alias("unclosed"))
    start = F.coalesce(F.last("first", ignorenulls=True).over(in_piece), "begun")
    return (lines.join(begun, ["file", "piece"]).withColumn("start", start)
            .withColumn("start", F.when(F.col("start") == F.col("unclosed"), F.col("place")).otherwise(F.col("start")))
            .select("file", "piece", "at", "line", "start"))


def read_records(spark: SparkSession, paths: str | list[str], chosen: Column | None = None, encoding: str = "UTF-8") -> DataFrame:
    """The records of comma-separated files as text, in column `record`, without
    header lines and blank records.

    chosen: condition on `_metadata` for the files to read. Lines may end in LF or
    CRLF; line breaks inside a record are kept.
    """
    found = spark.read.option("lineSep", "\n").text(paths)
    line = F.col("value") if encoding == "UTF-8" else F.decode(F.col("value").cast("binary"), encoding)
    lines = (found if chosen is None else found.where(chosen)).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("piece"),
        F.monotonically_increasing_id().alias("at"), line.alias("line"))
    # Numbered within their piece, lines have the same place in every use.
    lines = lines.withColumn("at", F.row_number().over(Window.partitionBy("file", "piece").orderBy("at")))
    parts = F.array_sort(F.collect_list(F.struct("piece", "at", "line")))
    return (_with_record_starts(lines).where("start.piece > 0 OR start.at > 1").groupBy("file", "start")
            .agg(F.rtrim(F.array_join(parts["line"], "\n"), F.lit("\r")).alias("record"))
            .where("trim(record) != ''").select("record"))
