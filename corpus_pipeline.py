"""Prepare a documents table for training a language model.

Five stages: drop texts in no known language, keep one of each group of near
duplicates, drop documents that hold benchmark items, mix the sources to their
target weights, and deal the result into shards of equal size.

Every stage takes (spark, docs, folder), where docs is read from Parquet files.
A row's file and place in it serve as its id, so repeated and NULL ids stay
apart and no copy of the texts is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimstar.llm.benchmark_leaks import find_leaks
from claimstar.llm.language import UNDETERMINED, identify_languages
from claimstar.llm.mixing import mix_sources
from claimstar.llm.near_duplicates import near_duplicates
from claimstar.llm.sharding import balanced_shards
from claimstar.llm.text import read_documents
from claimstar.session import store_table

ROW = "pipeline_row"


def _numbered(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The documents with a row number, and the same with it as their id."""
    file = F.col("_metadata.file_path").alias("pipeline_file")
    # One row per file, not per document.
    files = store_table(docs.select(file).distinct().withColumn(
        "pipeline_number", F.row_number().over(Window.orderBy("pipeline_file")).cast("long")), "files")
    rows = (docs.select("*", file, F.col("_metadata.row_index").alias("pipeline_place")).join(files, "pipeline_file")
            .withColumn(ROW, F.shiftleft("pipeline_number", 40) + F.col("pipeline_place"))
            .drop("pipeline_file", "pipeline_number", "pipeline_place"))
    return rows, rows.withColumn("doc_id", F.col(ROW)).drop(ROW)


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows whose number is not among the dropped ids."""
    # Written first, a short list has a known size and the texts need no shuffle.
    dropped = store_table(dropped.select(F.col("doc_id").alias(ROW)).distinct(), "dropped")
    return rows.join(dropped, ROW, "left_anti").drop(ROW)


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language cannot be told: NULL texts and texts without a letter."""
    rows, docs = _numbered(docs)
    return _without(rows, identify_languages(docs).filter(F.col("lang_pred") == UNDETERMINED))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    rows, docs = _numbered(docs)
    return _without(rows, near_duplicates(docs).filter(~F.col("kept")))


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the folder's benchmark table."""
    rows, docs = _numbered(docs)
    return _without(rows, find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet")))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as the mix of sources asks for, 0 to 2 times."""
    rows, docs = _numbered(docs)
    taken = store_table(mix_sources(docs).filter("copies > 0").select(
        F.col("doc_id").alias(ROW), F.col("copies").alias("pipeline_copies")), "taken")
    return (rows.join(taken, ROW)
            .withColumn("pipeline_copies", F.explode(F.array_repeat(F.lit(True), F.col("pipeline_copies"))))
            .drop(ROW, "pipeline_copies"))


def into_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add each document's shard and its place in the shard."""
    rows, docs = _numbered(docs)
    placed = store_table(balanced_shards(docs).select(F.col("doc_id").alias(ROW), "shard", "slot"), "placed")
    return rows.drop("shard", "slot").join(placed, ROW).drop(ROW)


STAGES = [
    ("language", known_languages),
    ("near_duplicates", one_of_each_group),
    ("benchmark", without_benchmark),
    ("mix", mixed_sources),
    ("shards", into_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to a folder's documents table, each one's result written and read again."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        docs = store_table(stage(spark, docs, folder), name)
    return docs
