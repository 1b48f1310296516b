"""Stored intermediate tables."""

from __future__ import annotations

import os

from claimstar.session import discard_tables, scan_is_narrow, store_table


def test_only_stored_tables_are_discarded(spark, tmp_dir):
    own = os.path.join(tmp_dir, "own")
    spark.range(5).write.parquet(own)
    given, stored, kept = spark.read.parquet(own), store_table(spark.range(5), "gone"), store_table(spark.range(6), "kept")
    folder = os.path.dirname(stored.inputFiles()[0].removeprefix("file://").removeprefix("file:"))
    assert os.path.isdir(folder)
    discard_tables(given, stored)
    assert not os.path.exists(folder) and given.count() == 5 and kept.count() == 6


def test_only_scans_of_few_splits_are_spread(spark):
    cores = spark.sparkContext.defaultParallelism
    assert scan_is_narrow(spark.range(0, 100, 1, cores // 2))
    assert not scan_is_narrow(spark.range(0, 100, 1, cores - 1))
