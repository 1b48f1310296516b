"""Incremental staging takes each landed file once."""

import os

from claimstar.schemas import ENFORCEMENT_COLUMNS, STAGING_HOSPITALS
from claimstar.streaming import stage_new_files


def _write(path, rows):
    with open(path, "w", encoding="cp1252", newline="") as fh:
        fh.write(",".join(ENFORCEMENT_COLUMNS) + "\r\n")
        for r in rows:
            fh.write(",".join(r) + "\r\n")


def test_each_file_is_staged_once(spark, tmp_dir):
    landing, target, ckpt = (os.path.join(tmp_dir, d) for d in ("landing", "staged", "ckpt"))
    os.makedirs(landing)
    # Made-up enforcement actions for the test.
    _write(os.path.join(landing, "a.csv"), [["C1", "Café Hospital", "1 Main", "Peoria", "IL", "CMP Notice", ""]])
    assert stage_new_files(spark, landing, STAGING_HOSPITALS, target, ckpt, windows_1252=True) == 1
    _write(os.path.join(landing, "b.csv"), [["C2", "B", "2 Main", "Joliet", "IL", "CAP Request", "\\N"],
                                            ["C3", "C", "3 Main", "Joliet", "IL", "", "2025-01-01"]])
    assert stage_new_files(spark, landing, STAGING_HOSPITALS, target, ckpt, windows_1252=True) == 2
    assert stage_new_files(spark, landing, STAGING_HOSPITALS, target, ckpt, windows_1252=True) == 0
    staged = sorted(tuple(r) for r in spark.read.parquet(target).collect())
    assert staged[0][1] == "Café Hospital"
    assert staged[1][6] is None and staged[2][5] == ""
    assert len(staged) == 3
