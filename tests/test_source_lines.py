"""Delivered CSV lines: counting and splitting fields, and merging re-deliveries."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from claimstar.functions.csv import count_fields, split_fields
from claimstar.sources.lines import malformed_lines, merge_redelivered
from claimstar.schemas import STAGING_HOSPITALS


def read_fields(line: str) -> list[str | None]:
    """The fields of a line, read sign by sign."""
    out, at = [], 0
    while True:
        if line[at:at + 1] == '"':
            text, at = "", at + 1
            while at < len(line):
                if line.startswith('""', at):
                    text, at = text + '"', at + 2
                elif line[at] == '"' and line[at + 1:at + 2] in ("", ","):
                    at += 1
                    break
                else:
                    text, at = text + line[at], at + 1
            out.append(text)
        else:
            end = line.find(",", at)
            end = len(line) if end < 0 else end
            out.append(None if line[at:end] == "\\N" else line[at:end])
            at = end
        if at >= len(line):
            return out
        at += 1


def test_fields_equal_those_read_sign_by_sign(spark):
    # Made-up lines, most of them broken, from the signs that matter.
    pick = random.Random(5)
    lines = {"", '"', '""', '"""', ",", 'a,"b,""c"",",d', "\\N,\"\\N\"", 'a"b,"c"d,e",f', '"a" ,b', "x" * 9000 + ',"' + '"",' * 3000}
    lines |= {"".join(pick.choices(['"', ",", "a", " ", "\\N"], k=pick.randint(1, 14))) for _ in range(3000)}
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    for r in df.select("line", count_fields("line").alias("n"), split_fields("line").alias("fields")).collect():
        want = read_fields(r["line"])
        assert (r["n"], r["fields"]) == (len(want), want), r["line"][:80]


# Made-up enforcement lines for the test.
SOUND = 'C1,"Ash, ""North""",1 Elm St,Peoria,IL,CMP Notice,\\N'
ROW = ("C1", 'Ash, "North"', "1 Elm St", "Peoria", "IL", "CMP Notice", None)
OTHER = ("C2", "", "", "", "", "", "")


def test_malformed_lines_of_known_sources(spark):
    rows = [("hospitals", SOUND), ("hospitals", "C1;x"), ("hospitals", "C1;x"), ("hospitals", ""), ("Hospitals", "a"), (None, "a"),
            ("hospitals", None), ("medicare", "," * 27), ("medicare", "," * 28)]
    found = malformed_lines(spark.createDataFrame(rows, "source string, raw_line string"))
    assert sorted(map(tuple, found.collect())) == [
        ("hospitals", 1, ""), ("hospitals", 1, "C1;x"), ("hospitals", 1, "C1;x"), ("medicare", 29, "," * 28)]


def test_redelivery_adds_only_what_staging_lacks(spark):
    lines = spark.createDataFrame([("hospitals", SOUND)] * 3 + [("hospitals", "C2,,,,,,"), ("hospitals", "cut off")],
                                  "source string, raw_line string")
    staged = spark.createDataFrame([ROW, OTHER, OTHER, ("C3", *OTHER[1:])], STAGING_HOSPITALS)
    merged = merge_redelivered(lines, {"hospitals": staged})
    assert {tuple(r["fields"]): (r["delivered"], r["staged"], r["added"]) for r in merged.rows.collect()} == {
        ROW: (3, 1, 2), OTHER: (1, 2, 0)}
    assert [tuple(r) for r in merged.malformed.collect()] == [("hospitals", 1, "cut off")]
    enlarged = merged.staging["hospitals"]
    assert Counter(map(tuple, enlarged.collect())) == Counter({ROW: 3, OTHER: 2, ("C3", *OTHER[1:]): 1})
    assert merge_redelivered(lines, {"hospitals": enlarged}).rows.agg(F.sum("added")).first()[0] == 0


def test_merging_moves_hashes_of_staging_not_its_text(spark):
    # Made-up rows that differ only in where a value or a NULL stands.
    lines = spark.createDataFrame([("hospitals", "a,\\N,,,,,"), ("hospitals", "\\N,a,,,,,"), ("hospitals", ",a,,,,,")],
                                  "source string, raw_line string")
    staged = spark.createDataFrame([("a", None, "", "", "", "", ""), ("", "", "a", "", "", "", "")], STAGING_HOSPITALS)
    rows = merge_redelivered(lines, {"hospitals": staged}).rows
    assert {tuple(r["fields"][:2]): r["staged"] for r in rows.collect()} == {("a", None): 1, (None, "a"): 0, ("", "a"): 0}
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert "array(case_id" not in plan and "xxhash64" in plan
