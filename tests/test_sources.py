"""Raw file readers: files written by the test, including odd lines."""

import os

from pyspark.sql.types import StructType

from claimstar.schemas import ENFORCEMENT_COLUMNS, SERVICE_LINE_COLUMNS
from claimstar.sources.files import read_diagnosis_lines, read_enforcement_csv, read_service_lines_csv, read_text_csv
from claimstar.sources.loading import load_raw_sources


def _csv_line(fields, sep=","):
    out = []
    for f in fields:
        if f is None:
            out.append("\\N")
        elif any(ch in f for ch in ',"\r\n'):
            out.append('"' + f.replace('"', '""') + '"')
        else:
            out.append(f)
    return sep.join(out)


def _service_row(**kw):
    row = {c: "" for c in SERVICE_LINE_COLUMNS}
    row.update(kw)
    return [row[c] for c in SERVICE_LINE_COLUMNS]


def test_service_lines_csv_keeps_quotes_empties_and_nulls(spark, tmp_dir):
    # Made-up service lines for the test.
    rows = [
        _service_row(npi="1000000001", last_name='Say "hi", Inc.', city="Peoria ", hcpcs_desc="A, B"),
        _service_row(npi="", last_name="Łukasz Ø’Brien", credentials=None, zip="61602"),
        _service_row(npi="1000000001", last_name='Say "hi", Inc.', city="Peoria ", hcpcs_desc="A, B"),
    ]
    path = os.path.join(tmp_dir, "lines.csv")
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(",".join(SERVICE_LINE_COLUMNS) + "\n")
        for r in rows:
            fh.write(_csv_line(r) + "\n")
        fh.write("1,too,few\n")
    read = read_service_lines_csv(spark, path)
    got = [list(r) for r in read.table.collect()]
    assert got[:3] == rows
    assert len(got) == 4
    assert [r["line"] for r in read.malformed.collect()] == ["1,too,few"]


def test_enforcement_csv_decodes_windows_1252_and_crlf(spark, tmp_dir):
    # Made-up enforcement actions for the test.
    rows = [
        ["C1", "Café Hospital", "1 Main St", "Peoria ", "IL", "Warning Notice", "2025-03-07"],
        ["C2", "St. Mary’s", None, "Joliet", "il", "", "3/7/2025"],
    ]
    path = os.path.join(tmp_dir, "actions.csv")
    with open(path, "w", encoding="cp1252", newline="") as fh:
        fh.write(",".join(ENFORCEMENT_COLUMNS) + "\r\n")
        for r in rows:
            fh.write(_csv_line(r) + "\r\n")
    got = [list(r) for r in read_enforcement_csv(spark, path).table.collect()]
    assert got == rows


def test_diagnosis_lines_split_on_crlf_only(spark, tmp_dir):
    lines = ["A000   Cholera æ’ ", "", "1BAD   starts with a digit", "S0000  has\na lone newline"]
    path = os.path.join(tmp_dir, "codes.txt")
    with open(path, "w", encoding="cp1252", newline="") as fh:
        for line in lines:
            fh.write(line + "\r\n")
    got = [r[0] for r in read_diagnosis_lines(spark, path).collect()]
    assert got == lines


def test_load_raw_sources_counts_staging_rows(spark, tmp_dir):
    lines_path = os.path.join(tmp_dir, "l.csv")
    with open(lines_path, "w", encoding="utf-8", newline="") as fh:
        fh.write(",".join(SERVICE_LINE_COLUMNS) + "\n")
        fh.write(_csv_line(_service_row(npi="1")) + "\n")
        fh.write(_csv_line(_service_row(npi="1")) + "\n")
    actions_path = os.path.join(tmp_dir, "a.csv")
    with open(actions_path, "w", encoding="cp1252", newline="") as fh:
        fh.write(",".join(ENFORCEMENT_COLUMNS) + "\r\n" + "C1,X,Y,Z,IL,CMP Notice,\r\n")
    codes_path = os.path.join(tmp_dir, "c.txt")
    with open(codes_path, "w", encoding="cp1252", newline="") as fh:
        fh.write("A00 x\r\nB00 y\r\n\r\n")
    result = load_raw_sources(spark, lines_path, actions_path, codes_path, os.path.join(tmp_dir, "staging"))
    assert sorted(tuple(r) for r in result.counts.collect()) == [("hospitals", 1), ("icd10", 3), ("medicare", 2)]


def test_quoted_line_breaks_are_detected_and_kept(spark, tmp_dir):
    # Made-up service lines for the test; one description spans two lines.
    rows = [
        _service_row(npi="1000000001", hcpcs_desc="First part,\nsecond part", city="Peoria"),
        _service_row(npi="1000000002", hcpcs_desc='Plain "quoted" text', city="Joliet"),
    ]
    path = os.path.join(tmp_dir, "multi.csv")
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(",".join(SERVICE_LINE_COLUMNS) + "\n")
        for r in rows:
            fh.write(_csv_line(r) + "\n")
    read = read_service_lines_csv(spark, path)
    assert sorted(list(r) for r in read.table.collect()) == sorted(rows)
    assert read.malformed.count() == 0


def test_files_without_quoted_line_breaks_are_read_split(spark, tmp_dir):
    from claimstar.sources.files import files_with_quoted_line_breaks

    path = os.path.join(tmp_dir, "flat.csv")
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write('a,b\n1,"x, ""y"""\n2,z\n')
    other = os.path.join(tmp_dir, "stray.csv")
    with open(other, "w", encoding="utf-8", newline="") as fh:
        fh.write('a,b\n1,"x\ny"\n')
    assert [os.path.basename(f) for f in files_with_quoted_line_breaks(spark, [path, other])] == ["stray.csv"]
    read = read_text_csv(spark, [path, other], StructType.fromDDL("a string, b string"))
    assert sorted(tuple(r) for r in read.table.collect()) == [("1", "x\ny"), ("1", 'x, "y"'), ("2", "z")]


def test_line_breaks_are_joined_across_pieces_of_a_file(spark, tmp_dir):
    # Made-up rows: fields with several line breaks, blank lines and quote signs at line ends.
    texts = ["plain", "one\ntwo", 'say "hi",\n"twice"\n', "\n\nlate", "a,\r\nb", '"', 'x\n"\ny', ""]
    rows = [(str(i), texts[i % len(texts)], texts[i * 5 % 7]) for i in range(400)]
    path = os.path.join(tmp_dir, "pieces.csv")
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("a,b,c\n" + "".join(_csv_line(r) + "\n" for r in rows))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
    try:
        read = read_text_csv(spark, path, StructType.fromDDL("a string, b string, c string"))
        assert sorted(tuple(r) for r in read.table.collect()) == sorted(rows)
        assert read.malformed.count() == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_a_stray_quote_spoils_its_own_line_only(spark, tmp_dir):
    from claimstar.sources.records import read_records

    path = os.path.join(tmp_dir, "stray.csv")
    lines = [f"{i},x" for i in range(200)]
    # Deliberately corrupted for the test: a field that never closes.
    lines[50] = '50,"x'
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("a,b\n" + "\n".join(lines))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100")
    try:
        assert sorted(r[0] for r in read_records(spark, path).collect()) == sorted(lines)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_malformed_lines_can_be_counted(spark, tmp_dir):
    path = os.path.join(tmp_dir, "short.csv")
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(",".join(SERVICE_LINE_COLUMNS) + "\n" + _csv_line(_service_row(npi="1")) + "\n1,too,few\n")
    assert read_service_lines_csv(spark, path).malformed.count() == 1
