"""Column functions: money and count parsing, display formats, text folding
and the Windows-1252 repair."""

from decimal import Decimal

from pyspark.sql import functions as F

from claimstar.functions import (
    dollars_text,
    parse_amount,
    parse_count,
    parse_whole_number,
    percent,
    percent_text,
    repair_windows_1252,
)


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_amount_rounds_half_away_from_zero_and_rejects_junk(spark):
    values = ["$1,234.56", "$1.005", "$12.345", "12.3", "$-", "", None, "12x", "N/A", "#VALUE!",
              "$1.2.3", " $7 ", "-3.005", "+5", "1e5", "$99,999.99", "12.", ".5", "99999999999.99"]
    got = _one_col(spark, values, parse_amount)
    assert got == [
        Decimal("1234.56"), Decimal("1.01"), Decimal("12.35"), Decimal("12.30"), None, None, None, None, None,
        None, None, Decimal("7.00"), Decimal("-3.01"), Decimal("5.00"), None, Decimal("99999.99"),
        Decimal("12.00"), Decimal("0.50"), None,
    ]


def test_parse_count_rounds_twice(spark):
    values = ["1,234", "10.495", "10.494", "7.5", "", "1,2O0", None, "3000000000", " 12 ", "0.005"]
    assert _one_col(spark, values, parse_count) == [1234, 11, 10, 8, None, None, None, None, 12, 0]


def test_parse_whole_number(spark):
    values = ["1000000001", " 42 ", "PENDING", "", None, "12.0", "1-2"]
    assert _one_col(spark, values, parse_whole_number) == [1000000001, 42, None, None, None, None, None]


def test_display_formats(spark):
    df = spark.createDataFrame(
        [(Decimal("1234.50"), 7.46), (Decimal("-40.00"), 30.0), (None, None), (Decimal("0.49"), -0.04)],
        "t decimal(38,2), p double",
    )
    rows = df.select(dollars_text("t"), percent_text(F.round("p", 1) + F.lit(0.0))).collect()
    assert [tuple(r) for r in rows] == [("$1,235", "7.5%"), ("$-40", "30.0%"), (None, None), ("$0", "0.0%")]


def test_percent_rounds_exact_halves_away_from_zero(spark):
    rows = [(Decimal(a), Decimal(b)) for a, b in (("45", "10000"), ("-45", "10000"), ("1.15", "100"), ("0", "-3"), ("2", "3"))]
    df = spark.createDataFrame([*rows, (None, Decimal(1))], "a decimal(38,2), b decimal(38,2)")
    assert [r[0] for r in df.select(percent("a", "b")).collect()] == [0.5, -0.5, 1.2, 0.0, 66.7, None]


def test_percent_is_null_on_zero_denominator(spark):
    df = spark.createDataFrame([(Decimal("1.00"), Decimal("0.00")), (Decimal("1.00"), Decimal("3.00"))],
                               "a decimal(12,2), b decimal(12,2)")
    assert [r[0] for r in df.select(percent("a", "b")).collect()] == [None, 33.3]


def test_windows_1252_repair(spark):
    latin1 = bytes([0x43, 0x61, 0x66, 0xE9, 0x20, 0x92, 0x80, 0x81]).decode("latin-1")
    got = _one_col(spark, [latin1], repair_windows_1252)[0]
    assert got == "Café ’€\x81"


def test_strict_parsing_fails_on_text_that_is_not_a_number(spark):
    import pytest

    ok = spark.createDataFrame([("$1.005",), (None,)], "v string")
    assert [r[0] for r in ok.select(parse_amount("v", strict=True)).collect()] == [Decimal("1.01"), None]
    for bad in ["", "12x"]:
        df = spark.createDataFrame([(bad,)], "v string")
        with pytest.raises(Exception, match="not an amount"):
            df.select(parse_amount("v", strict=True)).collect()
    with pytest.raises(Exception, match="not a count"):
        spark.createDataFrame([("1,2O0",)], "v string").select(parse_count("v", strict=True)).collect()


def test_interpolated_quartiles(spark):
    from claimstar.operators.profiling import describe_numeric

    df = spark.createDataFrame([(1,), (2,), (3,), (10,), (None,)], "x int")
    row = describe_numeric(df, ["x"]).first()
    assert (row["count"], row["p25"], row["p50"], row["p75"]) == (4, 1.75, 2.5, 4.75)
    assert row["mean"] == 4.0 and row["min"] == 1.0 and row["max"] == 10.0


def test_exact_quantiles_match_brute_force_with_heavy_repeats(spark):
    import random

    from claimstar.operators.quantiles import exact_quantiles

    random.seed(7)
    # One value repeated for a third of the rows, the rest spread out.
    values = [5.0] * 1000 + [round(random.uniform(-50, 50), 3) for _ in range(2000)]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "x double")
    qs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = exact_quantiles(df, ["x"], qs, ranges=8).first()
    ordered = sorted(values)

    def brute(q):
        pos = q * (len(ordered) - 1)
        lo, hi = int(pos // 1), min(int(pos // 1) + 1, len(ordered) - 1)
        return ordered[lo] + (pos - lo) * (ordered[hi] - ordered[lo])

    assert got["n"] == len(values)
    for i, q in enumerate(qs):
        assert abs(got[f"q{i}"] - brute(q)) < 1e-9


def test_quartiles_read_the_table_once(spark):
    from claimstar.operators.profiling import describe_numeric
    from claimstar.session import store_table

    stored = []

    def store(df, name):
        stored.append(str(df._jdf.queryExecution().optimizedPlan()))
        return store_table(df, name)

    df = spark.range(1001).select((F.col("id") * 3).alias("x"), F.lit(7.5).alias("y"))
    result = describe_numeric(df, ["x", "y"], store)
    plans = [*stored, str(result._jdf.queryExecution().optimizedPlan())]
    # One scan for the counts of values, one for the moments.
    assert [p.count("Range (0, 1001") for p in plans] == [1, 1]
    got = {r["column_name"]: (r["p25"], r["p50"], r["p75"]) for r in result.collect()}
    assert got == {"x": (750.0, 1500.0, 2250.0), "y": (7.5, 7.5, 7.5)}


def test_numbers_are_parsed_without_translate(spark):
    # Made-up texts with signs, separators and spaces in odd places.
    texts = [" $1,2 ", "$ 7.005", "1 2", "1e3", "+,5", "-$3", "\t4", "٣", "2147483647.5", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    found = df.select(parse_amount("t").cast("string"), parse_count("t"), parse_whole_number("t"))
    assert [tuple(r) for r in found.collect()] == [
        ("12.00", None, None), ("7.01", None, None), (None, None, None), (None, None, None), ("5.00", 5, None),
        ("-3.00", None, None), (None, None, None), (None, None, None), ("2147483647.50", None, None), (None, None, None),
        (None, None, None)]
    assert "translate(" not in found._jdf.queryExecution().optimizedPlan().toString()
