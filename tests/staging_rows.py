"""Staging rows for the tests, made up from a few given columns."""

from __future__ import annotations

from claimstar.schemas import SERVICE_LINE_COLUMNS, STAGING_HOSPITALS, STAGING_MEDICARE

LINE_DEFAULTS = {c: "" for c in SERVICE_LINE_COLUMNS}
LINE_DEFAULTS.update({
    "state": "IL", "country": "US", "medicare_participating": "Y", "hcpcs_drug_ind": "N",
    "total_beneficiaries": "10", "avg_standardized_amount": "$1.00",
})


def make_lines(spark, rows: list[dict]):
    """Staging service lines from partial rows; unspecified columns take defaults."""
    full = [tuple({**LINE_DEFAULTS, **r}[c] for c in SERVICE_LINE_COLUMNS) for r in rows]
    return spark.createDataFrame(full, STAGING_MEDICARE)


def make_actions(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, STAGING_HOSPITALS)
