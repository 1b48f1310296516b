"""One description for every provider and every procedure code.

Service lines of one provider may disagree on its name, specialty or city, or
leave them out. Each would make a provider row of its own, and the fact build
refuses repeated providers. Reconciling sets each such column to the value most
of the provider's lines carry, and does the same for procedure codes.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimstar.functions import fold, parse_whole_number
from claimstar.operators.joins import MAX_BROADCAST_ROWS, join_lookup

PROVIDER_COLUMNS = ["last_name", "first_name", "credentials", "entity_code", "city", "state", "provider_type"]
PROCEDURE_COLUMNS = ["hcpcs_desc", "hcpcs_drug_ind"]


@dataclass
class Reconciled:
    """The service lines with one description per key, and a record of what was
    replaced: key_column, key, column_name, value, replacement, service_lines."""

    lines: DataFrame
    replacements: DataFrame


def most_frequent_values(values: DataFrame, *keys: str) -> DataFrame:
    """The most frequent non-NULL `value` per key, the largest of equally frequent
    ones in code-point order. values: the keys, value and n, how often it occurs."""
    top = F.max(F.struct("n", "value"))["value"]
    return values.where(F.col("value").isNotNull()).groupBy(*keys).agg(top.alias("replacement"))


@dataclass
class _Corrections:
    """What to set per key: lookup (_lookup_key and _new_<column>), the record of
    replacements, and the keys holding a large share of all lines."""

    lookup: DataFrame
    replacements: DataFrame
    hot_keys: Callable[[], DataFrame]


def _corrections(lines: DataFrame, key: Column, key_column: str, columns: list[str], store, hot_share: float) -> _Corrections:
    # Lines collapse to their distinct descriptions first, so a provider with a
    # third of all lines costs a few rows per task.
    described = store(lines.where(key.isNotNull()).groupBy(key.alias("_lookup_key"), *columns)
                      .agg(F.count(F.lit(1)).alias("n")), "descriptions")
    values = described.select("_lookup_key", "n", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns
    ]))).groupBy("_lookup_key", "column_name", "value").agg(F.sum("n").alias("n"))
    chosen = most_frequent_values(values, "_lookup_key", "column_name")
    replaced = store(values.join(chosen, ["_lookup_key", "column_name"]).where(
        ~F.col("value").eqNullSafe(F.col("replacement"))), "replacements")

    def hot_keys() -> DataFrame:
        total = described.agg(F.sum("n")).first()[0] or 0
        return (described.groupBy("_lookup_key").agg(F.sum("n").alias("n"))
                .where(F.col("n") > total * hot_share).select("_lookup_key"))

    # Only keys whose lines disagree are looked up, and only their disputed columns are set.
    return _Corrections(
        replaced.groupBy("_lookup_key").agg(*[
            F.max(F.when(F.col("column_name") == c, F.col("replacement"))).alias(f"_new_{c}") for c in columns]),
        replaced.select(F.lit(key_column).alias("key_column"), F.col("_lookup_key").cast("string").alias("key"), "column_name",
                        "value", "replacement", F.col("n").cast("long").alias("service_lines")),
        hot_keys)


def reconcile_service_lines(lines: DataFrame, store: Callable[..., DataFrame] = lambda df, name: df,
                            max_broadcast_rows: int = MAX_BROADCAST_ROWS, hot_share: float = 0.001) -> Reconciled:
    """Give every provider and procedure code one description across its lines.

    Values are compared exactly as written, each line counting once. Lines without
    a provider number or procedure code keep that part of their columns, and a
    column without any value stays NULL. A second run changes nothing.

    store: writes the distinct descriptions once, such as session.store_table.
    hot_share: keys above this share of all lines are joined by broadcast when
    those to be changed are too many to broadcast whole.
    """
    out, records = lines, []
    for key, name, columns in [(parse_whole_number("npi"), "npi", PROVIDER_COLUMNS),
                               (fold("hcpcs_code"), "hcpcs_code", PROCEDURE_COLUMNS)]:
        found = _corrections(lines, key, name, columns, store, hot_share)
        joined = join_lookup(out.withColumn("_key", key), "_key", found.lookup, max_broadcast_rows, found.hot_keys, how="left")
        # A replacement is never NULL, so NULL means that the key's lines agree.
        out = joined.select(*[F.coalesce(f"_new_{c}", c).alias(c) if c in columns else F.col(c) for c in lines.columns])
        records.append(found.replacements)
    return Reconciled(out, records[0].unionByName(records[1]))
