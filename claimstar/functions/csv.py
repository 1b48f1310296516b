"""Fields of single comma-separated lines, as column expressions.

A field that begins with '"' is quoted: inside it '""' is a quote sign, and the
first other '"' directly before a comma or the line's end closes it; if none
does, it runs to the line's end. In other fields a quote sign is plain text.

A line is cut at its commas, and the pieces are read in order. A piece closes the
quoted field it lies in if it ends in an odd number of quote signs, as pairs of
them stand for one sign of the text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimstar.functions.text import col


def _closes(text: Column) -> Column:
    """Whether text inside a quoted field ends with the sign that closes it."""
    return (F.length(text) - F.length(F.rtrim(text, F.lit('"')))) % 2 == 1


def _stays_open(piece: Column, inside: Column) -> Column:
    """Whether a quoted field goes on after this piece."""
    return F.when(inside, ~_closes(piece)).otherwise(piece.startswith('"') & ~_closes(F.substr(piece, F.lit(2))))


def open_after(line: Column | str, inside: bool) -> Column:
    """Whether a quoted field is open after a line, given whether one was before it."""
    read = F.aggregate(F.split(col(line), ","), F.lit(inside), lambda open_, piece: _stays_open(piece, open_))
    return F.when(F.contains(col(line), F.lit('"')), read).otherwise(inside)


def count_fields(line: Column | str) -> Column:
    """Number of fields of a line; '' has one, NULL gives NULL."""
    start = F.struct(F.lit(0).alias("fields"), F.lit(False).alias("inside"))
    return F.aggregate(F.split(col(line), ","), start, lambda seen, piece: F.struct(
        (seen["fields"] + F.when(seen["inside"], 0).otherwise(1)).alias("fields"),
        _stays_open(piece, seen["inside"]).alias("inside"),
    ), lambda seen: seen["fields"])


def split_fields(line: Column | str) -> Column:
    r"""The fields' values as an array: quoted fields without their signs and with
    '""' read as '"', an unquoted \N as NULL, all else as written."""
    start = F.struct(F.array().cast("array<string>").alias("done"), F.lit(None).cast("string").alias("open"))

    def read(seen: Column, piece: Column) -> Column:
        inside = seen["open"].isNotNull()
        text = F.when(inside, F.concat(seen["open"], F.lit(","), piece)).otherwise(piece)
        goes_on = _stays_open(piece, inside)
        return F.struct(
            F.when(goes_on, seen["done"]).otherwise(F.array_append(seen["done"], text)).alias("done"),
            F.when(goes_on, text).alias("open"),
        )

    def value(text: Column) -> Column:
        inner = F.substr(text, F.lit(2))
        inner = F.when(_closes(inner), F.left(inner, F.length(inner) - 1)).otherwise(inner)
        return F.when(text.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).when(text != "\\N", text)

    return F.aggregate(F.split(col(line), ","), start, read, lambda seen: F.transform(
        F.when(seen["open"].isNull(), seen["done"]).otherwise(F.array_append(seen["done"], seen["open"])), value))
