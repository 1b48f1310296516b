"""Money and count parsing, weighted totals, rates and display formats.

Amounts arrive as text such as ``$1,234.56`` and counts as ``1,234`` or
``10.495``. Parsing accepts only an optionally signed decimal number once the
thousands separators (and ``$`` for money) are removed and surrounding spaces
ignored; anything else becomes NULL instead of failing the job.

Money stays exact in decimals. Rates are ratios of exact totals, computed in
double precision and rounded half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimstar.functions.text import col
from claimstar.schemas import MONEY

# Text is a number when it holds only number signs, spaces and separators and,
# without the separators, parses: that is an optionally signed decimal number
# (digits with at most one point). This rejects exponents and other symbols; the
# parser ignores surrounding spaces and rejects inner ones and misplaced signs
# and points. One search for a foreign character is much cheaper than translate.


def _only(c: Column, chars: str) -> Column:
    return ~c.rlike(f"[^0-9{chars} +-]")


def _without(c: Column, separators: str) -> Column:
    for sign in separators:
        c = F.replace(c, F.lit(sign), F.lit(""))
    return c


def _strictly(raw: Column, parsed: Column, what: str) -> Column:
    """`parsed`, but fail the job on text that is present and does not parse."""
    message = F.concat(F.lit(f"not {what}: '"), raw, F.lit("'"))
    return F.when(raw.isNotNull() & parsed.isNull(), F.raise_error(message)).otherwise(parsed)


def parse_amount(c: Column | str, strict: bool = False) -> Column:
    """Money text to decimal(12,2), rounded half away from zero to cents.

    NULL for text that is not a number and for amounts beyond decimal(12,2);
    with `strict`, such text (empty included) fails the job instead.
    """
    parsed = F.when(_only(col(c), "$,."), _without(col(c), "$,").try_cast(MONEY))
    return _strictly(col(c), parsed, "an amount") if strict else parsed


def parse_count(c: Column | str, strict: bool = False) -> Column:
    """Count text to int: rounded half away from zero to two decimals, then to
    a whole number, so ``10.495`` gives 10.50 and then 11.

    NULL for text that is not a number and for results outside the int range;
    with `strict`, such text (empty included) fails the job instead.
    """
    s = _without(col(c), ",")
    # Only text with a point needs rounding.
    rounded = F.round(s.try_cast("decimal(38,2)"), 0).try_cast("int")
    parsed = F.when(_only(col(c), ",."), F.when(F.contains(s, F.lit(".")), rounded).otherwise(s.try_cast("int")))
    return _strictly(col(c), parsed, "a count") if strict else parsed


def parse_whole_number(c: Column | str) -> Column:
    """Identifier text such as an NPI to bigint; surrounding spaces ignored,
    NULL when the text is not a whole number."""
    return F.when(_only(col(c), ""), col(c).try_cast("bigint"))


def weighted(amount: Column | str, services: Column | str = "total_services") -> Column:
    """Dollar total of a line: the per-service amount times the services.

    NULL when either factor is NULL, so sums skip such lines.
    """
    return col(amount) * col(services)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as a double; NULL when either is NULL or the
    denominator is zero."""
    return F.try_divide(col(numerator).cast("double"), col(denominator).cast("double"))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Percentage of two amounts in whole cents, rounded half away from zero to
    one decimal; NULL when either is NULL or the denominator is zero.

    Whole-number division keeps exact halves exact: 45 of 10,000 gives 0.5.
    """
    over, under = ((F.abs(col(c).cast("decimal(30,2)")) * 100).cast("decimal(32,0)") for c in (numerator, denominator))
    tenths = F.call_function("div", over * 2000 + under, F.nullif(under * 2, F.lit(0)))
    sign = F.when((col(numerator) < 0) != (col(denominator) < 0), -1).otherwise(1)
    return sign * tenths / 10 + F.lit(0.0)


def dollars_text(total: Column | str) -> Column:
    """'$' and the total rounded half away from zero to whole dollars, with
    thousands separators: 1234.50 gives '$1,235'. NULL stays NULL."""
    return F.concat(F.lit("$"), F.format_number(F.round(col(total), 0), 0))


def percent_text(pct: Column | str) -> Column:
    """A one-decimal percentage followed by '%', such as '7.5%'; NULL stays NULL."""
    p = col(pct)
    return F.when(p.isNotNull(), F.format_string("%.1f%%", p))
