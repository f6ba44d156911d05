"""Column expressions shared by every job.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact type used for money: enough integer digits for any single fill and
# six decimal places, as the price texts carry float noise such as
# 2.9000000000000057.
PRICE_TYPE = "decimal(20,6)"
# Prices on their way into a sum: up to 26 whole digits, so that none is lost for its length.
AMOUNT_TYPE = "decimal(32,6)"

# A plain decimal number: optional sign, digits, optional fraction.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_present(c: str | Column, text: bool = True) -> Column:
    """True when a value counts as given: non-null and, for text, not ''.

    White space alone counts as present, as does a non-numeric price.
    """
    c = col_(c)
    return (c.isNotNull() & (c != F.lit(""))) if text else c.isNotNull()


def all_present(fields: Sequence[tuple[str, bool]]) -> Column:
    """AND of :func:`is_present` over ``(name, is_text)`` pairs."""
    cond = F.lit(True)
    for name, text in fields:
        cond = cond & is_present(name, text)
    return cond


def missing_fields(fields: Sequence[tuple[str, bool]]) -> Column:
    """Names of the fields a row lacks, in declared order (empty when none)."""
    return F.array_compact(
        F.array(*[F.when(~is_present(name, text), F.lit(name)) for name, text in fields])
    )


def missing_from_map(m: Column, names: Sequence[str]) -> Column:
    """Like :func:`missing_fields` for a ``map<string,string>`` record.

    An absent key, a null value and '' all count as missing.
    """
    return F.array_compact(
        F.array(*[F.when(~is_present(m.getItem(n)), F.lit(n)) for n in names])
    )


def is_plain_decimal(text: str | Column) -> Column:
    """True when the text, trimmed of spaces, is a plain decimal number.

    'N/A', '12,50', '$15.00', 'NaN' and 'Infinity' are not; ' 12.5 ' and '0'
    are. Null text gives false.
    """
    t = F.trim(col_(text))
    return F.coalesce(t.rlike(PLAIN_DECIMAL), F.lit(False))


def parse_price(text: str | Column, kind: str = PRICE_TYPE) -> Column:
    """Exact decimal value of a price text, or null when it is not a number.

    The cast rounds half-up to six places; a number too large for the type
    also gives null.
    """
    t = F.trim(col_(text))
    return F.when(F.coalesce(t.rlike(PLAIN_DECIMAL), F.lit(False)), t.try_cast(kind))


def price_or_zero(text: str | Column) -> Column:
    """Price used by the metrics jobs: an unparsable price adds 0."""
    return F.coalesce(parse_price(text, AMOUNT_TYPE), F.lit(0).cast(AMOUNT_TYPE))


def round_money(value: Column, places: int) -> Column:
    """Round an exact decimal half-up and only then turn it into a double."""
    return F.round(value, places).cast("double")


def exact_mean(total: Column, count: Column, places: int = 2) -> Column:
    """``total / count`` rounded half-up, null when count is 0.

    A total that fits is read as ``decimal(30,6)``: its division keeps 14
    fractional digits, while that of a wider type rounds to six first. The
    result never depends on the order rows were summed in.
    """
    mean = lambda kind: round_money(F.try_divide(total.try_cast(kind), count.cast("decimal(20,0)")), places)
    return F.coalesce(mean("decimal(30,6)"), mean("decimal(38,6)"))


def parse_number(text: str | Column) -> Column:
    """A number in text form as a double, null when it is not a (finite) number."""
    value = F.trim(col_(text)).try_cast("double")
    return F.when(F.abs(value) < float("inf"), value)


def parse_timestamp(text: str | Column) -> Column:
    """ISO 8601 date-time text, no zone, as ``timestamp_ntz``; null if unparsable."""
    return F.trim(col_(text)).try_cast("timestamp_ntz")


def hours_between(later: Column, earlier: Column) -> Column:
    """Signed difference of two timestamps in hours, as a double."""
    micros = F.timestamp_diff("MICROSECOND", earlier, later)
    return micros.cast("double") / F.lit(3_600_000_000.0)


def null_if_empty(c: str | Column) -> Column:
    """Treat '' like null, as for a chain name in the ranking jobs."""
    c = col_(c)
    return F.when(c != F.lit(""), c)
