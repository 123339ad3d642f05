"""Column-level helpers. All are built-in Spark expressions, so they stay in
whole-stage code generation; none of them runs Python per row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MILLIS_PER_DAY = 86_400_000

#: Fixed-date market holidays: (month, day) of 1 January, 4 July and 25 December.
MARKET_HOLIDAYS = [(1, 1), (7, 4), (12, 25)]


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / MICROS_PER_DAY).cast("int"))


def date_of_epoch_millis(key: Column | str) -> Column:
    """UTC date of an epoch-milliseconds value given as text or number."""
    millis = col(key).try_cast("long")
    return F.date_from_unix_date(F.floor(millis / MILLIS_PER_DAY).cast("int"))


def strip_exchange(ticker: Column | str) -> Column:
    """Remove every literal '.US' from a ticker ('BUS.US' -> 'BUS')."""
    return F.replace(col(ticker), F.lit(".US"), F.lit(""))


#: Decimal numbers and infinities; a cast alone would also take type suffixes and hexadecimal.
NUMBER = r"(?i)^\s*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf(inity)?)\s*$"


def _number(text: Column | str) -> Column:
    return F.when(col(text).cast("string").rlike(NUMBER), col(text).try_cast("double"))


def finite_number(text: Column | str) -> Column:
    """Text read as a finite double, else NULL ('', 'None', '.', junk, NaN, infinities)."""
    value = _number(text)
    return F.when(F.isnan(value) | (F.abs(value) == float("inf")), F.lit(None).cast("double")).otherwise(value)


def number_or_null(text: Column | str) -> Column:
    """Text read as a double, NULL for junk and NaN (infinities are kept)."""
    value = _number(text)
    return F.when(F.isnan(value), F.lit(None).cast("double")).otherwise(value)


def strict_number(text: Column | str, type_: str = "double") -> Column:
    """Text cast to a number; under ANSI mode a value that is not a number fails the job."""
    return col(text).cast(type_)


def strict_iso_date(text: Column | str) -> Column:
    """Text parsed as yyyy-MM-dd, else NULL."""
    c = col(text)
    return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(c, "yyyy-MM-dd"))


def is_weekend(d: Column | str) -> Column:
    return F.dayofweek(col(d)).isin(1, 7)


def is_trading_day(d: Column | str) -> Column:
    """Weekdays other than the fixed-date holidays."""
    c = col(d)
    holiday = F.lit(False)
    for month, day in MARKET_HOLIDAYS:
        holiday = holiday | ((F.month(c) == month) & (F.dayofmonth(c) == day))
    return ~is_weekend(c) & ~holiday


def previous_trading_day(d: Column | str) -> Column:
    """The latest trading day strictly before ``d`` (never more than five days back)."""
    c = col(d)
    candidates = [F.date_sub(c, k) for k in range(1, 6)]
    return F.coalesce(*[F.when(is_trading_day(x), x) for x in candidates])


def week_after(run_date: Column | str) -> tuple[Column, Column]:
    """Monday and Friday of the week after ``run_date``'s week."""
    monday = F.to_date(F.date_trunc("week", col(run_date)))
    return F.date_add(monday, 7), F.date_add(monday, 11)


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, NULL when the denominator is 0 or NULL."""
    return F.when(denominator != 0, numerator / denominator)


def as_long(c: Column) -> Column:
    return c.cast("long")
