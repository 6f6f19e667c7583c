"""Column expressions used across staging, keys and metrics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for a NULL field inside a surrogate key. Keys built by the
# star schema must equal those of existing consumers, so this literal is fixed.
NULL_KEY_MARKER = "_dbt_utils_surrogate_key_null_"

# The calendar dimension covers these days, both included.
CALENDAR_START = dt.date(2020, 1, 1)
CALENDAR_END = dt.date(2030, 12, 30)

# Date layouts accepted by staging: day first with one or two digits for day
# and month, and ISO year-month-day.
DAY_FIRST = "d/M/yyyy"
ISO_DATE = "yyyy-M-d"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def timestamp_literal(value: dt.datetime) -> Column:
    """A zone-less timestamp literal with exactly the wall-clock time of ``value``.

    Built from text, so neither the Python process's zone nor the session's
    can shift it, unlike a literal made from a naive ``datetime``.
    """
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing spaces; tabs, case and inner spaces stay."""
    return F.trim(_col(c))


def strict_cast(c: Column | str, data_type: str, what: str) -> Column:
    """Cast text to ``data_type``; NULL stays NULL and any other failure stops the job.

    ``try_cast`` plus ``raise_error`` behaves the same whether or not the
    session runs in ANSI mode, so a bad value can never turn into a silent NULL.
    """
    c = _col(c)
    parsed = c.try_cast(data_type)
    message = F.concat(F.lit(f"cannot read {what} from '"), c.cast("string"), F.lit("'"))
    return F.when(c.isNotNull() & parsed.isNull(), F.raise_error(message)).otherwise(parsed)


def whole_number(c: Column | str, what: str = "a whole number") -> Column:
    """Integer text to bigint, rounding half away from zero ('12.0' is 12, '2.5' is 3)."""
    return strict_cast(c, "decimal(38,0)", what).cast("long")


def money(c: Column | str, what: str = "an amount") -> Column:
    """Text or double to ``decimal(12,2)``, rounding half up from the decimal text.

    A double is converted through its shortest decimal form, so 1.005 becomes 1.01.
    """
    return strict_cast(c, "decimal(12,2)", what)


def parse_date(c: Column | str, formats: tuple[str, ...] = (DAY_FIRST,)) -> Column:
    """Trimmed text to a date, trying each layout in turn; no match gives NULL."""
    text = trim_spaces(c)
    return F.coalesce(*[F.try_to_date(text, fmt) for fmt in formats])


def surrogate_key(*cols: Column | str) -> Column:
    """32-hex-character MD5 of the fields as text joined by '-', NULL as a marker.

    The separator is not escaped: ('a-b', 'c') and ('a', 'b-c') share a key.
    """
    parts = [F.coalesce(_col(c).cast("string"), F.lit(NULL_KEY_MARKER)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def hash_text(c: Column | str) -> Column:
    """Lower-case hex MD5 of the text; NULL stays NULL."""
    return F.md5(_col(c).cast("string"))


def date_key(c: Column | str, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> Column:
    """The calendar key of a date: its surrogate key inside the calendar, else NULL."""
    d = _col(c).cast("date")
    inside = (d >= F.lit(start)) & (d <= F.lit(end))
    return F.when(inside, surrogate_key(F.date_format(d, "yyyy-MM-dd")))


def day_difference(end: Column | str, start: Column | str) -> Column:
    """Whole days from ``start`` to ``end``; NULL when either is NULL."""
    return F.datediff(_col(end), _col(start))


def flag(condition: Column) -> Column:
    """1 when the condition holds, else 0; a NULL condition gives 0."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def ratio(numerator: Column | str, denominator: Column | str, precision: int = 10, scale: int = 4) -> Column:
    """Quotient of two whole numbers as an exact decimal rounded half up.

    NULL on a zero or NULL divisor. Dividing as decimals keeps 18 fractional
    digits before the final rounding, unlike a detour through double.
    """
    n = _col(numerator).cast("decimal(20,0)")
    d = _col(denominator).cast("decimal(20,0)")
    return F.try_divide(n, d).cast(f"decimal({precision},{scale})")
