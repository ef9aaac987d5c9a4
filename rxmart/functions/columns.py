"""Column expressions shared by every table build.

All functions take and return ``Column`` objects and use only built-in Spark
expressions, so they stay inside whole-stage code generation and never raise
on dirty text under ANSI mode (every cast and division uses a ``try_`` form).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, DecimalType, IntegerType, StringType

__all__ = [
    "PRICE",
    "RATIO",
    "CENTS",
    "FRACTION",
    "MONTH_NAMES",
    "col_of",
    "parse_decimal",
    "cut_text",
    "parse_period",
    "quarter_label",
    "quarter_index",
    "quarter_start",
    "quarter_label_to_index",
    "quarter_label_to_start",
    "parse_effect_date",
    "unit_price",
    "derived_asp",
    "listed_asp",
    "price_change",
    "safe_ratio",
    "drug_label_live",
    "drug_label_legacy",
    "last_price_change",
    "na_text",
    "from_na_text",
    "round_to",
    "availability_flag",
    "valid_month_label",
    "exact_mean",
]

PRICE = DecimalType(18, 4)
"""Prices, units and per-unit prices are stored at 4 decimal places."""
RATIO = DecimalType(10, 4)
"""Ratios and percent changes; a value of 1,000,000 or more does not fit."""
CENTS = DecimalType(18, 2)
"""History measures and series prices are kept to the cent."""
FRACTION = DecimalType(18, 8)
"""Legacy fractional change."""

# English month names, January first; a label may use any prefix of three or
# more letters, in any case.
MONTH_NAMES = (
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
)

# The feed misspells February in some files.
_MISSPELT_FEBRUARY = "feburary"

# Plain decimal text: optional sign, digits, optional fraction; nothing else.
_PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# Month label: a word, a dot or hyphen, a four-digit year.
_MONTH_LABEL = r"^([A-Za-z]+)[.-]([0-9]{4})\z"
# Effective date text: month/day/year, one or two digit month and day,
# two or four digit year; there is no year 0000.
_EFFECT_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/(?!0000)([0-9]{2}|[0-9]{4})\z"
# Quarter label such as Q42024.
_QUARTER_LABEL = r"^Q([1-4])([0-9]{4})\z"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(text: Column | str, dtype: DecimalType = PRICE) -> Column:
    """Plain decimal text as ``dtype`` (rounded half away from zero), else null.

    Commas, currency symbols, spaces, ``N/A`` and other junk give null instead
    of a numeric prefix or an error; a value that overflows gives null.
    """
    t = col_of(text)
    return F.when(t.rlike(_PLAIN_DECIMAL), t.try_cast(dtype))


def cut_text(text: Column | str, width: int) -> Column:
    """Text cut to ``width`` characters, as a fixed-width column stores it."""
    return F.substring(col_of(text), 1, width)


def valid_month_label(code: Column | str, month_year: Column | str) -> Column:
    """The feed's row filter: a code, and a dotted month label of 8+ bytes.

    The comparison is on the raw text; header rows fail because their label is
    the column name itself.
    """
    m = col_of(month_year)
    return (
        col_of(code).isNotNull()
        & m.isNotNull()
        & (m != F.lit("month_year"))
        & m.contains(".")
        & (F.octet_length(m) >= 8)
    )


def _month_prefixes() -> dict[str, int]:
    """Every accepted month word (a prefix of three or more letters) and its number."""
    return {full[:k]: number for number, full in enumerate(MONTH_NAMES, start=1) for k in range(3, len(full) + 1)}


def parse_period(month_year: Column | str) -> Column:
    """First day of the labelled month, or null when the label does not parse.

    Accepts a full English month name or a prefix of three or more letters, in
    any case, then ``.`` or ``-``, then a four-digit year. Surrounding white
    space is ignored and the misspelling ``Feburary`` is read as February.
    The month word is looked up in a constant map, one probe per row.
    """
    label = F.lower(F.trim(col_of(month_year), F.lit(" \t\n\r\f\v")))
    label = F.replace(label, F.lit(_MISSPELT_FEBRUARY), F.lit("february"))
    parts = F.split(label, "[.-]")
    words = F.create_map(*[x for k, v in _month_prefixes().items() for x in (F.lit(k), F.lit(v))])
    month = F.try_element_at(words, F.try_element_at(parts, F.lit(1)))
    year = F.try_element_at(parts, F.lit(2)).try_cast(IntegerType())
    ok = label.rlike(_MONTH_LABEL) & month.isNotNull() & (year >= 1)
    return F.when(ok, F.make_date(year, month, F.lit(1)))


def quarter_label(period: Column | str) -> Column:
    """``Q<n><yyyy>`` of a date, e.g. ``Q42024``; null for a null date."""
    d = col_of(period)
    return F.concat(F.lit("Q"), F.quarter(d).cast(StringType()), F.lpad(F.year(d).cast(StringType()), 4, "0"))


def quarter_index(period: Column | str) -> Column:
    """Chronological quarter key ``year * 4 + quarter - 1``."""
    d = col_of(period)
    return (F.year(d) * 4 + F.quarter(d) - 1).cast(IntegerType())


def quarter_start(period: Column | str) -> Column:
    return F.trunc(col_of(period), "quarter")


def quarter_label_to_index(label: Column | str) -> Column:
    """Quarter key of a ``Q<n><yyyy>`` label, null when it does not match."""
    q = col_of(label)
    ok = q.rlike(_QUARTER_LABEL)
    n = F.regexp_extract(q, _QUARTER_LABEL, 1).try_cast(IntegerType())
    y = F.regexp_extract(q, _QUARTER_LABEL, 2).try_cast(IntegerType())
    return F.when(ok, (y * 4 + n - 1).cast(IntegerType()))


def quarter_label_to_start(label: Column | str) -> Column:
    q = col_of(label)
    ok = q.rlike(_QUARTER_LABEL)
    n = F.regexp_extract(q, _QUARTER_LABEL, 1).try_cast(IntegerType())
    y = F.regexp_extract(q, _QUARTER_LABEL, 2).try_cast(IntegerType())
    return F.when(ok & (y >= 1), F.make_date(y, (n - 1) * 3 + 1, F.lit(1)))


def parse_effect_date(text: Column | str) -> Column:
    """Parse ``M/d/yy`` or ``M/d/yyyy`` text; impossible dates give null.

    A two-digit year 70-99 means 1970-1999 and 00-69 means 2000-2069. The
    text is put in the order of a date literal, which is short to compile: the
    JVM interprets a typing pass whose code is too long, at half the speed.
    """
    t = col_of(text)
    parts = F.split(t, "/")
    year = F.get(parts, F.lit(2))
    century = F.when(F.length(year) == 4, "").when(year >= "70", "19").otherwise("20")
    date = F.concat(century, year, F.lit("-"), F.get(parts, F.lit(0)), F.lit("-"), F.get(parts, F.lit(1)))
    return F.when(t.rlike(_EFFECT_DATE), date.try_cast("date"))


def round_to(value: Column, dtype: DecimalType) -> Column:
    """Round once, half away from zero, to ``dtype``; overflow gives null."""
    return value.try_cast(dtype)


def unit_price(package_price: Column | str, units: Column | str) -> Column:
    """Package price per billing unit at 4 dp; null on a null side or 0 units."""
    return round_to(F.try_divide(col_of(package_price), col_of(units)), PRICE)


def derived_asp(override: Column | str, payment_limit: Column | str) -> Column:
    """Nonzero override, else nonzero payment limit / 1.06, rounded to 4 dp."""
    o = col_of(override)
    lim = col_of(payment_limit)
    per_limit = F.try_divide(lim, F.lit(Decimal("1.06")))
    return round_to(
        F.when(o.isNotNull() & (o != 0), o).when(lim.isNotNull() & (lim != 0), per_limit),
        PRICE,
    )


def listed_asp(override: Column | str, asp: Column | str) -> Column:
    """Nonzero override, else the feed's own ASP, zero and null kept."""
    o = col_of(override)
    return F.when(o.isNotNull() & (o != 0), o).otherwise(col_of(asp)).cast(PRICE)


def price_change(current: Column | str, previous: Column | str, percent: bool = True,
                 dtype: DecimalType = RATIO) -> Column:
    """``(current - previous) / previous``, times 100 when ``percent``.

    Null when either price is null or the previous price is 0; rounded once to
    ``dtype`` and null when it does not fit.
    """
    cur = col_of(current)
    prev = col_of(previous)
    frac = F.try_divide(cur - prev, prev)
    return round_to(frac * F.lit(100) if percent else frac, dtype)


def safe_ratio(numerator: Column | str, denominator: Column | str, dtype: DecimalType = RATIO) -> Column:
    """Ratio rounded once to ``dtype``; null on a null side, a zero divisor or overflow."""
    return round_to(F.try_divide(col_of(numerator), col_of(denominator)), dtype)


def drug_label_live(code: Column | str, name: Column | str) -> Column:
    """``Name (CODE)``; null when the name is null."""
    return F.concat(col_of(name), F.lit(" ("), col_of(code), F.lit(")"))


def drug_label_legacy(code: Column | str, name: Column | str) -> Column:
    """``CODE - Name``; null when the name is null."""
    return F.concat(col_of(code), F.lit(" - "), col_of(name))


def last_price_change(wac_date: Column | str, awp_date: Column | str) -> Column:
    """The later of two parsed dates, a missing one read as 1900-01-01."""
    no_change = F.make_date(F.lit(1900), F.lit(1), F.lit(1))
    return F.greatest(F.coalesce(col_of(wac_date), no_change), F.coalesce(col_of(awp_date), no_change))


def na_text(measure: Column | str) -> Column:
    """A measure rounded once to 2 dp as text such as ``10.38``, or ``NA``."""
    return F.coalesce(round_to(col_of(measure), CENTS).cast(StringType()), F.lit("NA"))


def from_na_text(text: Column | str, dtype: DecimalType = CENTS) -> Column:
    """Inverse of :func:`na_text`: ``NA``, null and junk give null."""
    return parse_decimal(text, dtype)


def availability_flag(value: Column | str) -> Column:
    return col_of(value).isNotNull().cast(ByteType())


def exact_mean(total: Column, count: Column) -> Column:
    """Mean of a decimal sum and a count, kept at 10 dp for one final rounding.

    ``avg`` on decimals keeps only four extra digits, which can round a mean
    the wrong way when it is rounded again to cents.
    """
    return F.try_divide(total.cast(DecimalType(38, 10)), count.cast(DecimalType(20, 0)))
