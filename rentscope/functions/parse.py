"""Parsing raw snapshot values into typed columns.

All casts are lenient (``try_cast``/``try_to_date``): a malformed value
becomes null instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Quarter label -> season name, as used by the calendar and the models.
QUARTER_SEASONS = (
    ("Q1", "Early Spring"),
    ("Q2", "Early Summer"),
    ("Q3", "Early Autumn"),
    ("Q4", "Early Winter"),
)

# Seasons in the order they are offered to searchers.
SEASON_ORDER = ("Early Spring", "Early Summer", "Early Autumn", "Early Winter")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_price(c: Column | str) -> Column:
    """'$1,250.00' -> 1250.0: drop every '$' and ',' and read a decimal number.

    Null if anything else is left, such as the suffix of '$10d' or 'NaN'.
    """
    rest = F.trim(F.translate(_col(c), "$,", ""))
    return F.when(rest.rlike(r"^[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?$"), _try_double(rest))


def _try_double(c: Column) -> Column:
    return c.try_cast("double")


def parse_bathrooms(c: Column | str) -> Column:
    """First run of ASCII digits as a double: '1.5 baths' -> 1, 'Half-bath'
    -> null."""
    return _try_double(F.regexp_extract(_col(c), r"[0-9]+", 0))


def season_of(quarter: Column | str) -> Column:
    """Q1..Q4 -> season name; anything else (case and spaces matter) -> null."""
    q = _col(quarter)
    out = None
    for label, season in QUARTER_SEASONS:
        out = F.when(q == label, season) if out is None else out.when(q == label, season)
    return out


def period_key(quarter: Column | str, year: Column | str) -> Column:
    """'Q1' and 24 -> 'Q1_24'; a null part is skipped, both null give ''."""
    return F.concat_ws("_", _col(quarter), _col(year).cast("string"))


def parse_date(c: Column | str, fmt: str = "yyyy-MM-dd") -> Column:
    """Calendar date in ``fmt``; invalid dates (2023-02-31) give null."""
    return F.try_to_date(_col(c), fmt)


def fill_unknown(c: Column | str, value: str = "unknown") -> Column:
    return F.coalesce(_col(c), F.lit(value))


def flag_missing(c: Column | str) -> Column:
    """1 when the value is null, else 0."""
    return _col(c).isNull().cast("int")


def encode_superhost(c: Column | str) -> Column:
    """'f' 0, 't' 1, 'unknown' 2, anything else null."""
    x = _col(c)
    return (
        F.when(x == "f", 0).when(x == "t", 1).when(x == "unknown", 2)
    ).cast("int")


def encode_tf(c: Column | str) -> Column:
    """'t' 1, 'f' 0, anything else null."""
    x = _col(c)
    return F.when(x == "t", 1).when(x == "f", 0).cast("int")
