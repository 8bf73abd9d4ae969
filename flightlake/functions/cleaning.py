"""Typing of delivered text values as Spark column expressions.

Every function returns a ``Column`` so that typing stays inside whole-stage
code generation; nothing here runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightlake.schemas import DEC

# A plain decimal: optional sign, digits, optional fraction.  Words such as
# ``nan``, thousands commas and letters are rejected.
_NUMBER = r"[+-]?[0-9]+(\.[0-9]+)?"
PLAIN_DECIMAL = rf"^{_NUMBER}\z"
# A strict integer: optional sign and digits only (``1.0`` is rejected).
PLAIN_INTEGER = r"^[+-]?[0-9]+\z"
# Year-month-day with a four-digit year and one- or two-digit month and day.
YMD_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
# The strict folder date form: two-digit month and day.
STRICT_YMD_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_to_null(c) -> Column:
    """Empty text becomes NULL; nothing is trimmed."""
    c = _col(c)
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def is_plain_decimal(c) -> Column:
    """True when the text is a plain decimal; NULL input gives NULL."""
    return _col(c).rlike(PLAIN_DECIMAL)


def is_plain_integer(c) -> Column:
    return _col(c).rlike(PLAIN_INTEGER)


def to_decimal(c, dtype=DEC) -> Column:
    """Plain decimal text to a decimal, rounded half away from zero.

    Anything that is not a plain decimal becomes NULL; validation decides
    separately whether such a value rejects its file.
    """
    c = _col(c)
    return F.when(is_plain_decimal(c), c.try_cast(dtype))


def to_flag(c) -> Column:
    """A numeric flag: true when numerically 1, false for any other number."""
    c = _col(c)
    return F.when(is_plain_decimal(c), c.try_cast("decimal(38,10)") == F.lit(1))


def parse_ymd(c) -> Column:
    """Strict year-month-day date (``yyyy-M-d``); NULL when not a real date."""
    c = _col(c)
    return F.when(c.rlike(YMD_SHAPE), F.try_to_date(c, "yyyy-M-d"))


def parse_strict_ymd(c) -> Column:
    """Strict ``yyyy-mm-dd`` with two-digit month and day; NULL otherwise."""
    c = _col(c)
    return F.when(c.rlike(STRICT_YMD_SHAPE), F.try_to_date(c, "yyyy-MM-dd"))


def is_valid_ymd(c) -> Column:
    """True when the text is a real date in year-month-day form; false for NULL."""
    return F.coalesce(parse_ymd(c).isNotNull(), F.lit(False))


# Unit separator: never part of a plain decimal, so it can join several values.
_SEP = "\u001f"
_ALL_PLAIN = rf"^({_NUMBER})({_SEP}({_NUMBER}))*\z"


def all_plain_decimals(cols: list[str]) -> Column:
    """True when every non-NULL value among ``cols`` is a plain decimal.

    The values are joined (``concat_ws`` skips NULLs) and matched by one
    regular expression, which keeps the generated code small; a value holding
    the separator is itself not a plain decimal, so joining cannot hide one.
    """
    joined = F.concat_ws(_SEP, *[empty_to_null(c) for c in cols])
    return (joined == F.lit("")) | joined.rlike(_ALL_PLAIN)


def is_bad_decimal(c) -> Column:
    """True for a value that is not NULL (or empty) and not a plain decimal."""
    c = empty_to_null(c)
    return c.isNotNull() & ~F.coalesce(is_plain_decimal(c), F.lit(False))
