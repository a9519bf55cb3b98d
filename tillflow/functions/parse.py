"""Lenient-but-strict parsing of landed text into typed columns.

The till export is all text. Each parser here accepts exactly one written
form and maps everything else to NULL, so dirty values never raise under
ANSI mode and never get silently reinterpreted (``2.0`` is not an integer,
``$12.50`` is not a price, ``01/12/2024 13:59`` is not an ISO time).

Every function takes and returns a Column and stays a JVM-side expression,
so the parsing runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Characters removed from both ends of every landed text value.
WHITESPACE = " \t\n\r\f\u000b"

# A plain signed decimal number: digits with an optional fraction, no currency
# sign, no thousands separator, no exponent.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# Any number as text: like a plain decimal, with an optional exponent.
NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# A plain signed integer.
PLAIN_INTEGER = r"^[+-]?[0-9]+$"

# An ISO-8601 date-time: date, T or space, hours, minutes and seconds
# with an optional fraction, and an optional Z or numeric offset.
ISO_DATETIME = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}"
    r":[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$"
)

# The zone suffix of an ISO-8601 date-time.
ISO_ZONE_SUFFIX = r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)$"

# A calendar date written as yyyy-MM-dd.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Trim white space from both ends; empty text becomes NULL.

    Most text begins and ends with a visible character (``!`` is the first of them), which is
    much faster to see than to trim.
    """
    c = _col(c)
    t = F.btrim(c, F.lit(WHITESPACE))
    return F.when((c >= "!") & (F.substring(c, -1, 1) >= "!"), c).when(t != "", t)


def blank_as_null(c: Column | str) -> Column:
    """Keep text exactly as stored, except that empty text becomes NULL."""
    c = _col(c)
    return F.when(c != "", c)


def plain_decimal(c: Column | str, precision: int = 10, scale: int = 2) -> Column:
    """Trimmed text as decimal(precision, scale) when it is a plain signed
    decimal number that fits, else NULL."""
    t = clean_text(c)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast(DecimalType(precision, scale)))


def plain_int(c: Column | str) -> Column:
    """Trimmed text as int when it is a plain signed integer that fits, else NULL."""
    t = clean_text(c)
    return F.when(t.rlike(PLAIN_INTEGER), t.try_cast("int"))


def lenient_number(c: Column | str, to: str = "double") -> Column:
    """Any text a number parser accepts (``2.0``, `` 7 ``, ``1e3``) as ``to``;
    junk, NaN and empty text become NULL.  Integers are truncated from the
    parsed double, so ``2.0`` gives 2."""
    t = clean_text(c)
    d = F.when(t.rlike(NUMBER), t.try_cast("double"))
    return d if to == "double" else d.try_cast(to)


def text_boolean(c: Column | str) -> Column:
    """``true`` / ``false`` in any case and with any padding; anything else is NULL
    (so ``1`` and ``0`` are NULL)."""
    t = F.lower(clean_text(c))
    return F.when(t == "true", F.lit(True)).when(t == "false", F.lit(False))


def flag_true(c: Column | str) -> Column:
    """True exactly when the trimmed, lower-cased text is ``true``; anything else,
    NULL included, is false."""
    return F.coalesce(F.lower(clean_text(c)) == "true", F.lit(False))


def iso_timestamp(c: Column | str) -> Column:
    """Trimmed text read as an ISO-8601 date-time, else NULL.

    A time without a zone is UTC: ``Z`` is appended before the cast, so the
    result does not depend on the session time zone.  Impossible dates such
    as ``0000-00-00 00:00:00`` are NULL.
    """
    t = clean_text(c)
    # Date and time alone take 19 characters, so most texts need no search for a zone.
    zoned = F.when((F.length(t) > 19) & t.rlike(ISO_ZONE_SUFFIX), t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(ISO_DATETIME), zoned.try_cast("timestamp"))


def iso_date(c: Column | str) -> Column:
    """Trimmed text read strictly as ``yyyy-MM-dd``, else NULL."""
    t = clean_text(c)
    return F.when(t.rlike(ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))
