"""Exact money arithmetic.

Gold money is ``decimal(31,2)``; sums stay decimal end to end and are cast
back to that type, so totals are exact to the cent at any volume.  Means and
ratios that feed charts are doubles, as the dashboards use them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(31, 2)
_WIDE_INT = DecimalType(38, 0)


def money(c: Column) -> Column:
    """Round half away from zero to cents and type as gold money."""
    return F.round(c, 2).cast(MONEY)


def money_sum(c: Column | str) -> Column:
    """Exact sum of a money column, typed as gold money (NULL over no rows)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.sum(c).cast(MONEY)


def money_total(c: Column | str) -> Column:
    """Exact sum of a money column, 0.00 over no rows or only NULLs."""
    return F.coalesce(money_sum(c), F.lit(0).cast(MONEY))


def divide_to_cents(amount: Column, count: Column) -> Column:
    """``amount / count`` rounded half away from zero to cents; NULL when
    ``count`` is 0 or NULL.

    Done in whole cents with integer arithmetic, so no intermediate decimal
    scale can round a value that sits just below a half cent up to it:
    ``q = (2|c| + n) div 2n`` with the sign of ``c`` restored.
    """
    cents = (amount * 100).cast(_WIDE_INT)
    n = count.cast(_WIDE_INT)
    numerator = F.abs(cents) * 2 + n
    denominator = n * 2
    quotient = ((numerator - F.pmod(numerator, denominator)) / denominator).cast(_WIDE_INT)
    signed = F.when(cents < 0, -quotient).otherwise(quotient)
    return F.when(count != 0, (signed / 100).cast(MONEY))
