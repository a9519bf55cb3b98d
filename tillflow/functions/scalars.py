"""One-row facts of a plan (a latest date, a median, histogram bounds) as
typed literals.

A fact is computed once, by one small job over its input, and embedded in
later plans as a constant.  Left as a scalar subquery it would be planned
once per place it is used, and every copy would re-run its whole input.
Only the single value travels to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def literal(value, data_type) -> Column:
    """``value`` as a literal of ``data_type`` (NULL stays a typed NULL)."""
    return F.lit(value).cast(data_type)


def fact(df: DataFrame) -> Column:
    """The single value of a one-column result of at most one row (a global
    aggregate, or a percentile of a table that may be empty), as a literal;
    no row gives a typed NULL."""
    rows = df.limit(2).collect()
    if len(rows) > 1:
        raise ValueError(f"expected at most one row, got {len(rows)}")
    field = df.schema.fields[0]
    return literal(rows[0][0] if rows else None, field.dataType)


def facts(df: DataFrame) -> dict[str, Column]:
    """Every column of a result of at most one row, as named literals (typed
    NULLs when there is no row)."""
    rows = df.limit(2).collect()
    if len(rows) > 1:
        raise ValueError(f"expected at most one row, got {len(rows)}")
    row = rows[0].asDict() if rows else {}
    return {f.name: literal(row.get(f.name), f.dataType).alias(f.name) for f in df.schema.fields}
