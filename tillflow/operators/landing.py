"""Landing files into raw store tables: column names and numeric columns."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions import lenient_number

# Numeric columns of the landing files and the type each is stored as.
NUMERIC_COLUMNS = {
    "item_price": "double",
    "option_price": "double",
    "item_quantity": "int",
    "option_quantity": "int",
}


def normalize_name(name: str) -> str:
    """Strip, lower-case, turn spaces into ``_`` and delete characters outside
    ``[0-9a-zA-Z_]``."""
    return re.sub(r"[^0-9a-zA-Z_]", "", name.strip().lower().replace(" ", "_"))


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column by :func:`normalize_name`; raises when two columns
    would end up with the same name."""
    names = [normalize_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for original, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {original!r} both normalize to {new!r}")
        seen[new] = original
    return df.toDF(*names)


def type_by_name(df: DataFrame, numeric: Mapping[str, str] = NUMERIC_COLUMNS) -> DataFrame:
    """Price and quantity columns (when present) become numbers, and the fraction of a
    quantity is cut off; every other column keeps its type."""
    return df.select(
        *[lenient_number(F.col(c).cast("string"), numeric[c]).alias(c) if c in numeric else F.col(c) for c in df.columns]
    )
