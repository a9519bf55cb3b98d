"""Column expressions shared by every operator: parsing, money and names."""

from tillflow.functions.money import (
    MONEY,
    divide_to_cents,
    money,
    money_sum,
    money_total,
)
from tillflow.functions.parse import (
    blank_as_null,
    clean_text,
    flag_true,
    iso_date,
    iso_timestamp,
    lenient_number,
    plain_decimal,
    plain_int,
    text_boolean,
    utc_date,
)

__all__ = [
    "MONEY",
    "blank_as_null",
    "clean_text",
    "divide_to_cents",
    "flag_true",
    "iso_date",
    "iso_timestamp",
    "lenient_number",
    "money",
    "money_sum",
    "money_total",
    "plain_decimal",
    "plain_int",
    "text_boolean",
    "utc_date",
]
