"""Column expressions: pure, JVM-side building blocks for the operators."""

from martkit.functions.columns import (
    calendar_date,
    model_category,
    parse_integer,
    ratio,
    split_prefix,
)
from martkit.functions.csv import csv_fields, unquote

__all__ = [
    "calendar_date",
    "csv_fields",
    "model_category",
    "parse_integer",
    "ratio",
    "split_prefix",
    "unquote",
]
