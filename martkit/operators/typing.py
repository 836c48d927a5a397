"""Typed mapping of delivered string columns onto a target schema, by column name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.functions.columns import parse_integer

_BITS = {"bigint": 64, "long": 64, "int": 32, "integer": 32}


class TypedMappingError(ValueError):
    """A strict mapping met a value that does not convert."""


def typed_mapping(df: DataFrame, mappings: Sequence[tuple[str, str, str]], on_error: str = "fail") -> DataFrame:
    """Select ``(source, target, type)`` columns, converting text to ``bigint``/``int``.

    Conversion is exact: blanks around the digits are trimmed and a sign is
    allowed, but ``1.5`` is never truncated to 1.  With ``on_error='fail'``
    any non-NULL value that does not convert raises before a row is
    returned (checked with one distributed count); with ``on_error='null'``
    it becomes NULL.  String targets pass through unchanged.
    """
    if on_error not in ("fail", "null"):
        raise ValueError("on_error must be 'fail' or 'null'")
    cols, bad = [], F.lit(False)
    for src, dst, typ in mappings:
        if typ.lower() in _BITS:
            value = parse_integer(src, _BITS[typ.lower()])
            bad = bad | (F.col(src).isNotNull() & value.isNull())
            cols.append(value.alias(dst))
        elif typ.lower() == "string":
            cols.append(F.col(src).cast("string").alias(dst))
        else:
            raise ValueError(f"unsupported target type {typ!r}")
    if on_error == "fail":
        failed = df.where(bad).limit(1).collect()
        if failed:
            raise TypedMappingError(f"row does not convert: {failed[0].asDict()}")
    return df.select(*cols)
