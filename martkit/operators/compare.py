"""Multiset comparison of two DataFrames without moving their rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _digest(df: DataFrame, columns: list[str]) -> tuple:
    """Row count and the sums of two independent 64-bit hashes of every row; the order of rows doesn't matter."""
    # Hashes pass over NULL, so each row also says which columns hold one.
    row = [*[F.col(c).isNull() for c in columns], *columns]
    sums = [F.sum(F.xxhash64(F.lit(salt), *row).cast("decimal(20,0)")) for salt in (1, 2)]
    return tuple(df.agg(F.count(F.lit(1)), *sums).first())


def multiset_differs(a: DataFrame, b: DataFrame) -> bool:
    """True when ``a`` and ``b`` differ as multisets of rows (NULL equal to NULL).

    Only a digest of each table is compared, so nothing is shuffled whatever
    the tables' size; two different tables share one with a chance of about 2^-128.
    """
    cols = a.columns
    if sorted(cols) != sorted(b.columns):
        return True
    return _digest(a, cols) != _digest(b, cols)
