"""Relational source tables over JDBC: appends and parallel watermark-range reads.

The database evaluates every filter: the range bounds travel as SQL
predicates, one per Spark partition, and the upper bound is fixed with a
pushed-down aggregate before the copy starts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def sql_literal(value: str) -> str:
    """A SQL string literal, with embedded quotes doubled."""
    return "'" + value.replace("'", "''") + "'"


def jdbc_append(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    batch_size: int = 10_000,
) -> None:
    """Insert the rows of ``df`` into ``table`` without deduplication.

    Each Spark partition inserts in batches of ``batch_size`` rows inside
    one database transaction, so a failed task rolls back its partition.
    """
    props = {"batchsize": str(batch_size), "isolationLevel": "READ_COMMITTED", **(properties or {})}
    df.write.jdbc(url, table, mode="append", properties=props)


def jdbc_high_watermark(spark: SparkSession, url: str, table: str, column: str, properties: dict[str, str] | None = None):
    """The greatest ``column`` value, computed by the database; None for an empty table."""
    query = f"SELECT MAX({column}) AS hi FROM {table}"
    row = spark.read.jdbc(url, f"({query}) hw", properties=properties or {}).first()
    return None if row is None else row[0]


def range_predicates(column: str, lo: str, hi: str, split_points: Sequence[str] = ()) -> list[str]:
    """Disjoint predicates that together select ``lo < column <= hi``.

    ``split_points`` inside ``(lo, hi)`` cut the range; points outside it
    and repeats are ignored.  NULL never satisfies any predicate.
    """
    cuts = sorted({p for p in split_points if lo < p < hi})
    edges = [lo, *cuts, hi]
    return [
        f"{column} > {sql_literal(a)} AND {column} <= {sql_literal(b)}"
        for a, b in zip(edges[:-1], edges[1:])
    ]


def jdbc_range_scan(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    lo: str,
    hi: str,
    split_points: Sequence[str] = (),
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``lo < column <= hi`` in parallel, one disjoint range per partition.

    Spark cannot use a string column as ``partitionColumn``, so the ranges
    are passed as ``predicates``; the result equals a single read of the
    whole range.
    """
    return spark.read.jdbc(url, table, predicates=range_predicates(column, lo, hi, split_points), properties=properties or {})


def jdbc_truncate(spark: SparkSession, url: str, table: str, schema, properties: dict[str, str] | None = None) -> None:
    """Empty ``table`` but keep its definition (``TRUNCATE`` where the database supports it).

    Only for an explicit reset of the source: nothing in the extract calls it.
    """
    props = {"truncate": "true", **(properties or {})}
    spark.createDataFrame([], schema).write.jdbc(url, table, mode="overwrite", properties=props)
