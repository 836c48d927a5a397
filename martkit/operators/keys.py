"""Dense, repeatable numbering without sending all rows to one task.

A global ``row_number()`` window moves every row into a single partition.
Instead the rows are range-partitioned on the sort key, sorted inside each
partition and saved with a checkpoint, so the partition boundaries cannot
change between passes.  Each row's position then comes from the sizes of
the partitions before it plus its place inside its own partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.session import shared_dir

_POS = "__pos"
_PID = "__pid"
_FIRST = "__first"
_COUNT = "__n"
_BEFORE = "__before"

# Bits of monotonically_increasing_id() that hold the row index inside a partition.
_ROW_BITS = 33


def dense_ordinal(
    df: DataFrame,
    order: Sequence[Column],
    name: str,
    partition_by: Sequence[str] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Number the rows 1, 2, 3, ... in ``order`` within each ``partition_by`` group.

    Rows must be distinct on ``partition_by`` plus the ``order`` columns, so the
    numbering is fixed.  Groups of any size spread over many range
    partitions, saved once with a reliable checkpoint in the session's
    checkpoint folder; no task ever holds more than its own range.
    """
    return _dense_ordinal_ranged(df, order, name, partition_by, num_partitions)


def _dense_ordinal_ranged(
    df: DataFrame,
    order: Sequence[Column],
    name: str,
    partition_by: Sequence[str],
    num_partitions: int | None,
) -> DataFrame:
    spark = df.sparkSession
    shared_dir(spark)
    sort_keys = [F.col(c).asc_nulls_first() for c in partition_by] + list(order)
    # Without a fixed number Spark joins small neighbouring ranges, so few rows take few tasks and files.
    ranged = (
        df.repartitionByRange(*([num_partitions] if num_partitions else []), *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn(_POS, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    ranged = ranged.withColumn(_PID, F.shiftrightunsigned(F.col(_POS), _ROW_BITS))
    groups = [f"__g{i}" for i in range(len(partition_by))]
    blocks = ranged.groupBy(
        *[F.col(c).alias(g) for c, g in zip(partition_by, groups)], F.col(_PID).alias("__bpid")
    ).agg(F.count(F.lit(1)).alias(_COUNT), F.min(_POS).alias(_FIRST))
    # One row per (group, partition): at most groups + partitions rows.
    before = Window.partitionBy(*groups).orderBy("__bpid").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn(_BEFORE, F.coalesce(F.sum(_COUNT).over(before), F.lit(0)))
    if not partition_by:
        # The block table has one row per partition, a bound known up front.
        blocks = F.broadcast(blocks)
    cond = F.col(_PID) == F.col("__bpid")
    for c, g in zip(partition_by, groups):
        cond = cond & F.col(c).eqNullSafe(F.col(g))
    ordinal = F.col(_BEFORE) + (F.col(_POS) - F.col(_FIRST)) + 1
    return ranged.join(blocks, cond, "inner").select(
        *[F.col(c) for c in df.columns], ordinal.cast("long").alias(name)
    )


def assign_keys(members: DataFrame, business_key: str, key_name: str, start: int) -> DataFrame:
    """Give each member a surrogate key ``start``, ``start + 1``, ... in business-key order.

    ``members`` holds one row per business key.  Keys are dense and depend
    only on the members and ``start``, never on the partitioning.
    """
    return dense_ordinal(
        members, [F.col(business_key).asc_nulls_first()], "__ordinal"
    ).select(
        *[F.col(c) for c in members.columns],
        (F.col("__ordinal") + F.lit(start - 1)).cast("long").alias(key_name),
    )


def max_key(dim: DataFrame, key: str) -> int | None:
    """The greatest surrogate key of a dimension, or None when it is empty."""
    return dim.agg(F.max(key).alias("m")).first()["m"]


def next_key(dim: DataFrame, key: str) -> int:
    """The first free surrogate key: 1 for an empty dimension, else max + 1."""
    m = max_key(dim, key)
    return 1 if m is None else int(m) + 1
