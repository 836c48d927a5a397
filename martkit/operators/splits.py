"""Ranges of nearly equal size for a parallel read of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit.session import shared_dir, shuffle_partitions


def split_plan(source: DataFrame, column: str, lo: str, ranges: int) -> DataFrame:
    """Cut the rows with ``column > lo`` into at most ``ranges`` disjoint ranges ``(lo, hi]``.

    A value belongs to the share its cumulative row count falls in, and is never
    split, so a frequent one can leave fewer ranges.  The ``hi`` values serve as
    ``split_points`` of ``jdbc_range_scan``.  Cumulative counts are built from
    one total per range partition, so no task sees all values.
    """
    shared_dir(source.sparkSession)
    counts = source.where(F.col(column) > lo).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    counts = counts.repartitionByRange(shuffle_partitions(source.sparkSession), "value")
    counts = counts.withColumn("block", F.spark_partition_id()).checkpoint(eager=True)

    # One row per range partition.
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = counts.groupBy("block").agg(F.sum("n").alias("rows")).select(
        "block", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"), F.sum("rows").over(Window.partitionBy()).alias("total")
    )
    inside = Window.partitionBy("block").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = counts.withColumn("up_to", F.sum("n").over(inside)).join(F.broadcast(blocks), "block")
    share = F.expr(f"({int(ranges)} * (before + up_to) + total - 1) div total")
    shares = placed.groupBy(share.alias("share")).agg(F.max("value").alias("hi"), F.sum("n").alias("row_count"))

    # At most `ranges` rows.
    in_order = Window.orderBy("share")
    return shares.select(
        F.row_number().over(in_order).alias("range_no"), F.lag("hi", 1, lo).over(in_order).alias("lo"), "hi", "row_count"
    )
