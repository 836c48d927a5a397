"""Bring the fact in line with the whole source, corrections and deletions included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.date_parts import PartitionedFact
from martkit.plans.dimensions import refresh_dimensions
from martkit.plans.facts import aggregate_to_grain, star_key_join
from martkit.plans.inputs import source_as_bronze, stored_dimensions, stored_fact
from martkit.plans.silver import silver_build
from martkit.schema import FACT_KEYS
from martkit.session import new_run_dir
from martkit.sources.tables import Warehouse


def fact_changes(stored: DataFrame, grains: DataFrame) -> DataFrame:
    """How ``stored`` must change to hold exactly ``grains`` (one row each): insert, update or delete, by grain.

    Grains match with NULL equal to NULL.  A grain that is stored several times
    is always an update or a delete, and its old measures are summed.  Both
    tables meet in one aggregation, so repeats are combined before the shuffle.
    """
    none = F.lit(None).cast("bigint")
    old = stored.select(*FACT_KEYS, F.col("Revenue").alias("old_revenue"), F.col("Units_Sold").alias("old_units"), none.alias("Revenue"), none.alias("Units_Sold"), F.lit(1).alias("n_old"), F.lit(0).alias("n_new"))
    new = grains.select(*FACT_KEYS, none.alias("old_revenue"), none.alias("old_units"), "Revenue", "Units_Sold", F.lit(0).alias("n_old"), F.lit(1).alias("n_new"))
    sums = [F.sum(c).alias(c) for c in ("old_revenue", "old_units", "Revenue", "Units_Sold", "n_old", "n_new")]
    both = old.unionByName(new).groupBy(*FACT_KEYS).agg(*sums)
    same = (F.col("n_old") == 1) & F.col("old_revenue").eqNullSafe(F.col("Revenue")) & F.col("old_units").eqNullSafe(F.col("Units_Sold"))
    change = F.when(F.col("n_old") == 0, "insert").when(F.col("n_new") == 0, "delete").when(~same, "update")
    changed = both.withColumn("change", change).where("change is not null")
    return changed.select(*FACT_KEYS, "change", "old_revenue", "old_units", "Revenue", "Units_Sold")


def sync_with_source(warehouse: Warehouse, silver: DataFrame, seeds: dict[str, DataFrame] | None = None) -> DataFrame:
    """Replace the fact by the grains of ``silver``, all sales there are, and return what changed.

    The dimensions are refreshed first; no member is deleted.  ``seeds`` stands
    in for tables the warehouse lacks.  The changes are written before the fact,
    which gets a new version, so the earlier one stays readable if a step fails.
    """
    seeds = seeds or {}
    grains = warehouse.write(aggregate_to_grain(star_key_join(silver, refresh_dimensions(warehouse, silver, seeds))), "fact_grains")
    fact = PartitionedFact(warehouse)
    stored = seeds["factsales"] if "factsales" in seeds and not fact.exists() else fact.read()
    changes = warehouse.write(fact_changes(stored, grains), "fact_changes")
    if not fact.exists() or not changes.isEmpty():
        fact.load(grains)
    return changes


def source_change_sync_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes that bring the stored fact in line with the source."""
    seeds = {**stored_dimensions(spark, data_dir), "factsales": stored_fact(spark, data_dir)}
    return sync_with_source(Warehouse(spark, new_run_dir(spark, "sync")), silver_build(source_as_bronze(spark, data_dir)), seeds)
