"""Repair of a star whose dimensions hold members twice or without a business key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.compare import multiset_differs
from martkit.operators.date_parts import PartitionedFact
from martkit.plans.dimensions import refresh_dimensions
from martkit.plans.facts import aggregate_to_grain, write_fact_upsert
from martkit.plans.inputs import source_as_bronze, stored_dimensions, stored_fact
from martkit.plans.silver import silver_build
from martkit.schema import DIMENSIONS, FACT_COLUMNS, DimensionSpec
from martkit.session import new_run_dir
from martkit.sources.tables import Warehouse


def replaced_keys(stored: DataFrame, spec: DimensionSpec) -> DataFrame:
    """(removed, kept): every key that a sound dimension lacks, and the key that takes its place.

    A member keeps its least key; rows without a business key go, and nothing
    takes their place.
    """
    bk, key = spec.business_key, spec.surrogate_key
    least = stored.where(F.col(bk).isNotNull()).groupBy(bk).agg(F.min(key).alias("kept"))
    surplus = F.col("kept").isNull() | (F.col(key) != F.col("kept"))
    return stored.join(least, bk, "left").where(surplus).select(F.col(key).alias("removed"), "kept").distinct()


def repair_dimension(warehouse: Warehouse, spec: DimensionSpec, seed: DataFrame | None = None) -> DataFrame:
    """Remove surplus rows from a dimension; return all keys ever replaced in it.

    These are written before the dimension, so a repair that stops in between
    can still re-point the fact.
    """
    stored, log = warehouse.read(spec.name, schema=spec.schema, seed=seed), f"{spec.name}_replaced"
    found = replaced_keys(stored, spec)
    known = warehouse.read(log, seed=found.limit(0))
    if not found.isEmpty():
        known = warehouse.write(known.unionByName(found).distinct(), log)
    if not found.isEmpty() or not warehouse.exists(spec.name):
        rows = stored.join(known, stored[spec.surrogate_key] == known["removed"], "left_anti")
        warehouse.write(rows.dropDuplicates([spec.surrogate_key]), spec.name)
    return known


def repoint_fact(fact: DataFrame, replaced: dict[str, DataFrame]) -> DataFrame:
    """The fact with replaced keys exchanged, summed to one row per grain."""
    for spec in DIMENSIONS:
        key, keys = spec.surrogate_key, replaced[spec.name]
        fact = fact.join(keys, fact[key] == keys["removed"], "left")
        fact = fact.withColumn(key, F.when(F.col("removed").isNull(), F.col(key)).otherwise(F.col("kept"))).select(*FACT_COLUMNS)
    return aggregate_to_grain(fact)


def repair_star(warehouse: Warehouse, seeds: dict[str, DataFrame]) -> dict[str, int]:
    """Make dimensions and fact sound; return each dimension's greatest key, removed ones included.

    ``seeds`` stands in for tables the warehouse does not hold yet.  The
    dimensions are written before the fact.  A sound star stays as it is.
    """
    replaced = {spec.name: repair_dimension(warehouse, spec, seeds.get(spec.name)) for spec in DIMENSIONS}
    fact = PartitionedFact(warehouse)
    current = fact.read() if fact.exists() else seeds["factsales"]
    repaired = warehouse.write(repoint_fact(current, replaced), "fact_repaired")
    if not fact.exists() or multiset_differs(current, repaired):
        fact.load(repaired)
    greatest = {}
    for spec in DIMENSIONS:
        keys = warehouse.read(spec.name).select(spec.surrogate_key).unionAll(replaced[spec.name].select("removed"))
        greatest[spec.name] = keys.agg(F.max(spec.surrogate_key)).first()[0] or 0
    return greatest


def repair_and_refresh(warehouse: Warehouse, silver: DataFrame, seeds: dict[str, DataFrame]) -> DataFrame:
    """Repair the star, then refresh it from silver; removed keys are never given again."""
    greatest = repair_star(warehouse, seeds)
    return write_fact_upsert(warehouse, silver, refresh_dimensions(warehouse, silver, {}, above=greatest))


def gold_key_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the stored star, refresh it from the source and return its fact."""
    seeds = {**stored_dimensions(spark, data_dir), "factsales": stored_fact(spark, data_dir)}
    return repair_and_refresh(Warehouse(spark, new_run_dir(spark, "repair")), silver_build(source_as_bronze(spark, data_dir)), seeds)
