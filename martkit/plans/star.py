"""One-call refresh of the whole star: silver, then four dimensions, then the fact.

Dimensions are written before the fact, so a fact row never points at a
key that was not stored.  Silver and the dimensions are written as new
versions, and the fact gets new files for the date partitions that change;
when a step fails, the earlier tables stay current and readable.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.compare import multiset_differs
from martkit.plans.dimensions import refresh_dimensions
from martkit.plans.facts import write_fact_upsert
from martkit.plans.inputs import source_as_bronze, stored_dimensions, stored_fact
from martkit.plans.silver import silver_build
from martkit.schema import DIMENSION_LABELS, DIMENSIONS
from martkit.session import new_run_dir
from martkit.sources.tables import Warehouse

STAR_TABLES = ("silver", "dim_branch", "dim_dealer", "dim_model", "dim_date", "factsales")


def star_refresh(
    warehouse: Warehouse,
    bronze: DataFrame,
    seeds: dict[str, DataFrame] | None = None,
    database: str | None = None,
) -> dict[str, DataFrame]:
    """Refresh silver, the four dimensions and the fact; return the written tables.

    ``seeds`` stands in for tables the warehouse does not hold yet (stored
    state from elsewhere); without a seed a missing table is empty.  The
    four dimension refreshes run as concurrent Spark jobs.  With ``database``
    every table is also registered in the session catalog as ``database.<table>``,
    pointing at its newest version, once all tables are written.
    """
    seeds = seeds or {}
    silver = warehouse.write(silver_build(bronze), "silver")
    dims = refresh_dimensions(warehouse, silver, seeds)
    fact = write_fact_upsert(warehouse, silver, dims, seeds.get("factsales"))
    warehouse.row_counts["factsales"] = fact.count()
    if database:
        for name in STAR_TABLES:
            warehouse.register(name, database)
    return {"silver": silver, **dims, "factsales": fact}


def row_counts(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """One row per star table: ``table_name`` and the rows its last write produced."""
    rows = [(name, warehouse.row_counts[name]) for name in STAR_TABLES]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def _seeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {**stored_dimensions(spark, data_dir), "factsales": stored_fact(spark, data_dir)}


def star_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the whole star from the source over the stored gold tables; report row counts."""
    warehouse = Warehouse(spark, new_run_dir(spark, "star"))
    star_refresh(warehouse, source_as_bronze(spark, data_dir), _seeds(spark, data_dir))
    return row_counts(spark, warehouse)


def star_refresh_rerun_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh twice, the second time in a new session over the first run's state.

    Reports each table's rows after the second run and whether it changed.
    """
    root = new_run_dir(spark, "star_rerun")
    first = star_refresh(Warehouse(spark, root), source_as_bronze(spark, data_dir), _seeds(spark, data_dir))
    again = spark.newSession()
    rerun = Warehouse(again, root)
    second = star_refresh(rerun, source_as_bronze(again, data_dir))
    # Six independent comparisons: run them as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=len(STAR_TABLES)) as pool:
        rows = list(
            pool.map(lambda name: (name, rerun.row_counts[name], multiset_differs(first[name], second[name])), STAR_TABLES)
        )
    return spark.createDataFrame(rows, "table_name string, row_count bigint, changed boolean")


def gold_key_integrity(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Per fact key column: rows with a NULL key and rows whose key names no dimension member.

    The fact is counted per key value first, so each dimension join sees one
    row per distinct key.
    """
    parts = []
    for spec in DIMENSIONS:
        key = spec.surrogate_key
        per_key = fact.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
        members = dims[spec.name].select(F.col(key).alias("__k")).distinct()
        joined = per_key.join(members, per_key[key] == members["__k"], "left")
        parts.append(
            joined.agg(
                F.lit(DIMENSION_LABELS[spec.name]).alias("dimension"),
                F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("__n"))), F.lit(0)).cast("long").alias("null_keys"),
                F.coalesce(
                    F.sum(F.when(F.col(key).isNotNull() & F.col("__k").isNull(), F.col("__n"))), F.lit(0)
                ).cast("long").alias("orphan_keys"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def gold_key_integrity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the star over the stored gold tables, then check the refreshed fact's keys."""
    warehouse = Warehouse(spark, new_run_dir(spark, "integrity"))
    tables = star_refresh(warehouse, source_as_bronze(spark, data_dir), _seeds(spark, data_dir))
    return gold_key_integrity(tables["factsales"], {spec.name: tables[spec.name] for spec in DIMENSIONS})
