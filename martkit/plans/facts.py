"""The sales fact: swap business keys for surrogate keys, then overwrite or upsert."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.columns import ratio
from martkit.operators.date_parts import PartitionedFact
from martkit.operators.members import key_lookup
from martkit.operators.upsert import fact_upsert
from martkit.plans.dimensions import dimension_initial, refresh_dimensions
from martkit.plans.inputs import source_as_bronze, stored_dimension, stored_dimensions, stored_fact
from martkit.plans.silver import silver_build
from martkit.schema import DIM_BRANCH, DIM_DATE, DIM_DEALER, DIM_MODEL, DIMENSIONS, FACT_COLUMNS, FACT_KEYS
from martkit.session import new_run_dir
from martkit.sources.tables import Warehouse

# Join order: the small, fixed dimensions first, the growing ones last.
LOOKUP_ORDER = (DIM_DATE, DIM_MODEL, DIM_DEALER, DIM_BRANCH)


def star_key_join(silver: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Swap the four business keys of each sale for surrogate keys.

    Unmatched and NULL business keys give NULL keys and the sale stays.
    """
    df = silver.select("Branch_ID", "Dealer_ID", "Model_ID", "Date_ID", "Revenue", "Units_Sold", "RevenuePerUnit")
    for spec in LOOKUP_ORDER:
        df = key_lookup(df, dims[spec.name], spec.business_key, spec.surrogate_key)
    return df.select(*FACT_COLUMNS)


def aggregate_to_grain(keyed: DataFrame) -> DataFrame:
    """One row per four-key grain (NULL equal to NULL) with summed measures.

    The ratio is recomputed from the sums; partial aggregation runs before
    the shuffle, so a hot grain is combined map-side.
    """
    return keyed.groupBy(*FACT_KEYS).agg(
        F.sum("Revenue").alias("Revenue"), F.sum("Units_Sold").alias("Units_Sold")
    ).select(
        "Revenue",
        "Units_Sold",
        ratio("Revenue", "Units_Sold").alias("RevenuePerUnit"),
        *FACT_KEYS,
    )


def fact_build(silver: DataFrame, dims: dict[str, DataFrame], target: DataFrame | None = None, mode: str = "upsert") -> DataFrame:
    """Fact rows from silver.

    ``mode='overwrite'`` keeps one fact row per silver row.  ``mode='upsert'``
    sums to the grain and merges into ``target``: matched grains are
    replaced, unmatched target rows (repeats too) stay.
    """
    keyed = star_key_join(silver, dims)
    if mode == "overwrite":
        return keyed
    if mode != "upsert":
        raise ValueError(f"unknown fact mode {mode!r}")
    grains = aggregate_to_grain(keyed)
    if target is None:
        return grains
    return fact_upsert(target.select(*FACT_COLUMNS), grains, FACT_KEYS, check_unique=False)


def write_fact_upsert(warehouse: Warehouse, silver: DataFrame, dims: dict[str, DataFrame], seed: DataFrame | None = None) -> DataFrame:
    """Upsert silver into the warehouse's ``factsales`` and return the fact.

    The grains are summed once into a table.  A merge then rewrites only the
    date partitions they change; the first write merges them into ``seed``, the
    fact as it stands elsewhere (none by default).
    """
    return write_grains(warehouse, aggregate_to_grain(star_key_join(silver, dims)), seed)


def write_grains(warehouse: Warehouse, grains: DataFrame, seed: DataFrame | None = None) -> DataFrame:
    """Upsert ``grains``, one row each, into ``factsales`` (see ``write_fact_upsert``) and return the fact."""
    grains = warehouse.write(grains, "fact_grains")
    fact = PartitionedFact(warehouse)
    if fact.exists():
        fact.merge(grains)
    else:
        fact.load(grains if seed is None else fact_upsert(seed.select(*FACT_COLUMNS), grains, FACT_KEYS, check_unique=False))
    return fact.read()


def _silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver_build(source_as_bronze(spark, data_dir))


def write_dimensions(warehouse: Warehouse, build) -> dict[str, DataFrame]:
    """Write the four dimensions as concurrent Spark jobs; ``build(spec)`` gives each one."""
    with ThreadPoolExecutor(max_workers=len(DIMENSIONS)) as pool:
        written = pool.map(lambda spec: warehouse.write(build(spec), spec.name), DIMENSIONS)
        return dict(zip([spec.name for spec in DIMENSIONS], written))


def fact_build_overwrite_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four dimensions from silver, then overwrite the fact with one row per sale."""
    silver = _silver(spark, data_dir)
    warehouse = Warehouse(spark, new_run_dir(spark, "fact_overwrite"))
    dims = write_dimensions(warehouse, lambda spec: dimension_initial(silver, spec))
    return warehouse.write(fact_build(silver, dims, mode="overwrite"), "factsales")


def fact_build_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored dimensions from silver, then upsert silver into the stored fact."""
    silver = _silver(spark, data_dir)
    warehouse = Warehouse(spark, new_run_dir(spark, "fact_upsert"))
    dims = refresh_dimensions(warehouse, silver, stored_dimensions(spark, data_dir))
    return write_fact_upsert(warehouse, silver, dims, stored_fact(spark, data_dir))


def fact_refresh_by_date_partition_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert silver into the stored fact, rewriting only the date partitions whose rows change."""
    silver = _silver(spark, data_dir)
    warehouse = Warehouse(spark, new_run_dir(spark, "fact_parts"))
    PartitionedFact(warehouse).load(stored_fact(spark, data_dir))
    return write_fact_upsert(warehouse, silver, refresh_dimensions(warehouse, silver, stored_dimensions(spark, data_dir)))


def key_lookup_branch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every source sale with the stored branch key attached (NULL when none)."""
    from martkit.plans.inputs import car_sales_source

    return key_lookup(car_sales_source(spark, data_dir), stored_dimension(spark, data_dir, DIM_BRANCH), "Branch_ID", "dim_branch_key")
