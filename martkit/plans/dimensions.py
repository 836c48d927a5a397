"""Type 1 dimensions: first load and incremental refresh, one algorithm for all four.

A stored member keeps its surrogate key and takes the incoming attributes;
a member missing from the input stays; new members get dense keys above
the greatest stored key, in business-key order.  NULL business keys are
never added, and a member never gets two keys from one refresh.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.keys import assign_keys, next_key
from martkit.operators.members import attribute_drift, latest_members, new_members
from martkit.plans.inputs import source_as_bronze, stored_dimension
from martkit.plans.silver import silver_build
from martkit.schema import DIM_BRANCH, DIM_DATE, DIM_DEALER, DIM_MODEL, DIMENSION_LABELS, DIMENSIONS, DimensionSpec
from martkit.session import new_run_dir
from martkit.sources.tables import Warehouse


def dimension_initial(silver: DataFrame, spec: DimensionSpec) -> DataFrame:
    """First load: one row per member seen in silver, keyed 1, 2, 3, ..."""
    members = latest_members(silver, spec)
    return assign_keys(members, spec.business_key, spec.surrogate_key, 1).select(*spec.columns)


def dimension_incremental(silver: DataFrame, stored: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Type 1 refresh of ``stored`` from silver.

    Every stored row stays with its key.  A stored row whose business key
    matches an incoming member takes the member's attributes (a key stored
    twice updates both rows); other rows, NULL keys included, keep theirs.
    New members are keyed from the greatest stored key plus one.
    """
    return merge_members(stored, latest_members(silver, spec), spec)


def merge_members(stored: DataFrame, members: DataFrame, spec: DimensionSpec, above: int = 0) -> DataFrame:
    """Type 1 merge of resolved members (one row per business key) into ``stored``.

    New keys start above the greatest stored key and above ``above``.
    """
    bk = spec.business_key
    if spec.attributes:
        incoming = members.select(
            F.col(bk).alias("__bk"),
            F.lit(True).alias("__matched"),
            *[F.col(a).alias(f"__new_{a}") for a in spec.attributes],
        )
        joined = stored.join(incoming, stored[bk] == incoming["__bk"], "left")
        updated = joined.select(
            stored[bk],
            *[
                F.when(F.col("__matched"), F.col(f"__new_{a}")).otherwise(stored[a]).alias(a)
                for a in spec.attributes
            ],
            stored[spec.surrogate_key],
        )
    else:
        updated = stored.select(*spec.columns)
    added = new_members(members, stored, bk)
    if added.isEmpty():
        return updated
    start = max(next_key(stored, spec.surrogate_key), above + 1)
    added = assign_keys(added, bk, spec.surrogate_key, start)
    return updated.unionByName(added.select(*spec.columns))


def refresh_dimension(
    warehouse: Warehouse, silver: DataFrame, spec: DimensionSpec, seed: DataFrame | None = None, above: int = 0
) -> DataFrame:
    """Refresh ``spec`` in the warehouse and write it as a new version.

    A missing table is treated as empty with the same schema (or as
    ``seed`` when given); the first write creates it at its path.  The
    resolved members (one row per member) are cached for the numbering of
    new members and the write, and released afterwards.
    """
    stored = warehouse.read(spec.name, schema=spec.schema, seed=seed)
    members = latest_members(silver, spec).persist()
    try:
        return warehouse.write(merge_members(stored, members, spec, above), spec.name)
    finally:
        members.unpersist()


def refresh_dimensions(
    warehouse: Warehouse, silver: DataFrame, seeds: dict[str, DataFrame], above: dict[str, int] | None = None
) -> dict[str, DataFrame]:
    """Refresh the four dimensions as concurrent Spark jobs.

    ``seeds`` stands in for dimensions the warehouse lacks; new keys of a
    dimension start above its number in ``above``.
    """

    def refresh(spec: DimensionSpec) -> DataFrame:
        return refresh_dimension(warehouse, silver, spec, seeds.get(spec.name), (above or {}).get(spec.name, 0))

    with ThreadPoolExecutor(max_workers=len(DIMENSIONS)) as pool:
        return dict(zip([spec.name for spec in DIMENSIONS], pool.map(refresh, DIMENSIONS)))


def _silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver_build(source_as_bronze(spark, data_dir))


def _initial_job(spark: SparkSession, data_dir: str, spec: DimensionSpec) -> DataFrame:
    warehouse = Warehouse(spark, new_run_dir(spark, spec.name))
    return warehouse.write(dimension_initial(_silver(spark, data_dir), spec), spec.name)


def _incremental_job(spark: SparkSession, data_dir: str, spec: DimensionSpec) -> DataFrame:
    warehouse = Warehouse(spark, new_run_dir(spark, spec.name))
    return refresh_dimension(warehouse, _silver(spark, data_dir), spec, seed=stored_dimension(spark, data_dir, spec))


def dim_branch_initial_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """First load of the branch dimension from silver."""
    return _initial_job(spark, data_dir, DIM_BRANCH)


def dim_dealer_initial_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """First load of the dealer dimension from silver."""
    return _initial_job(spark, data_dir, DIM_DEALER)


def dim_model_initial_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """First load of the model dimension from silver."""
    return _initial_job(spark, data_dir, DIM_MODEL)


def dim_date_initial_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """First load of the date dimension from silver."""
    return _initial_job(spark, data_dir, DIM_DATE)


def dim_branch_incremental_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 1 refresh of the stored branch dimension from silver."""
    return _incremental_job(spark, data_dir, DIM_BRANCH)


def dim_dealer_incremental_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 1 refresh of the stored dealer dimension from silver."""
    return _incremental_job(spark, data_dir, DIM_DEALER)


def dim_model_incremental_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 1 refresh of the stored model dimension from silver."""
    return _incremental_job(spark, data_dir, DIM_MODEL)


def dim_date_incremental_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 1 refresh of the stored date dimension from silver."""
    return _incremental_job(spark, data_dir, DIM_DATE)


def new_members_report(silver: DataFrame, stored: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Members in silver that ``stored`` does not hold yet, with their latest name and row count."""
    bk = spec.business_key
    fresh = new_members(latest_members(silver, spec), stored, bk)
    counts = silver.where(F.col(bk).isNotNull()).groupBy(bk).agg(F.count(F.lit(1)).alias("rows"))
    return fresh.join(counts, bk, "inner").select(bk, *spec.attributes, "rows")


def name_drift_report(silver: DataFrame, stored: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Stored rows whose name attribute a Type 1 refresh would overwrite, old and new."""
    (name,) = spec.attributes
    drift = attribute_drift(stored, latest_members(silver, spec), spec)
    return drift.select(
        spec.surrogate_key,
        spec.business_key,
        F.col(f"stored_{name}").alias("stored_name"),
        F.col(f"incoming_{name}").alias("incoming_name"),
    )


def new_members_branch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branches in silver that the stored branch dimension does not hold yet, with their row counts."""
    return new_members_report(_silver(spark, data_dir), stored_dimension(spark, data_dir, DIM_BRANCH), DIM_BRANCH)


def new_members_dealer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dealers in silver that the stored dealer dimension does not hold yet, with their row counts."""
    return new_members_report(_silver(spark, data_dir), stored_dimension(spark, data_dir, DIM_DEALER), DIM_DEALER)


def dimension_drift_branch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored branch rows whose name a Type 1 refresh would overwrite."""
    return name_drift_report(_silver(spark, data_dir), stored_dimension(spark, data_dir, DIM_BRANCH), DIM_BRANCH)


def dimension_drift_dealer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored dealer rows whose name a Type 1 refresh would overwrite."""
    return name_drift_report(_silver(spark, data_dir), stored_dimension(spark, data_dir, DIM_DEALER), DIM_DEALER)


def next_key_per_dimension_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greatest stored surrogate key and first free key of each stored dimension."""
    parts = [
        stored_dimension(spark, data_dir, spec).agg(
            F.lit(DIMENSION_LABELS[spec.name]).alias("dimension"),
            F.max(spec.surrogate_key).cast("long").alias("max_key"),
        )
        for spec in DIMENSIONS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("dimension", "max_key", F.coalesce(F.col("max_key") + 1, F.lit(1)).cast("long").alias("next_key"))
