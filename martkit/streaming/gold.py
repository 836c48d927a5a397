"""Streaming Type 1 dimension and fact upserts.

Member attributes follow the row with the greatest (Date_ID, attributes)
seen so far, so a late row never restores an older name.  The running
maximum per member is kept in Spark's state store (dimension stream) or in
a member table beside the dimension (fact stream).  The fact stream has no
state store: each micro-batch leaves its sums in a folder of its own.  All
merges are idempotent, so a replayed micro-batch changes nothing.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martkit.operators.date_parts import PART, STORED_SCHEMA, PartitionedFact
from martkit.plans.dimensions import merge_members
from martkit.plans.facts import aggregate_to_grain, star_key_join, write_grains
from martkit.functions.columns import model_category, ratio
from martkit.schema import BUSINESS_GRAIN, DIM_BRANCH, DIM_DEALER, DIM_MODEL, DIMENSIONS, DimensionSpec
from martkit.sources.tables import Warehouse, parquet_scan
from martkit.streaming.common import batch_path, land_batch, run


def _latest(spec: DimensionSpec) -> F.Column:
    return F.max(F.struct(F.col(spec.recency).alias("r"), *[F.col(a).alias(a) for a in spec.attributes]))


def upsert_dimension_stream(
    source_stream: DataFrame,
    warehouse: Warehouse,
    spec: DimensionSpec,
    checkpoint: str,
    seed: DataFrame | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Apply Type 1 updates of ``spec`` continuously; one new dimension version per micro-batch.

    The state store holds each member's latest attributes; a micro-batch
    emits only the members it changed, which are merged into the stored
    dimension: matched rows take the attributes, new members get keys above
    the greatest stored key.
    """
    bk = spec.business_key
    members = source_stream.where(F.col(bk).isNotNull()).groupBy(bk).agg(_latest(spec).alias("__m")).select(
        bk, *[F.col(f"__m.{a}").alias(a) for a in spec.attributes]
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        changed = land_batch(batch, f"{warehouse.root}/_batches/{spec.name}", batch_id)
        stored = warehouse.read(spec.name, schema=spec.schema, seed=seed)
        warehouse.write(merge_members(stored, changed, spec), spec.name)

    return run(members.writeStream.outputMode("update").foreachBatch(upsert), checkpoint, available_now)


def _member_table(spec: DimensionSpec) -> str:
    return f"{spec.name}_members"


def upsert_fact_stream(
    source_stream: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    seeds: dict[str, DataFrame] | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Upsert the fact continuously, refreshing the four dimensions first in each micro-batch.

    A micro-batch folds its names into the member tables, merges changed
    members into the dimensions and looks up surrogate keys.  Its sums per grain
    are kept by date partition; the fact then takes the complete totals, over
    all micro-batches, of the grains in the partitions that this one touches.
    So a micro-batch costs as much as the dates it touches, however many grains
    have streamed before.
    """
    seeds = seeds or {}
    silver = source_stream.select(
        *BUSINESS_GRAIN, "Revenue", "Units_Sold", "BranchName", "DealerName", model_category("Model_ID").alias("model_category")
    )

    def candidates(batch: DataFrame, spec: DimensionSpec) -> DataFrame:
        bk = spec.business_key
        rows = batch.where(F.col(bk).isNotNull())
        if not spec.attributes:
            return rows.select(bk).distinct().withColumn("__m", F.struct(F.col(bk).alias("r")))
        return rows.groupBy(bk).agg(_latest(spec).alias("__m"))

    def refresh(spec: DimensionSpec, batch: DataFrame) -> DataFrame:
        bk = spec.business_key
        known = warehouse.read(_member_table(spec), schema=None, seed=None) if warehouse.exists(_member_table(spec)) else None
        new = candidates(batch, spec)
        if known is not None:
            both = known.select(bk, "__m").unionByName(new)
            merged = both.groupBy(bk).agg(F.max("__m").alias("__m"))
            changed = merged.join(known.select(bk, F.col("__m").alias("__old")), bk, "left").where(
                F.col("__old").isNull() | (F.col("__m") > F.col("__old"))
            ).drop("__old")
        else:
            merged, changed = new, new
        resolved = changed.select(bk, *[F.col(f"__m.{a}").alias(a) for a in spec.attributes]).checkpoint(eager=True)
        stored = warehouse.read(spec.name, schema=spec.schema, seed=seeds.get(spec.name))
        dim = warehouse.write(merge_members(stored, resolved, spec), spec.name)
        warehouse.write(merged, _member_table(spec))
        return dim

    def streamed_totals(sums: DataFrame, batch_id: int) -> DataFrame:
        fact, root = PartitionedFact(warehouse), f"{warehouse.root}/_batches/fact_sums"
        path = batch_path(root, batch_id)
        fact.with_part(sums).write.mode("overwrite").partitionBy(PART).parquet(path)
        touched = fact.parts_of(parquet_scan(warehouse.spark, path, STORED_SCHEMA))
        return aggregate_to_grain(parquet_scan(warehouse.spark, root, STORED_SCHEMA).where(F.col(PART).isin(*touched)))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch = land_batch(batch, f"{warehouse.root}/_batches/factsales", batch_id)
        with ThreadPoolExecutor(max_workers=len(DIMENSIONS)) as pool:
            dims = dict(zip([s.name for s in DIMENSIONS], pool.map(lambda s: refresh(s, batch), DIMENSIONS)))
        sums = aggregate_to_grain(star_key_join(batch.withColumn("RevenuePerUnit", ratio("Revenue", "Units_Sold")), dims))
        write_grains(warehouse, streamed_totals(sums, batch_id), seeds.get("factsales"))

    return run(silver.writeStream.foreachBatch(upsert), checkpoint, available_now)
