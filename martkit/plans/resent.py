"""Withdrawal of sales that were loaded twice because a delivery was sent again under a new name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.columns import ratio
from martkit.operators.date_parts import PartitionedFact
from martkit.operators.extract import bronze_sink, watermark_range
from martkit.operators.members import key_lookup
from martkit.plans.facts import LOOKUP_ORDER
from martkit.plans.live import LiveStar, with_business_keys
from martkit.plans.silver import silver_build
from martkit.schema import BUSINESS_GRAIN, FACT_COLUMNS, FACT_KEYS, SALES_COLUMNS, WATERMARK_COLUMN
from martkit.session import new_run_dir
from martkit.sources.tables import Warehouse, parquet_scan

REPORTED = ("old_revenue", "old_units", "Revenue", "Units_Sold")


def withdraw_resent(spark: SparkSession, root: str, resent: DataFrame) -> DataFrame:
    """Take the sales of re-sent deliveries out of the star that ``initial_load`` left under ``root``.

    ``resent`` names them in ``feed_file``.  They leave bronze, silver, the fact and
    the source table; members keep their keys, and the watermark stays.  Returns the
    corrected fact with business keys and each grain's measures before and after.

    The source table changes last, so a call that stopped can be repeated (its
    report then may show corrected measures as the old ones).  Once it is
    done, a further call finds nothing to withdraw and writes nothing.
    """
    tables, star = Warehouse(spark, f"{root}/source"), LiveStar(spark, root)
    dims, fact = star.dimensions(), star.fact()
    before = fact.withColumns({"old_revenue": F.col("Revenue"), "old_units": F.col("Units_Sold")})
    source = tables.read("car_sales_source")
    # Every step below needs the names, and finding them may take long, so they are stored first.
    names = f"{new_run_dir(spark, 'resent')}/deliveries"
    resent.select("feed_file").distinct().write.parquet(names)
    marks = parquet_scan(spark, names).withColumn("__resent", F.lit(True))
    sales = source.join(marks, "feed_file", "left").withColumn("__kept", F.col("__resent").isNull())
    if sales.where(~F.col("__kept")).isEmpty():
        return with_business_keys(before, dims, REPORTED)

    # The first batch took in the whole source table; later ones came from elsewhere.
    start = star.extract.control.initial
    first = star.extract.control.history().where((F.col("batch_from") == start) & (F.col("rows_landed") > 0)).orderBy("seq").limit(1).first()
    if first is not None:
        landed = watermark_range(sales, WATERMARK_COLUMN, start, first["batch_to"])
        batch = landed.where("__kept").select(*SALES_COLUMNS, F.lit(first["run_id"]).alias("run_id"))
        bronze_sink(batch, star.extract.bronze_root, start)
        bronze_sink(silver_build(batch), star.silver_root, start)
        before = star.gold.write(_corrected(before, _touched_grains(landed), dims), "corrected_fact")
        PartitionedFact(star.gold).load(before.select(*FACT_COLUMNS))
    tables.write(sales.where("__kept").select(*source.columns), "car_sales_source")
    return with_business_keys(before, dims, REPORTED)


def _touched_grains(sales: DataFrame) -> DataFrame:
    """Grains with withdrawn sales: the sums of what is kept, and whether anything is."""
    kept = F.col("__kept")
    sums = [F.sum(F.when(kept, F.col(c))).alias(f"new_{c}") for c in ("Revenue", "Units_Sold")]
    return sales.groupBy(*BUSINESS_GRAIN).agg(*sums, F.bool_or(kept).alias("remains"), F.bool_and(kept).alias("untouched")).where("not untouched")


def _corrected(fact: DataFrame, grains: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """``fact`` with new measures for ``grains``, less those of which nothing remains."""
    for spec in LOOKUP_ORDER:
        grains = key_lookup(grains, dims[spec.name], spec.business_key, spec.surrogate_key)
    grains = grains.select(*[F.col(k).alias(f"new_{k}") for k in FACT_KEYS], "new_Revenue", "new_Units_Sold", "remains")
    same = F.lit(True)
    for k in FACT_KEYS:
        same = same & F.col(k).eqNullSafe(F.col(f"new_{k}"))
    joined = fact.join(grains, same, "left").where("remains is null or remains")
    changed = F.col("remains").isNotNull()
    measures = {c: F.when(changed, F.col(f"new_{c}")).otherwise(F.col(c)) for c in ("Revenue", "Units_Sold")}
    joined = joined.withColumns(measures).withColumn("RevenuePerUnit", ratio("Revenue", "Units_Sold"))
    return joined.select(*FACT_COLUMNS, "old_revenue", "old_units")
