"""Backfill of sales that the watermark extract skipped because they arrived late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.columns import ratio
from martkit.operators.date_parts import PartitionedFact
from martkit.operators.members import key_lookup, latest_members, new_members
from martkit.plans.dimensions import merge_members
from martkit.plans.extracts import unlanded_rows
from martkit.plans.facts import LOOKUP_ORDER
from martkit.plans.inputs import car_sales_source, extract_runs
from martkit.plans.live import LiveStar
from martkit.plans.silver import silver_build
from martkit.schema import BUSINESS_GRAIN, DIMENSIONS, FACT_COLUMNS, FACT_KEYS, SALES_COLUMNS
from martkit.session import new_run_dir


def _same(left: DataFrame, right: DataFrame, columns: tuple[str, ...]) -> F.Column:
    """Equality on ``columns``, NULL equal to NULL."""
    condition = F.lit(True)
    for c in columns:
        condition = condition & left[c].eqNullSafe(right[c])
    return condition


def add_members(star: LiveStar, sales: DataFrame) -> dict[str, DataFrame]:
    """Add members that only ``sales`` names; stored members keep their keys and names."""
    dims = star.dimensions()
    for spec in DIMENSIONS:
        added = new_members(latest_members(sales, spec), dims[spec.name], spec.business_key)
        if not added.isEmpty():
            dims[spec.name] = star.gold.write(merge_members(dims[spec.name], added, spec), spec.name)
    return dims


def backfill_missed_sales(star: LiveStar, source: DataFrame, runs: DataFrame) -> DataFrame:
    """Correct every fact grain that a late sale belongs to; return these grains before and after.

    ``source`` and ``runs`` are those the star was replayed from.  A grain is
    summed anew over all its source rows, landed or not, so doing it again
    changes nothing.  The watermark stays, as does the rest of the fact.  Rows
    without a Date_ID belong to no batch and stay out.
    """
    late = unlanded_rows(source, star.extract.control.history(), runs).where(F.col("reason") == "late")
    grains = star.gold.write(late.select(*BUSINESS_GRAIN).distinct(), "missed_grains")
    # Stored once: dimensions and totals would each repeat the join with the whole source.
    sales = silver_build(source.join(grains, _same(source, grains, BUSINESS_GRAIN), "left_semi"))
    sales = star.gold.write(sales.select(*BUSINESS_GRAIN, "Revenue", "Units_Sold", "BranchName", "DealerName", "model_category"), "missed_sales")
    dims = add_members(star, sales)

    totals = sales.groupBy(*BUSINESS_GRAIN).agg(F.sum("Revenue").alias("Revenue"), F.sum("Units_Sold").alias("Units_Sold"))
    for spec in LOOKUP_ORDER:
        totals = key_lookup(totals, dims[spec.name], spec.business_key, spec.surrogate_key)
    totals = star.gold.write(totals, "missed_totals")
    fact = PartitionedFact(star.gold)
    stored = fact.around(totals).select(*FACT_KEYS, F.col("Revenue").alias("old_revenue"), F.col("Units_Sold").alias("old_units"), F.lit(True).alias("stored"))
    compared = totals.join(stored, _same(totals, stored, FACT_KEYS), "left")
    # The report is written while the fact still holds the old measures.
    report = star.gold.write(
        compared.select(
            *BUSINESS_GRAIN, F.col("stored").isNull().alias("is_new"), "old_revenue", "old_units", "Revenue", "Units_Sold",
            ratio("Revenue", "Units_Sold").alias("RevenuePerUnit"), *[totals[k] for k in FACT_KEYS],
        ),
        "missed_report",
    )
    fact.merge(report.select(*FACT_COLUMNS))
    return report.drop("RevenuePerUnit", *FACT_KEYS)


def missed_sales_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the extract schedule into a star, then bring in the sales it skipped."""
    source, runs = car_sales_source(spark, data_dir).select(*SALES_COLUMNS, "loaded_at"), extract_runs(spark, data_dir)
    star = LiveStar(spark, new_run_dir(spark, "backfill"))
    star.replay(source, runs)
    return backfill_missed_sales(star, source, runs)
