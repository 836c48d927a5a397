"""Silver: every bronze sale with its model category and revenue per unit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.columns import model_category, ratio
from martkit.plans.inputs import source_as_bronze
from martkit.schema import SALES_COLUMNS, SILVER_SCHEMA
from martkit.session import new_run_dir
from martkit.sources.tables import parquet_overwrite, parquet_scan

SILVER_COLUMNS = [f.name for f in SILVER_SCHEMA.fields]


def silver_build(bronze: DataFrame) -> DataFrame:
    """Keep every row and column of bronze; add ``model_category`` and ``RevenuePerUnit``.

    Nothing is filtered, trimmed or deduplicated, so silver has exactly as
    many rows as bronze.  Both derived columns are plain projections.
    """
    return bronze.select(
        *SALES_COLUMNS,
        model_category("Model_ID").alias("model_category"),
        ratio("Revenue", "Units_Sold").alias("RevenuePerUnit"),
    )


def write_silver(silver: DataFrame, path: str) -> DataFrame:
    """Overwrite the silver dataset at ``path`` and return it read back."""
    parquet_overwrite(silver, path)
    return parquet_scan(silver.sparkSession, path)


def units_report(silver: DataFrame) -> DataFrame:
    """``Total_Units`` by ``Year`` and ``BranchName``: years ascending, biggest totals first.

    NULL years come first and NULL totals last; names compare exactly.
    """
    return (
        silver.groupBy("Year", "BranchName")
        .agg(F.sum("Units_Sold").alias("Total_Units"))
        .orderBy(F.col("Year").asc_nulls_first(), F.col("Total_Units").desc_nulls_last())
    )


def preview_order() -> list:
    """Most recent Date_ID first, then every other business column ascending."""
    return [F.col("Date_ID").desc_nulls_last()] + [
        F.col(c).asc_nulls_first() for c in SALES_COLUMNS if c != "Date_ID"
    ]


def silver_preview(silver: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most recent silver rows in a fixed order, for a quick look."""
    return silver.orderBy(*preview_order()).limit(n)


def silver_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver from the whole source, overwrite its dataset and return it."""
    path = f"{new_run_dir(spark, 'silver')}/silver"
    return write_silver(silver_build(source_as_bronze(spark, data_dir)), path)


def units_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly units per branch name over silver."""
    return units_report(silver_build(source_as_bronze(spark, data_dir)))


def silver_preview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most recent silver rows."""
    return silver_preview(silver_build(source_as_bronze(spark, data_dir)))
