"""Reading the mart's input tables from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.schema import DIMENSIONS, SALES_COLUMNS, DimensionSpec


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def car_sales_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed source table: one row per inserted sale, with ``loaded_at``."""
    return read_input(spark, data_dir, "car_sales_source")


def source_as_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every source row without ``loaded_at``: what a full extract lands."""
    return car_sales_source(spark, data_dir).select(*SALES_COLUMNS)


def car_sales_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "car_sales_feed")


def extract_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "extract_runs")


def stored_dimension(spark: SparkSession, data_dir: str, spec: DimensionSpec) -> DataFrame:
    """A stored dimension, in the column order of ``spec``."""
    df = read_input(spark, data_dir, f"stored_{spec.name}")
    return df.select(*[F.col(c).cast(t.dataType) for c, t in zip(spec.columns, spec.schema.fields)])


def stored_dimensions(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {spec.name: stored_dimension(spark, data_dir, spec) for spec in DIMENSIONS}


def stored_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "stored_fact")
