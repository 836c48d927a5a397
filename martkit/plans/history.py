"""A star that keeps the names of branches and dealers as they were on the date of each sale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.operators.keys import dense_ordinal
from martkit.operators.members import key_lookup
from martkit.plans.dimensions import dimension_initial
from martkit.plans.inputs import source_as_bronze
from martkit.plans.silver import silver_build
from martkit.schema import DIM_BRANCH, DIM_DATE, DIM_DEALER, DIM_MODEL, DIMENSION_LABELS, FACT_COLUMNS, DimensionSpec
from martkit.session import new_run_dir
from martkit.sources.tables import Warehouse

VERSIONED = (DIM_BRANCH, DIM_DEALER)

NAME_HISTORY_SQL = """
WITH sales AS (
  SELECT 'branch' AS dimension, Branch_ID AS member_id, BranchName AS name, Date_ID, Revenue FROM car_sales_source
  UNION ALL SELECT 'dealer', Dealer_ID, DealerName, Date_ID, Revenue FROM car_sales_source
), days AS (
  SELECT dimension, member_id, Date_ID, max(name) AS name, count(*) AS n, sum(Revenue) AS revenue
  FROM sales WHERE member_id IS NOT NULL AND Date_ID IS NOT NULL GROUP BY ALL
), named AS (
  SELECT * REPLACE (last_value(name IGNORE NULLS) OVER w AS name), row_number() OVER w AS day
  FROM days WINDOW w AS (PARTITION BY dimension, member_id ORDER BY Date_ID)
), marked AS (
  SELECT *, day = 1 OR name IS DISTINCT FROM lag(name) OVER (PARTITION BY dimension, member_id ORDER BY Date_ID) AS starts FROM named
), numbered AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY dimension, member_id ORDER BY Date_ID) AS version FROM marked
), versions AS (
  SELECT dimension, member_id, version, any_value(name) AS name, min(Date_ID) AS valid_from, sum(n)::BIGINT AS sales_rows, sum(revenue)::BIGINT AS revenue
  FROM numbered GROUP BY dimension, member_id, version
)
SELECT dimension, member_id, name, valid_from, lead(valid_from) OVER (PARTITION BY dimension, member_id ORDER BY valid_from) AS valid_to, sales_rows, revenue
FROM versions
"""


def named_days(silver: DataFrame, spec: DimensionSpec) -> DataFrame:
    """One row per member and date with sales: the name in force and the date its version began.

    The greatest name of a date counts; a date without one keeps the name before.
    Rows are aggregated per date first, so a window holds a member's dates, not its sales.
    """
    member, (attribute,) = spec.business_key, spec.attributes
    days = silver.where(F.col(member).isNotNull() & F.col("Date_ID").isNotNull()).groupBy(member, "Date_ID").agg(F.max(attribute).alias(attribute))
    by_date = Window.partitionBy(member).orderBy("Date_ID")
    days = days.withColumn(attribute, F.last(attribute, ignorenulls=True).over(by_date))
    same = (F.row_number().over(by_date) > 1) & F.col(attribute).eqNullSafe(F.lag(attribute).over(by_date))
    days = days.withColumn("starts", F.when(~same, F.col("Date_ID")))
    return days.select(member, "Date_ID", attribute, F.last("starts", ignorenulls=True).over(by_date).alias("valid_from"))


def member_versions(days: DataFrame, spec: DimensionSpec) -> DataFrame:
    """The versioned dimension: name, validity (end exclusive, NULL while in force) and a surrogate key per version."""
    member, (attribute,) = spec.business_key, spec.attributes
    versions = days.where(F.col("Date_ID") == F.col("valid_from")).select(member, attribute, "valid_from")
    versions = versions.withColumn("valid_to", F.lead("valid_from").over(Window.partitionBy(member).orderBy("valid_from")))
    return dense_ordinal(versions, [F.col(member).asc(), F.col("valid_from").asc()], spec.surrogate_key)


def build_star_with_history(warehouse: Warehouse, silver: DataFrame) -> dict[str, DataFrame]:
    """Write the four dimensions, then the fact: one row per sale, with the keys in force on its date.

    A sale without a member or a date has a NULL key there.
    """
    tables = {spec.name: warehouse.write(dimension_initial(silver, spec), spec.name) for spec in (DIM_MODEL, DIM_DATE)}
    fact = silver
    for spec in VERSIONED:
        member, key = spec.business_key, spec.surrogate_key
        days = warehouse.write(named_days(silver, spec), f"{spec.name}_days")
        tables[spec.name] = warehouse.write(member_versions(days, spec), spec.name)
        # Sales meet the version of their very date, so no join compares date ranges.
        keys = days.join(tables[spec.name].select(member, "valid_from", key), [member, "valid_from"]).select(member, "Date_ID", key)
        fact = fact.join(keys, [member, "Date_ID"], "left")
    for spec in (DIM_MODEL, DIM_DATE):
        fact = key_lookup(fact, tables[spec.name], spec.business_key, spec.surrogate_key)
    tables["factsales"] = warehouse.write(fact.select(*FACT_COLUMNS), "factsales")
    return tables


def name_history(tables: dict[str, DataFrame]) -> DataFrame:
    """Every version of a branch or dealer name with the sales that point to it."""
    parts = []
    for spec in VERSIONED:
        sold = tables["factsales"].groupBy(spec.surrogate_key).agg(F.count(F.lit(1)).alias("sales_rows"), F.sum("Revenue").alias("revenue"))
        parts.append(
            tables[spec.name].join(sold, spec.surrogate_key).select(
                F.lit(DIMENSION_LABELS[spec.name]).alias("dimension"), F.col(spec.business_key).alias("member_id"),
                F.col(spec.attributes[0]).alias("name"), "valid_from", "valid_to", "sales_rows", "revenue",
            )
        )
    return parts[0].unionByName(parts[1])


def star_with_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star with name history from all source sales and list its versions."""
    warehouse = Warehouse(spark, new_run_dir(spark, "history"))
    silver = warehouse.write(silver_build(source_as_bronze(spark, data_dir)), "silver")
    return name_history(build_star_with_history(warehouse, silver))
