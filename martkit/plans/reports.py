"""Sales reports over the source table and star queries over the stored gold tables.

Sums skip NULLs and are NULL only when every input is NULL, as SQL sums are.
Star queries sum the fact per surrogate key before joining a dimension, so
the join sees one row per key instead of one per sale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.functions.columns import calendar_date, model_category, ratio
from martkit.operators.keys import dense_ordinal
from martkit.plans.inputs import car_sales_source, stored_dimension, stored_fact
from martkit.schema import DIM_BRANCH, DIM_DATE, DIM_MODEL


def _star_totals(fact: DataFrame, keys: list[str]) -> DataFrame:
    return fact.groupBy(*keys).agg(
        F.sum("Revenue").alias("revenue"), F.sum("Units_Sold").alias("units"), F.count(F.lit(1)).alias("fact_rows")
    )


def revenue_by_branch_category(fact: DataFrame, dim_branch: DataFrame, dim_model: DataFrame) -> DataFrame:
    """Revenue, units and fact rows by branch name and model category; unmatched keys give NULL groups."""
    per_key = _star_totals(fact, ["dim_branch_key", "dim_model_key"])
    b = dim_branch.select(F.col("dim_branch_key").alias("__bk"), "BranchName")
    m = dim_model.select(F.col("dim_model_key").alias("__mk"), "model_category")
    joined = per_key.join(b, per_key["dim_branch_key"] == b["__bk"], "left").join(
        m, per_key["dim_model_key"] == m["__mk"], "left"
    )
    return joined.groupBy("BranchName", "model_category").agg(
        F.sum("revenue").alias("revenue"), F.sum("units").alias("units"), F.sum("fact_rows").alias("fact_rows")
    )


def gold_revenue_by_date(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Revenue, units and fact rows per Date_ID; unmatched or NULL keys form the NULL group."""
    per_key = _star_totals(fact, ["dim_date_key"])
    d = dim_date.select(F.col("dim_date_key").alias("__dk"), "Date_ID")
    joined = per_key.join(d, per_key["dim_date_key"] == d["__dk"], "left")
    return joined.groupBy("Date_ID").agg(
        F.sum("revenue").alias("revenue"), F.sum("units").alias("units"), F.sum("fact_rows").alias("fact_rows")
    )


def top_dealers_by_revenue(source: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` dealers with the most revenue, ranked 1..n; ties go to the smaller Dealer_ID."""
    order = [F.col("revenue").desc_nulls_last(), F.col("Dealer_ID").asc()]
    top = (
        source.where(F.col("Dealer_ID").isNotNull())
        .groupBy("Dealer_ID")
        .agg(F.sum("Revenue").alias("revenue"))
        .orderBy(*order)
        .limit(n)
    )
    # At most n rows reach the ranking window.
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "Dealer_ID", "revenue")


def yearly_branch_rank(source: DataFrame) -> DataFrame:
    """Branch revenue per year with its dense rank inside the year (NULL revenue last).

    The ranking numbers the distinct revenues of each year with a
    distributed dense numbering, so a year with many branches is not
    ranked inside a single task.
    """
    per = (
        source.where(F.col("Year").isNotNull() & F.col("Branch_ID").isNotNull())
        .groupBy("Year", "Branch_ID")
        .agg(F.sum("Revenue").alias("revenue"))
    )
    levels = per.select("Year", "revenue").distinct()
    ranked = dense_ordinal(levels, [F.col("revenue").desc_nulls_last()], "rank", partition_by=["Year"])
    r = ranked.select(F.col("Year").alias("__y"), F.col("revenue").alias("__r"), "rank")
    joined = per.join(r, (per["Year"] == r["__y"]) & per["revenue"].eqNullSafe(r["__r"]), "inner")
    return joined.select("Year", "Branch_ID", "revenue", F.col("rank").cast("int").alias("rank"))


def monthly_revenue_trend(source: DataFrame) -> DataFrame:
    """Monthly revenue and units with the previous calendar month's revenue and the change in percent."""
    months = (
        source.where(F.col("Year").isNotNull() & F.col("Month").isNotNull())
        .groupBy("Year", "Month")
        .agg(F.sum("Revenue").alias("revenue"), F.sum("Units_Sold").alias("units"))
    )
    prev_year = F.when(F.col("Month") == 1, F.col("Year") - 1).otherwise(F.col("Year"))
    prev_month = F.when(F.col("Month") == 1, F.lit(12)).otherwise(F.col("Month") - 1)
    prev = months.select(
        F.col("Year").alias("__py"), F.col("Month").alias("__pm"), F.col("revenue").alias("prev_revenue")
    )
    joined = months.join(prev, (prev_year == F.col("__py")) & (prev_month == F.col("__pm")), "left")
    change = F.try_divide(
        (F.col("revenue") - F.col("prev_revenue")).cast("double"), F.col("prev_revenue").cast("double")
    ) * 100
    return joined.select("Year", "Month", "revenue", "units", "prev_revenue", change.alias("change_pct"))


def category_share_by_year(source: DataFrame) -> DataFrame:
    """Each model category's revenue and share of its year's revenue."""
    per = (
        source.where(F.col("Year").isNotNull())
        .groupBy("Year", model_category("Model_ID").alias("model_category"))
        .agg(F.sum("Revenue").alias("revenue"))
    )
    totals = per.groupBy(F.col("Year").alias("__y")).agg(F.sum("revenue").alias("__total"))
    joined = per.join(totals, per["Year"] == totals["__y"], "inner")
    return joined.select("Year", "model_category", "revenue", ratio("revenue", "__total").alias("share"))


def running_units_by_branch(source: DataFrame) -> DataFrame:
    """Daily units per branch and the running total up to each Date_ID (string order).

    The window runs over one branch's days, which are bounded by the
    calendar, not by the number of sales.
    """
    daily = (
        source.where(F.col("Branch_ID").isNotNull() & F.col("Date_ID").isNotNull())
        .groupBy("Branch_ID", "Date_ID")
        .agg(F.sum("Units_Sold").alias("units"))
    )
    to_date = Window.partitionBy("Branch_ID").orderBy("Date_ID").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "Branch_ID", "Date_ID", "units", F.sum(F.coalesce(F.col("units"), F.lit(0))).over(to_date).alias("cumulative_units")
    )


def revenue_rollup_year_month(source: DataFrame) -> DataFrame:
    """Revenue and row counts per month, per year and overall, in one rollup."""
    rolled = (
        source.where(F.col("Year").isNotNull() & F.col("Month").isNotNull())
        .rollup("Year", "Month")
        .agg(F.sum("Revenue").alias("revenue"), F.count(F.lit(1)).alias("sales_rows"), F.grouping_id().alias("__g"))
    )
    level = F.when(F.col("__g") == 0, "month").when(F.col("__g") == 1, "year").otherwise("all")
    return rolled.select(level.alias("level"), "Year", "Month", "revenue", "sales_rows")


def dealer_count_per_branch(source: DataFrame) -> DataFrame:
    """Per branch: distinct dealers, distinct models and sales rows."""
    return (
        source.where(F.col("Branch_ID").isNotNull())
        .groupBy("Branch_ID")
        .agg(
            F.count_distinct("Dealer_ID").alias("dealers"),
            F.count_distinct("Model_ID").alias("models"),
            F.count(F.lit(1)).alias("sales_rows"),
        )
    )


def model_category_catalog(source: DataFrame) -> DataFrame:
    """Per model category: distinct models, units and revenue."""
    return source.groupBy(model_category("Model_ID").alias("model_category")).agg(
        F.count_distinct("Model_ID").alias("models"),
        F.sum("Units_Sold").alias("units"),
        F.sum("Revenue").alias("revenue"),
    )


def branch_year_over_year(source: DataFrame) -> DataFrame:
    """Branch revenue per year against the same branch's previous year."""
    per = (
        source.where(F.col("Branch_ID").isNotNull() & F.col("Year").isNotNull())
        .groupBy("Branch_ID", "Year")
        .agg(F.sum("Revenue").alias("revenue"))
    )
    prev = per.select(F.col("Branch_ID").alias("__b"), F.col("Year").alias("__y"), F.col("revenue").alias("prev_revenue"))
    joined = per.join(prev, (per["Branch_ID"] == prev["__b"]) & (per["Year"] - 1 == prev["__y"]), "left")
    growth = F.try_divide((F.col("revenue") - F.col("prev_revenue")).cast("double"), F.col("prev_revenue").cast("double"))
    return joined.select("Branch_ID", "Year", "revenue", "prev_revenue", growth.alias("growth"))


def daily_sales_snapshot(source: DataFrame) -> DataFrame:
    """Per Date_ID (NULL its own group): sales rows, revenue, units and active branches."""
    return source.groupBy("Date_ID").agg(
        F.count(F.lit(1)).alias("sales_rows"),
        F.sum("Revenue").alias("revenue"),
        F.sum("Units_Sold").alias("units"),
        F.count_distinct("Branch_ID").alias("branches"),
    )


# Relative rank error of the quantile sketches: 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def revenue_per_unit_quantiles(source: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of revenue per unit per model category."""
    rpu = ratio("Revenue", "Units_Sold")
    values = source.select(model_category("Model_ID").alias("model_category"), rpu.alias("v")).where(
        F.col("model_category").isNotNull() & F.col("v").isNotNull()
    )
    q = F.percentile_approx("v", [0.5, 0.9], QUANTILE_ACCURACY)
    return values.groupBy("model_category").agg(F.count(F.lit(1)).alias("n"), q.alias("__q")).select(
        "model_category", "n", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90")
    )


def approx_distinct_models_per_branch(source: DataFrame) -> DataFrame:
    """Estimated distinct models per branch (HyperLogLog sketch) and exact sales rows.

    The sketch keeps exact coupons while a branch has few models and
    switches to a fixed-size estimate as it grows.
    """
    return (
        source.where(F.col("Branch_ID").isNotNull())
        .groupBy("Branch_ID")
        .agg(F.hll_sketch_agg("Model_ID", 14).alias("__s"), F.count(F.lit(1)).alias("sales_rows"))
        .select("Branch_ID", F.hll_sketch_estimate("__s").alias("models"), "sales_rows")
    )


def arrival_lag_quantiles(source: DataFrame) -> DataFrame:
    """Days between the sale date (00:00 UTC) and ``loaded_at``: median, 99th percentile and maximum per year."""
    sale = calendar_date("Year", "Month", "Day")
    loaded = F.col("loaded_at")
    if dict(source.dtypes)["loaded_at"] == "timestamp":
        # An instant: subtract the epoch microseconds of the sale day's UTC midnight.
        micros = F.unix_micros(loaded) - F.unix_date(sale).cast("long") * F.lit(86_400_000_000)
    else:
        # A wall-clock value in UTC.
        micros = F.timestamp_diff("MICROSECOND", sale.cast("timestamp_ntz"), loaded)
    lag = micros / F.lit(86_400_000_000.0)
    rows = source.select("Year", lag.alias("lag")).where(F.col("lag").isNotNull())
    q = F.percentile_approx("lag", [0.5, 0.99], QUANTILE_ACCURACY)
    return rows.groupBy("Year").agg(F.count(F.lit(1)).alias("n"), q.alias("__q"), F.max("lag").alias("max_lag")).select(
        "Year", "n", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p99"), "max_lag"
    )


def _src(spark: SparkSession, data_dir: str) -> DataFrame:
    return car_sales_source(spark, data_dir)


def revenue_by_branch_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star query: revenue and units by branch name and model category."""
    return revenue_by_branch_category(
        stored_fact(spark, data_dir), stored_dimension(spark, data_dir, DIM_BRANCH), stored_dimension(spark, data_dir, DIM_MODEL)
    )


def gold_revenue_by_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star query: daily revenue by date token."""
    return gold_revenue_by_date(stored_fact(spark, data_dir), stored_dimension(spark, data_dir, DIM_DATE))


def top_dealers_by_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten dealers by revenue."""
    return top_dealers_by_revenue(_src(spark, data_dir))


def yearly_branch_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branches ranked by revenue within each year."""
    return yearly_branch_rank(_src(spark, data_dir))


def monthly_revenue_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue with the change from the previous month."""
    return monthly_revenue_trend(_src(spark, data_dir))


def category_share_by_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model category shares of yearly revenue."""
    return category_share_by_year(_src(spark, data_dir))


def running_units_by_branch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily units per branch with the running total."""
    return running_units_by_branch(_src(spark, data_dir))


def revenue_rollup_year_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue by month with yearly subtotals and a grand total."""
    return revenue_rollup_year_month(_src(spark, data_dir))


def dealer_count_per_branch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dealers, models and sales per branch."""
    return dealer_count_per_branch(_src(spark, data_dir))


def model_category_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model categories with model counts, units and revenue."""
    return model_category_catalog(_src(spark, data_dir))


def branch_year_over_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branch revenue against the previous year."""
    return branch_year_over_year(_src(spark, data_dir))


def daily_sales_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals per date token."""
    return daily_sales_snapshot(_src(spark, data_dir))


def revenue_per_unit_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate revenue-per-unit quantiles per model category."""
    return revenue_per_unit_quantiles(_src(spark, data_dir))


def approx_distinct_models_per_branch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct models per branch."""
    return approx_distinct_models_per_branch(_src(spark, data_dir))


def arrival_lag_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate arrival-lag distribution per sales year."""
    return arrival_lag_quantiles(_src(spark, data_dir))


REVENUE_BY_BRANCH_CATEGORY_SQL = """
SELECT b.BranchName, m.model_category, CAST(SUM(f.Revenue) AS BIGINT) AS revenue,
       CAST(SUM(f.Units_Sold) AS BIGINT) AS units, CAST(COUNT(*) AS BIGINT) AS fact_rows
FROM stored_fact f
LEFT JOIN stored_dim_branch b ON f.dim_branch_key = b.dim_branch_key
LEFT JOIN stored_dim_model m ON f.dim_model_key = m.dim_model_key
GROUP BY b.BranchName, m.model_category
"""

GOLD_REVENUE_BY_DATE_SQL = """
SELECT d.Date_ID, CAST(SUM(f.Revenue) AS BIGINT) AS revenue, CAST(SUM(f.Units_Sold) AS BIGINT) AS units,
       CAST(COUNT(*) AS BIGINT) AS fact_rows
FROM stored_fact f LEFT JOIN stored_dim_date d ON f.dim_date_key = d.dim_date_key
GROUP BY d.Date_ID
"""

TOP_DEALERS_BY_REVENUE_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY revenue DESC NULLS LAST, Dealer_ID) AS INTEGER) AS "rank", Dealer_ID, revenue
FROM (SELECT Dealer_ID, CAST(SUM(Revenue) AS BIGINT) AS revenue FROM car_sales_source
      WHERE Dealer_ID IS NOT NULL GROUP BY Dealer_ID) t
ORDER BY revenue DESC NULLS LAST, Dealer_ID LIMIT 10
"""

YEARLY_BRANCH_RANK_SQL = """
SELECT "Year", Branch_ID, revenue,
       CAST(DENSE_RANK() OVER (PARTITION BY "Year" ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS "rank"
FROM (SELECT "Year", Branch_ID, CAST(SUM(Revenue) AS BIGINT) AS revenue FROM car_sales_source
      WHERE "Year" IS NOT NULL AND Branch_ID IS NOT NULL GROUP BY "Year", Branch_ID) t
"""

MONTHLY_REVENUE_TREND_SQL = """
WITH m AS (SELECT "Year", "Month", CAST(SUM(Revenue) AS BIGINT) AS revenue, CAST(SUM(Units_Sold) AS BIGINT) AS units
           FROM car_sales_source WHERE "Year" IS NOT NULL AND "Month" IS NOT NULL GROUP BY "Year", "Month")
SELECT m."Year", m."Month", m.revenue, m.units, p.revenue AS prev_revenue,
       CASE WHEN p.revenue = 0 THEN NULL
            ELSE CAST(m.revenue - p.revenue AS DOUBLE) / CAST(p.revenue AS DOUBLE) * 100 END AS change_pct
FROM m LEFT JOIN m p
  ON p."Year" = CASE WHEN m."Month" = 1 THEN m."Year" - 1 ELSE m."Year" END
 AND p."Month" = CASE WHEN m."Month" = 1 THEN 12 ELSE m."Month" - 1 END
"""

_CATEGORY = ("CASE WHEN Model_ID IS NULL THEN NULL WHEN strpos(Model_ID, '-') = 0 THEN Model_ID "
             "ELSE substr(Model_ID, 1, strpos(Model_ID, '-') - 1) END")

CATEGORY_SHARE_BY_YEAR_SQL = f"""
WITH c AS (SELECT "Year", {_CATEGORY} AS model_category, CAST(SUM(Revenue) AS BIGINT) AS revenue
           FROM car_sales_source WHERE "Year" IS NOT NULL GROUP BY ALL),
     t AS (SELECT "Year", SUM(revenue) AS total FROM c GROUP BY "Year")
SELECT c."Year", c.model_category, c.revenue,
       CASE WHEN t.total = 0 THEN NULL ELSE CAST(c.revenue AS DOUBLE) / CAST(t.total AS DOUBLE) END AS share
FROM c JOIN t ON c."Year" = t."Year"
"""

RUNNING_UNITS_BY_BRANCH_SQL = """
SELECT Branch_ID, Date_ID, units,
       CAST(SUM(COALESCE(units, 0)) OVER (PARTITION BY Branch_ID ORDER BY Date_ID
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_units
FROM (SELECT Branch_ID, Date_ID, CAST(SUM(Units_Sold) AS BIGINT) AS units FROM car_sales_source
      WHERE Branch_ID IS NOT NULL AND Date_ID IS NOT NULL GROUP BY Branch_ID, Date_ID) t
"""

REVENUE_ROLLUP_YEAR_MONTH_SQL = """
SELECT CASE GROUPING("Year", "Month") WHEN 0 THEN 'month' WHEN 1 THEN 'year' ELSE 'all' END AS level,
       "Year", "Month", CAST(SUM(Revenue) AS BIGINT) AS revenue, CAST(COUNT(*) AS BIGINT) AS sales_rows
FROM car_sales_source WHERE "Year" IS NOT NULL AND "Month" IS NOT NULL
GROUP BY ROLLUP ("Year", "Month")
"""

DEALER_COUNT_PER_BRANCH_SQL = """
SELECT Branch_ID, CAST(COUNT(DISTINCT Dealer_ID) AS BIGINT) AS dealers, CAST(COUNT(DISTINCT Model_ID) AS BIGINT) AS models,
       CAST(COUNT(*) AS BIGINT) AS sales_rows
FROM car_sales_source WHERE Branch_ID IS NOT NULL GROUP BY Branch_ID
"""

MODEL_CATEGORY_CATALOG_SQL = f"""
SELECT {_CATEGORY} AS model_category, CAST(COUNT(DISTINCT Model_ID) AS BIGINT) AS models,
       CAST(SUM(Units_Sold) AS BIGINT) AS units, CAST(SUM(Revenue) AS BIGINT) AS revenue
FROM car_sales_source GROUP BY ALL
"""

BRANCH_YEAR_OVER_YEAR_SQL = """
WITH b AS (SELECT Branch_ID, "Year", CAST(SUM(Revenue) AS BIGINT) AS revenue FROM car_sales_source
           WHERE Branch_ID IS NOT NULL AND "Year" IS NOT NULL GROUP BY Branch_ID, "Year")
SELECT b.Branch_ID, b."Year", b.revenue, p.revenue AS prev_revenue,
       CASE WHEN p.revenue = 0 THEN NULL
            ELSE CAST(b.revenue - p.revenue AS DOUBLE) / CAST(p.revenue AS DOUBLE) END AS growth
FROM b LEFT JOIN b p ON p.Branch_ID = b.Branch_ID AND p."Year" = b."Year" - 1
"""

DAILY_SALES_SNAPSHOT_SQL = """
SELECT Date_ID, CAST(COUNT(*) AS BIGINT) AS sales_rows, CAST(SUM(Revenue) AS BIGINT) AS revenue,
       CAST(SUM(Units_Sold) AS BIGINT) AS units, CAST(COUNT(DISTINCT Branch_ID) AS BIGINT) AS branches
FROM car_sales_source GROUP BY Date_ID
"""
