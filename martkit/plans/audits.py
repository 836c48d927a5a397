"""Data-quality audits of the source table and the stored gold tables.

Each audit is one or two aggregations; partial aggregation runs before
every shuffle, so a hot key or a large group of copies is combined on the
map side instead of landing whole in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.plans.inputs import car_sales_source, stored_dimension, stored_fact
from martkit.schema import DIM_BRANCH, DIMENSION_LABELS, DIMENSIONS, FACT_KEYS, SALES_COLUMNS, dimension_for_key


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def duplicate_load_audit(source: DataFrame) -> DataFrame:
    """Sales inserted more than once: groups of equal business columns (NULL equal to NULL).

    Nearly all sales differ, so combining them before the shuffle would only
    fill the memory of the tasks that read the source.
    """
    return (
        source.repartition(*SALES_COLUMNS)
        .groupBy(*SALES_COLUMNS)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .where(F.col("copies") >= 2)
    )


def member_name_conflicts(source: DataFrame) -> DataFrame:
    """Branch and dealer IDs that occur with two or more distinct non-null names."""
    parts = []
    for label, id_col, name_col in (("branch", "Branch_ID", "BranchName"), ("dealer", "Dealer_ID", "DealerName")):
        pairs = (
            source.where(F.col(id_col).isNotNull() & F.col(name_col).isNotNull())
            .select(F.col(id_col).alias("member_id"), F.col(name_col).alias("name"))
            .distinct()
        )
        parts.append(
            pairs.groupBy("member_id")
            .agg(F.count(F.lit(1)).alias("name_count"), F.array_sort(F.collect_list("name")).alias("names"))
            .where(F.col("name_count") >= 2)
            .select(F.lit(label).alias("dimension"), "member_id", "name_count", "names")
        )
    return _union(parts)


NULL_AUDIT_COLUMNS = ("Branch_ID", "Dealer_ID", "Model_ID", "Date_ID", "Revenue", "Units_Sold")


def null_key_audit(source: DataFrame) -> DataFrame:
    """NULL counts of the business keys and measures, in one pass over the source."""
    counts = source.agg(
        F.count(F.lit(1)).alias("__total"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in NULL_AUDIT_COLUMNS],
    )
    pairs = ", ".join(f"'{c}', `{c}`" for c in NULL_AUDIT_COLUMNS)
    long = counts.selectExpr(f"stack({len(NULL_AUDIT_COLUMNS)}, {pairs}) AS (column_name, null_rows)", "__total")
    return long.select(
        "column_name",
        F.col("null_rows").cast("long").alias("null_rows"),
        F.col("__total").cast("long").alias("total_rows"),
        F.coalesce(F.try_divide(F.col("null_rows").cast("double"), F.col("__total").cast("double")), F.lit(0.0)).alias("null_share"),
    )


def date_token_conflicts(source: DataFrame) -> DataFrame:
    """Date_ID tokens paired with two or more distinct complete (Year, Month, Day) triples."""
    complete = F.col("Year").isNotNull() & F.col("Month").isNotNull() & F.col("Day").isNotNull()
    triple = F.when(complete, F.struct("Year", "Month", "Day"))
    return (
        source.where(F.col("Date_ID").isNotNull())
        .groupBy("Date_ID")
        .agg(F.count_distinct(triple).alias("date_count"), F.count(F.lit(1)).alias("rows"))
        .where(F.col("date_count") >= 2)
    )


def well_formed_date_id(c: str = "Date_ID"):
    """'DT' followed by exactly five ASCII digits."""
    return (F.length(c) == 7) & F.col(c).rlike("^DT[0-9]{5}$")


def date_token_width_audit(source: DataFrame) -> DataFrame:
    """Date_ID values that are not 'DT' plus five digits, and whether they sort above every good one."""
    ids = source.where(F.col("Date_ID").isNotNull()).groupBy("Date_ID").agg(F.count(F.lit(1)).alias("rows"))
    # One scalar: the greatest well-formed token.
    top = ids.where(well_formed_date_id()).agg(F.max("Date_ID")).first()[0]
    above = F.lit(True) if top is None else (F.col("Date_ID") > F.lit(top))
    return ids.where(~well_formed_date_id()).select("Date_ID", "rows", above.alias("sorts_above_max"))


def branch_rename_history(source: DataFrame) -> DataFrame:
    """Each (Branch_ID, BranchName) in use, with its first and last Date_ID and row count."""
    return (
        source.where(F.col("Branch_ID").isNotNull())
        .groupBy("Branch_ID", "BranchName")
        .agg(
            F.min("Date_ID").alias("first_date_id"),
            F.max("Date_ID").alias("last_date_id"),
            F.count(F.lit(1)).alias("rows"),
        )
    )


def stored_dim_anomalies(dims: dict[str, DataFrame]) -> DataFrame:
    """Stored dimension rows with a NULL business key or a business key stored twice."""
    parts = []
    for spec in DIMENSIONS:
        dim = dims[spec.name]
        bk, key = spec.business_key, spec.surrogate_key
        label = F.lit(DIMENSION_LABELS[spec.name])
        nulls = dim.where(F.col(bk).isNull()).select(
            label.alias("dimension"), F.lit(None).cast("string").alias("member_id"), F.col(key).alias("dim_key"), F.lit("null_key").alias("issue")
        )
        repeated_ids = dim.where(F.col(bk).isNotNull()).groupBy(bk).count().where(F.col("count") >= 2).select(bk)
        repeated = dim.join(repeated_ids, bk, "left_semi").select(
            label.alias("dimension"), F.col(bk).alias("member_id"), F.col(key).alias("dim_key"), F.lit("repeated_key").alias("issue")
        )
        parts += [nulls, repeated]
    return _union(parts)


def orphan_fact_keys(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Fact keys that point to no stored member, with how many fact rows hold them."""
    parts = []
    for key in FACT_KEYS:
        spec = dimension_for_key(key)
        used = fact.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("fact_rows"))
        stored = dims[spec.name].select(key)
        parts.append(
            used.join(stored, key, "left_anti").select(
                F.lit(DIMENSION_LABELS[spec.name]).alias("dimension"), F.col(key).alias("dim_key"), "fact_rows"
            )
        )
    return _union(parts)


def duplicate_fact_grains(fact: DataFrame) -> DataFrame:
    """Fact grains (NULL equal to NULL) that occur more than once."""
    return (
        fact.groupBy(*FACT_KEYS)
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("Revenue").alias("revenue"))
        .where(F.col("rows") >= 2)
    )


def fact_source_reconciliation(source: DataFrame, fact: DataFrame, dim_branch: DataFrame) -> DataFrame:
    """Revenue per Branch_ID in the source against the stored fact, and the difference."""
    src = source.where(F.col("Branch_ID").isNotNull()).groupBy("Branch_ID").agg(F.sum("Revenue").alias("source_revenue"))
    # Sum per key first: the fact shrinks to one row per key before the join.
    per_key = fact.where(F.col("dim_branch_key").isNotNull()).groupBy("dim_branch_key").agg(F.sum("Revenue").alias("__rev"))
    branches = dim_branch.where(F.col("Branch_ID").isNotNull()).select("Branch_ID", "dim_branch_key")
    fct = per_key.join(branches, "dim_branch_key").groupBy("Branch_ID").agg(F.sum("__rev").alias("fact_revenue"))
    both = src.join(fct, "Branch_ID", "full_outer")
    diff = F.coalesce(F.col("source_revenue"), F.lit(0)) - F.coalesce(F.col("fact_revenue"), F.lit(0))
    return both.select("Branch_ID", "source_revenue", "fact_revenue", diff.cast("long").alias("difference"))


def _dims(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {spec.name: stored_dimension(spark, data_dir, spec) for spec in DIMENSIONS}


def duplicate_load_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales loaded into the source more than once."""
    return duplicate_load_audit(car_sales_source(spark, data_dir))


def member_name_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branch and dealer IDs used with more than one name."""
    return member_name_conflicts(car_sales_source(spark, data_dir))


def null_key_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing business keys and measures in the source."""
    return null_key_audit(car_sales_source(spark, data_dir))


def date_token_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date_ID tokens that stand for more than one calendar date."""
    return date_token_conflicts(car_sales_source(spark, data_dir))


def date_token_width_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date_ID values that break the string order the watermark relies on."""
    return date_token_width_audit(car_sales_source(spark, data_dir))


def branch_rename_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branch names over time."""
    return branch_rename_history(car_sales_source(spark, data_dir))


def stored_dim_anomalies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored dimension rows that break one row per member."""
    return stored_dim_anomalies(_dims(spark, data_dir))


def orphan_fact_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored fact keys without a stored member."""
    return orphan_fact_keys(stored_fact(spark, data_dir), _dims(spark, data_dir))


def duplicate_fact_grains_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored fact grains that a keyed merge would reject."""
    return duplicate_fact_grains(stored_fact(spark, data_dir))


def fact_source_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per branch: source table against stored fact."""
    return fact_source_reconciliation(
        car_sales_source(spark, data_dir), stored_fact(spark, data_dir), stored_dimension(spark, data_dir, DIM_BRANCH)
    )


_BUSINESS = (
    "Branch_ID, Dealer_ID, Model_ID, Revenue, Units_Sold, Date_ID, \"Day\", \"Month\", \"Year\", "
    "BranchName, DealerName, Product_Name"
)

DUPLICATE_LOAD_AUDIT_SQL = f"""
SELECT {_BUSINESS}, CAST(COUNT(*) AS BIGINT) AS copies,
       MIN(loaded_at) AS first_loaded_at, MAX(loaded_at) AS last_loaded_at
FROM car_sales_source GROUP BY {_BUSINESS} HAVING COUNT(*) >= 2
"""

MEMBER_NAME_CONFLICTS_SQL = """
WITH p AS (
  SELECT DISTINCT 'branch' AS dimension, Branch_ID AS member_id, BranchName AS name FROM car_sales_source
  WHERE Branch_ID IS NOT NULL AND BranchName IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'dealer', Dealer_ID, DealerName FROM car_sales_source
  WHERE Dealer_ID IS NOT NULL AND DealerName IS NOT NULL)
SELECT dimension, member_id, CAST(COUNT(*) AS BIGINT) AS name_count, list_sort(list(name)) AS names
FROM p GROUP BY dimension, member_id HAVING COUNT(*) >= 2
"""

NULL_KEY_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, CAST(COUNT(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_rows,
       CAST(COUNT(*) AS BIGINT) AS total_rows,
       CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE CAST(COUNT(*) FILTER (WHERE {c} IS NULL) AS DOUBLE) / COUNT(*) END AS null_share
FROM car_sales_source"""
    for c in NULL_AUDIT_COLUMNS
)

DATE_TOKEN_CONFLICTS_SQL = """
SELECT Date_ID,
       CAST(COUNT(DISTINCT CASE WHEN "Year" IS NOT NULL AND "Month" IS NOT NULL AND "Day" IS NOT NULL
                            THEN ("Year", "Month", "Day") END) AS BIGINT) AS date_count,
       CAST(COUNT(*) AS BIGINT) AS "rows"
FROM car_sales_source WHERE Date_ID IS NOT NULL GROUP BY Date_ID
HAVING date_count >= 2
"""

DATE_TOKEN_WIDTH_AUDIT_SQL = """
WITH ids AS (SELECT Date_ID, COUNT(*) AS n FROM car_sales_source WHERE Date_ID IS NOT NULL GROUP BY Date_ID),
     top AS (SELECT MAX(Date_ID) AS m FROM ids WHERE regexp_full_match(Date_ID, 'DT[0-9]{5}'))
SELECT Date_ID, CAST(n AS BIGINT) AS "rows", COALESCE(Date_ID > (SELECT m FROM top), true) AS sorts_above_max
FROM ids WHERE NOT regexp_full_match(Date_ID, 'DT[0-9]{5}')
"""

BRANCH_RENAME_HISTORY_SQL = """
SELECT Branch_ID, BranchName, MIN(Date_ID) AS first_date_id, MAX(Date_ID) AS last_date_id,
       CAST(COUNT(*) AS BIGINT) AS "rows"
FROM car_sales_source WHERE Branch_ID IS NOT NULL GROUP BY Branch_ID, BranchName
"""

STORED_DIM_ANOMALIES_SQL = " UNION ALL ".join(
    f"""SELECT '{label}' AS dimension, CAST(NULL AS VARCHAR) AS member_id, {key} AS dim_key, 'null_key' AS issue
FROM stored_{name} WHERE {bk} IS NULL
UNION ALL
SELECT '{label}', {bk}, {key}, 'repeated_key' FROM stored_{name}
WHERE {bk} IN (SELECT {bk} FROM stored_{name} WHERE {bk} IS NOT NULL GROUP BY {bk} HAVING COUNT(*) >= 2)"""
    for label, name, bk, key in (
        ("branch", "dim_branch", "Branch_ID", "dim_branch_key"),
        ("dealer", "dim_dealer", "Dealer_ID", "dim_dealer_key"),
        ("model", "dim_model", "Model_ID", "dim_model_key"),
        ("date", "dim_date", "Date_ID", "dim_date_key"),
    )
)

ORPHAN_FACT_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{label}' AS dimension, {key} AS dim_key, CAST(COUNT(*) AS BIGINT) AS fact_rows
FROM stored_fact f WHERE {key} IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stored_{name} d WHERE d.{key} = f.{key})
GROUP BY {key}"""
    for label, name, key in (
        ("dealer", "dim_dealer", "dim_dealer_key"),
        ("branch", "dim_branch", "dim_branch_key"),
        ("model", "dim_model", "dim_model_key"),
        ("date", "dim_date", "dim_date_key"),
    )
)

DUPLICATE_FACT_GRAINS_SQL = """
SELECT dim_dealer_key, dim_branch_key, dim_model_key, dim_date_key,
       CAST(COUNT(*) AS BIGINT) AS "rows", CAST(SUM(Revenue) AS BIGINT) AS revenue
FROM stored_fact GROUP BY dim_dealer_key, dim_branch_key, dim_model_key, dim_date_key
HAVING COUNT(*) >= 2
"""

FACT_SOURCE_RECONCILIATION_SQL = """
WITH s AS (SELECT Branch_ID, CAST(SUM(Revenue) AS BIGINT) AS source_revenue FROM car_sales_source
           WHERE Branch_ID IS NOT NULL GROUP BY Branch_ID),
     f AS (SELECT d.Branch_ID, CAST(SUM(x.Revenue) AS BIGINT) AS fact_revenue
           FROM stored_fact x JOIN stored_dim_branch d ON x.dim_branch_key = d.dim_branch_key
           WHERE d.Branch_ID IS NOT NULL GROUP BY d.Branch_ID)
SELECT COALESCE(s.Branch_ID, f.Branch_ID) AS Branch_ID, s.source_revenue, f.fact_revenue,
       CAST(COALESCE(s.source_revenue, 0) - COALESCE(f.fact_revenue, 0) AS BIGINT) AS difference
FROM s FULL OUTER JOIN f ON s.Branch_ID = f.Branch_ID
"""
