"""Small operators: projections, member helpers, typed mapping and table helpers."""

import pytest
from pyspark.sql import functions as F

from martkit.operators.members import distinct_members, existing_members, key_lookup, new_members
from martkit.operators.typing import TypedMappingError, typed_mapping
from martkit.session import new_run_dir
from martkit.sources.tables import parquet_overwrite, parquet_scan, path_sql, table_or_empty


def test_typed_mapping_strict_and_lenient(spark):
    df = spark.createDataFrame([("B1", " 12 ", "3"), ("B2", "1.5", "x")], "b string, r string, d string")
    mapping = [("b", "Branch_ID", "string"), ("r", "Revenue", "bigint"), ("d", "Day", "int")]
    with pytest.raises(TypedMappingError):
        typed_mapping(df, mapping)
    got = typed_mapping(df, mapping, on_error="null").collect()
    assert [tuple(r) for r in got] == [("B1", 12, 3), ("B2", None, None)]
    assert typed_mapping(df.limit(1), mapping).dtypes == [("Branch_ID", "string"), ("Revenue", "bigint"), ("Day", "int")]


def test_member_helpers(spark):
    silver = spark.createDataFrame([("B1", "N"), ("B1", "N"), ("B1", "E"), ("B2", "S"), (None, "X")], "Branch_ID string, BranchName string")
    # Distinct over the whole row: a renamed member appears twice.
    assert distinct_members(silver, ["Branch_ID", "BranchName"]).count() == 4
    dim = spark.createDataFrame([("B1", "N", 1)], "Branch_ID string, BranchName string, dim_branch_key bigint")
    looked = key_lookup(silver, dim, "Branch_ID", "dim_branch_key")
    assert looked.count() == 5 and existing_members(looked, "dim_branch_key").count() == 3
    assert sorted(r[0] for r in new_members(silver.select("Branch_ID").distinct(), dim, "Branch_ID").collect() if r[0]) == ["B2"]


def test_path_sql_overwrite_and_table_or_empty(spark):
    path = f"{new_run_dir(spark, 'ops')}/t"
    parquet_overwrite(spark.createDataFrame([(1, "a"), (2, "b")], "n int, s string"), path)
    parquet_overwrite(spark.createDataFrame([(3, "c")], "n int, s string"), path)
    assert [r.n for r in path_sql(spark, path, ["n"]).collect()] == [3]
    like = parquet_scan(spark, path)
    empty = table_or_empty(spark, "martkit_no_such_table", like)
    assert empty.count() == 0 and empty.columns == ["n", "s"]


def test_grouped_sum_sort_and_string_cast(spark):
    df = spark.createDataFrame([(2020, "A", 1), (2020, "A", None), (2019, "B", 5), (2020, "C", 7)], "y int, b string, u bigint")
    report = df.groupBy("y", "b").agg(F.sum("u").alias("t")).orderBy(F.col("y").asc(), F.col("t").desc())
    assert [tuple(r) for r in report.collect()] == [(2019, "B", 5), (2020, "C", 7), (2020, "A", 1)]
    assert df.select(F.col("u").cast("string")).first()[0] == "1"
    assert df.agg(F.count(F.lit(1))).first()[0] == 4
