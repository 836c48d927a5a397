import pytest

from martkit.session import new_run_dir
from martkit.sources.tables import Warehouse, file_inventory


def test_versions_and_failed_write(spark):
    wh = Warehouse(spark, new_run_dir(spark, "wh"))
    assert wh.read("t", schema="a int" and None, seed=spark.createDataFrame([(0,)], "a int")).count() == 1
    wh.write(spark.createDataFrame([(1,), (2,)], "a int"), "t")
    wh.write(spark.createDataFrame([(3,)], "a int"), "t")
    assert [r.a for r in wh.read("t").collect()] == [3]
    assert len(wh.versions("t")) == 2
    bad = spark.createDataFrame([("x",)], "s string").selectExpr("assert_true(s = 'y') AS a")
    with pytest.raises(Exception):
        wh.write(bad, "t")
    # The failed write left no committed version: readers still see the last good one.
    assert [r.a for r in wh.read("t").collect()] == [3]
    wh.write(spark.createDataFrame([(4,)], "a int"), "t")
    assert [r.a for r in wh.read("t").collect()] == [4]


def test_register_points_catalog_at_current_version(spark):
    wh = Warehouse(spark, new_run_dir(spark, "cat"))
    wh.write(spark.createDataFrame([(1,)], "a int"), "dim_x")
    name = wh.register("dim_x", "martkit_test_gold")
    assert spark.table(name).count() == 1
    wh.write(spark.createDataFrame([(1,), (2,)], "a int"), "dim_x")
    wh.register("dim_x", "martkit_test_gold")
    assert spark.table(name).count() == 2


def test_file_inventory_counts_rows(spark):
    path = f"{new_run_dir(spark, 'inv')}/t"
    spark.range(10).repartition(2).write.parquet(path)
    inv = file_inventory(spark, path).collect()
    assert sum(r.row_count for r in inv) == 10 and all(r.file_size > 0 for r in inv)
