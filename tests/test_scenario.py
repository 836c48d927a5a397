"""Two loads of hand-written sales through extract, silver, dimensions and fact.

The rows are made up for the test; each one exercises one rule (quoted
comma, renames, a key with no hyphen, zero units, a duplicate grain, a
NULL business key and a late row).
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martkit.operators.compare import multiset_differs
from martkit.plans.extracts import ExtractPipeline, reset_reload
from martkit.plans.facts import fact_build
from martkit.plans.star import star_refresh
from martkit.schema import SALES_COLUMNS
from martkit.session import new_run_dir
from martkit.sources.tables import Warehouse

T1 = dt.datetime(2020, 1, 1, 10, 0)
T2 = dt.datetime(2020, 1, 5, 10, 0)

ROWS = [
    (1, "B1", "D1", "Aa-M1", 100, 4, "DT00001", "North", "Able, Inc"),
    (1, "B2", "D1", "Bb-M2-X", 7, 2, "DT00002", "South", "Able, Inc"),
    (1, "B2", "D2", "PLAIN", 50, 0, "DT00002", "South", None),
    (2, "B1", "D1", "Aa-M1", 30, 1, "DT00003", "East", "Able, Inc"),
    (2, "B0", "D2", "-M3", 40, 2, "DT00003", "West", None),
    (2, "B0", "D2", "-M3", 20, 2, "DT00003", "West", None),
    (2, None, "D1", "Aa-M1", 10, 1, "DT00004", None, "Able, Inc"),
    (2, "B2", "D1", "Aa-M1", 99, 1, "DT00002", "South", "Able, Inc"),
]

SOURCE_DDL = (
    "Branch_ID string, Dealer_ID string, Model_ID string, Revenue bigint, Units_Sold bigint, Date_ID string, "
    "Day int, Month int, Year int, BranchName string, DealerName string, Product_Name string, loaded_at timestamp_ntz"
)


@pytest.fixture(scope="module")
def source(spark):
    rows = [
        (b, d, m, r, u, date, 1, 1, 2020, bn, dn, "P", T1 if load == 1 else T2)
        for load, b, d, m, r, u, date, bn, dn in ROWS
    ]
    return spark.createDataFrame(rows, SOURCE_DDL)


def runs(spark, *times):
    return spark.createDataFrame([(i + 1, t, True) for i, t in enumerate(times)], "run_id bigint, run_at timestamp_ntz, copy_ok boolean")


def dim_map(df, bk, key, attr=None):
    return {r[bk]: (r[key], r[attr]) if attr else r[key] for r in df.collect()}


def test_two_loads_then_idle_run_then_reset(spark, source):
    root = new_run_dir(spark, "scenario")
    pipe = ExtractPipeline(spark, root)
    gold = Warehouse(spark, f"{root}/gold")
    t1_run = T1 + dt.timedelta(hours=1)
    t2_run = T2 + dt.timedelta(hours=1)

    pipe.replay(source, runs(spark, t1_run))
    assert pipe.control.current() == "DT00002"
    bronze = pipe.bronze().select(*SALES_COLUMNS)
    assert bronze.count() == 3
    first = star_refresh(gold, bronze)
    assert first["silver"].count() == 3
    assert dim_map(first["dim_branch"], "Branch_ID", "dim_branch_key", "BranchName") == {"B1": (1, "North"), "B2": (2, "South")}
    assert dim_map(first["dim_dealer"], "Dealer_ID", "dim_dealer_key") == {"D1": 1, "D2": 2}
    assert dim_map(first["dim_model"], "Model_ID", "dim_model_key", "model_category") == {
        "Aa-M1": (1, "Aa"), "Bb-M2-X": (2, "Bb"), "PLAIN": (3, "PLAIN")}
    assert sorted(dim_map(first["dim_date"], "Date_ID", "dim_date_key").values()) == [1, 2]
    fact = first["factsales"]
    assert sorted((r.RevenuePerUnit is None, r.RevenuePerUnit) for r in fact.collect()) == [
        (False, 3.5), (False, 25.0), (True, None)]
    assert fact.agg(F.sum("Revenue")).first()[0] == 157

    pipe.replay(source, runs(spark, t1_run, t2_run))
    assert pipe.control.current() == "DT00004"
    bronze = pipe.bronze().select(*SALES_COLUMNS)
    assert bronze.count() == 7
    second = star_refresh(gold, bronze)
    assert dim_map(second["dim_branch"], "Branch_ID", "dim_branch_key", "BranchName") == {
        "B1": (1, "East"), "B2": (2, "South"), "B0": (3, "West")}
    assert dim_map(second["dim_dealer"], "Dealer_ID", "dim_dealer_key") == {"D1": 1, "D2": 2}
    assert dim_map(second["dim_model"], "Model_ID", "dim_model_key", "model_category")["-M3"] == (4, "")
    assert sorted(dim_map(second["dim_date"], "Date_ID", "dim_date_key").values()) == [1, 2, 3, 4]
    fact = second["factsales"]
    assert fact.count() == 6
    assert fact.agg(F.sum("Revenue")).first()[0] == 257
    assert fact.where(F.col("Revenue") == 60).select("Units_Sold", "RevenuePerUnit").first() == (4, 15.0)
    dims = {k: second[k] for k in ("dim_branch", "dim_dealer", "dim_model", "dim_date")}
    overwrite = fact_build(second["silver"], dims, mode="overwrite")
    assert overwrite.count() == 7
    assert overwrite.agg(F.sum("Revenue")).first()[0] == 257

    # A third run with no new input changes nothing, even in a new session.
    again = spark.newSession()
    pipe3 = ExtractPipeline(again, root)
    pipe3.replay(source, runs(again, t1_run, t2_run, T2 + dt.timedelta(days=3)))
    assert pipe3.control.current() == "DT00004"
    third = star_refresh(Warehouse(again, f"{root}/gold"), pipe3.bronze().select(*SALES_COLUMNS))
    for name in ("silver", "dim_branch", "dim_dealer", "dim_model", "dim_date", "factsales"):
        assert not multiset_differs(second[name], third[name]), name

    reloaded = reset_reload(pipe3, source.drop("loaded_at"), f"{root}/bronze_reload", 4)
    assert reloaded.count() == 8
    assert pipe3.control.current() == "DT00004"


def test_failed_copy_keeps_watermark_and_empty_source_lands_nothing(spark, source):
    pipe = ExtractPipeline(spark, new_run_dir(spark, "failed"))
    schedule = spark.createDataFrame(
        [(1, T1 + dt.timedelta(hours=1), False), (2, T1 + dt.timedelta(hours=2), True)],
        "run_id bigint, run_at timestamp_ntz, copy_ok boolean",
    )
    results = pipe.replay(source, schedule)
    assert [(r.rows_landed, r.watermark_after) for r in results] == [(0, "DT00000"), (3, "DT00002")]

    empty = ExtractPipeline(spark, new_run_dir(spark, "empty"))
    results = empty.replay(source.limit(0), schedule)
    assert [r.watermark_after for r in results] == ["DT00000", "DT00000"]
    assert empty.bronze().count() == 0


def test_restart_after_crash_does_not_duplicate(spark, source):
    from martkit.operators.extract import ExtractInterrupted

    root = new_run_dir(spark, "crash")
    schedule = runs(spark, T1 + dt.timedelta(hours=1), T2 + dt.timedelta(hours=1))
    with pytest.raises(ExtractInterrupted):
        ExtractPipeline(spark, root).replay(source, schedule, interrupt_first_landing=True)
    resumed = ExtractPipeline(spark.newSession(), root)
    resumed.replay(source, schedule)
    clean = ExtractPipeline(spark, new_run_dir(spark, "clean"))
    clean.replay(source, schedule)
    assert not multiset_differs(resumed.bronze(), clean.bronze())
    assert resumed.bronze().count() == 7
