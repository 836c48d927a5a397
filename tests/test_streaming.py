"""Streaming jobs over files the test writes itself, stopped and restarted between arrivals.

The sales rows are made up for the test.
"""

import datetime as dt


from martkit.operators.date_parts import PartitionedFact
from martkit.schema import DIM_BRANCH, DIMENSIONS, FACT_SCHEMA
from martkit.plans.live import with_business_keys
from martkit.session import new_run_dir
from martkit.sources.tables import HadoopFiles, Warehouse
from martkit.streaming.common import file_stream
from martkit.streaming.gold import upsert_dimension_stream, upsert_fact_stream
from martkit.streaming.source_jobs import UNITS_REPORT_TABLE, land_in_bronze, running_units_report

DDL = (
    "Branch_ID string, Dealer_ID string, Model_ID string, Revenue bigint, Units_Sold bigint, Date_ID string, "
    "Day int, Month int, Year int, BranchName string, DealerName string, Product_Name string, loaded_at timestamp_ntz"
)


def row(branch, name, date_id, units, hour):
    return (branch, "D1", "Aa-M1", 10, units, date_id, 1, 1, 2020, name, "Dealer", "P", dt.datetime(2020, 1, 1, hour))


ARRIVALS = [
    [row("B1", "North", "DT00002", 1, 1), row("B2", "South", "DT00002", 2, 1)],
    [row("B1", "Old North", "DT00001", 4, 2), row(None, None, "DT00003", 3, 2)],
    [row("B3", "West", "DT00004", None, 3), row("B1", "East", "DT00005", 5, 3)],
]


def arrive(spark, watch, i):
    path = f"{watch}_staging/{i}"
    spark.createDataFrame(ARRIVALS[i], DDL).coalesce(1).write.parquet(path)
    fs = HadoopFiles(spark)
    fs.mkdirs(watch)
    for f in fs.list_files(path):
        if f.startswith("part-"):
            fs.rename(f"{path}/{f}", f"{watch}/{i}-{f}")


def test_bronze_report_and_dimension_survive_restarts(spark):
    run = new_run_dir(spark, "stream")
    watch = f"{run}/watch"
    schema = spark.createDataFrame([], DDL).schema
    gold = Warehouse(spark, f"{run}/gold")
    seed = spark.createDataFrame([("B1", "Stored", 7), ("B9", "Kept", 9)], "Branch_ID string, BranchName string, dim_branch_key bigint")
    for i in range(len(ARRIVALS)):
        arrive(spark, watch, i)
        # Each arrival restarts all three queries from their checkpoints.
        land_in_bronze(file_stream(spark, watch, "parquet", schema), f"{run}/bronze", f"{run}/ck_bronze")
        running_units_report(file_stream(spark, watch, "parquet", schema), gold, f"{run}/ck_units")
        upsert_dimension_stream(file_stream(spark, watch, "parquet", schema), gold, DIM_BRANCH, f"{run}/ck_dim", seed=seed)

    bronze = spark.read.parquet(f"{run}/bronze")
    assert bronze.count() == 6

    report = {(r.Year, r.BranchName): r.Total_Units for r in gold.read(UNITS_REPORT_TABLE).collect()}
    assert report == {(2020, "North"): 1, (2020, "South"): 2, (2020, "Old North"): 4, (2020, None): 3,
                      (2020, "West"): None, (2020, "East"): 5}

    dim = {r.Branch_ID: (r.BranchName, r.dim_branch_key) for r in gold.read(DIM_BRANCH.name).collect()}
    # The late row of B1 (DT00001) never restores an older name; stored keys stay.
    assert dim["B1"] == ("East", 7) and dim["B9"] == ("Kept", 9)
    assert dim["B2"][0] == "South" and dim["B3"][0] == "West"
    assert sorted(v[1] for v in dim.values()) == sorted({7, 9, dim["B2"][1], dim["B3"][1]})
    assert min(dim["B2"][1], dim["B3"][1]) > 9
    assert None not in dim


def test_fact_stream_totals_all_arrivals_without_a_state_store(spark):
    run = new_run_dir(spark, "fact_stream")
    watch, gold = f"{run}/watch", Warehouse(spark, f"{run}/gold")
    schema = spark.createDataFrame([], DDL).schema
    stored = {
        "dim_branch": ("B1", "Stored", 7), "dim_dealer": ("D1", "Dealer", 3), "dim_model": ("Aa-M1", "Aa", 5), "dim_date": ("DT00002", 900),
    }
    seeds = {spec.name: spark.createDataFrame([stored[spec.name]], spec.schema) for spec in DIMENSIONS}
    # One stored grain that streams in again, and one that never does, stored twice.
    seeds["factsales"] = spark.createDataFrame([(1, 1, 1.0, 3, 7, 5, 900), (2, 2, 1.0, 3, 7, 5, 1), (2, 2, 1.0, 3, 7, 5, 1)], FACT_SCHEMA)
    for i in range(len(ARRIVALS)):
        arrive(spark, watch, i)
        if i == 1:  # the same files again: their sales count once more
            arrive(spark, f"{watch}_again", 0)
            fs = HadoopFiles(spark)
            for f in fs.list_files(f"{watch}_again"):
                fs.rename(f"{watch}_again/{f}", f"{watch}/again-{f}")
        query = upsert_fact_stream(file_stream(spark, watch, "parquet", schema), gold, f"{run}/checkpoint", seeds)
        assert not query.lastProgress["stateOperators"]

    dims = {spec.name: gold.read(spec.name) for spec in DIMENSIONS}
    rows = with_business_keys(PartitionedFact(gold).read(), dims, ("Revenue", "Units_Sold")).collect()
    found = sorted((str(r.Branch_ID), str(r.Date_ID), r.Revenue, r.Units_Sold) for r in rows)
    assert found == sorted([
        ("B1", "None", 2, 2), ("B1", "None", 2, 2),
        ("B1", "DT00002", 20, 2), ("B2", "DT00002", 20, 4), ("B1", "DT00001", 10, 4), ("None", "DT00003", 10, 3),
        ("B3", "DT00004", 10, None), ("B1", "DT00005", 10, 5),
    ])
