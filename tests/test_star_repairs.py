"""Undoing what should not have been loaded: malformed dates and deliveries that were sent twice.

The sales and files are made up for the test.
"""

import pytest
from pyspark.sql import functions as F

from martkit.operators.date_parts import PartitionedFact
from martkit.operators.extract import WatermarkStore
from martkit.plans.feed_checks import resent_files
from martkit.plans.live import LiveStar, initial_load
from martkit.plans.resent import withdraw_resent
from martkit.plans.watermark import repair_watermark
from martkit.schema import DIMENSIONS, SALES_COLUMNS, SALES_SCHEMA
from martkit.session import new_run_dir
from martkit.sources.feed import numbered_lines
from martkit.sources.tables import Warehouse
from tests.test_live import sale, state

DAY1 = [sale("B1", "DT00001", 10), sale(None, "DT00002", 5)]
DAY2 = [sale("B1", "DT00003", 7, "East"), sale("B2", "DT3", 9), sale("B3", "DT0000٤", 9)]
DAY3 = [sale("B4", "DT00004", 4), sale("B1", None, 1), sale("B1", "DT00003", 1, "East")]


def replayed(spark, root):
    star = LiveStar(spark, root)
    for i, rows in enumerate((DAY1, DAY1 + DAY2, DAY1 + DAY2 + DAY3), 1):
        star.run(spark.createDataFrame(rows, SALES_SCHEMA), i)
    return star


def members(star):
    return {s.name: {r[s.business_key]: r for r in star.dimensions()[s.name].collect()} for s in DIMENSIONS}


@pytest.mark.parametrize("owner, step", [(None, None), (WatermarkStore, "reset"), (LiveStar, "_set_aside")])
def test_malformed_date_no_longer_blocks_the_watermark(spark, monkeypatch, owner, step):
    star = replayed(spark, new_run_dir(spark, "stuck"))
    source = spark.createDataFrame(DAY1 + DAY2 + DAY3, SALES_SCHEMA)
    assert star.extract.control.current() == "DT3" and "B4" not in members(star)["dim_branch"]
    if owner:
        work = getattr(owner, step)

        def stop(*args, **kwargs):
            work(*args, **kwargs)
            raise OSError(f"stopped after {step}")

        with monkeypatch.context() as patch:
            patch.setattr(owner, step, stop)
            with pytest.raises(OSError):
                repair_watermark(star, source, 4)
        star = LiveStar(spark, star.root)
    repair_watermark(star, source, 4)

    clean = LiveStar(spark, new_run_dir(spark, "clean"))
    clean.run(spark.createDataFrame(DAY1, SALES_SCHEMA), 1)
    clean.run(source.where("Date_ID rlike '^DT[0-9]{5}$'"), 2)
    assert state(star) == state(clean)
    assert star.extract.control.current() == "DT00004"
    assert star.extract.bronze().count() == star.silver().count() == 5
    assert {r.Branch_ID for r in star.gold.read("malformed_dates").collect()} == {"B2", "B3"}
    assert not repair_watermark(star, source, 5) and state(star) == state(clean)


def test_rewind_keeps_members_that_remaining_facts_use(spark):
    star = replayed(spark, new_run_dir(spark, "rewound"))
    north = members(star)["dim_branch"]["B1"]
    star.rewind("DT00002", 4)
    assert members(star)["dim_branch"]["B1"].dim_branch_key == north.dim_branch_key
    assert members(star)["dim_branch"]["B1"].BranchName == "North" and set(members(star)["dim_date"]) == {"DT00001", "DT00002"}
    star.rewind("DT00000", 5)
    assert star.fact().isEmpty() and not any(members(star).values()) and star.extract.bronze().isEmpty()


HEADER = ",".join(SALES_COLUMNS)


def line(branch, revenue, date="DT00001"):
    return f"{branch},D1,Aa-M1,{revenue},2,{date},1,1,2020,North,Able,P"


@pytest.fixture
def deliveries(tmp_path):
    first = [HEADER, line("B1", 10), line("B1", 10), line("B2", 3), line("B3", 1, "")]
    for name, lines in {"a.csv": first, "b.csv": [HEADER, line("B1", 5), line("B4", 2)], "c.csv": first, "d.csv": first}.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    return str(tmp_path)


EXPECTED = {("B1", 65, 25, 10 + 4 - 8), ("B2", 9, 3, 2), ("B4", 2, 2, 2)}


def report(df):
    return {(r.Branch_ID, r.old_revenue, r.Revenue, r.Units_Sold) for r in df.collect()}


@pytest.mark.parametrize("owner, step", [(None, None), (PartitionedFact, "load")])
def test_resent_deliveries_are_withdrawn_once(spark, monkeypatch, deliveries, owner, step):
    root = new_run_dir(spark, "twice")
    star = initial_load(spark, deliveries, root)
    keys, copies = members(star), resent_files(numbered_lines(spark, deliveries))
    assert {tuple(r) for r in copies.collect()} == {("c.csv", "a.csv"), ("d.csv", "a.csv")}
    if owner:
        with monkeypatch.context() as patch:
            patch.setattr(owner, step, lambda *args, **kwargs: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                withdraw_resent(spark, root, copies)
    assert report(withdraw_resent(spark, root, copies)) == EXPECTED
    assert members(star) == keys and star.extract.control.current() == "DT00001"
    assert star.extract.bronze().count() == star.silver().count() == 5
    source = Warehouse(spark, f"{root}/source")
    assert source.read("car_sales_source").groupBy().agg(F.collect_set("feed_file"), F.count("*")).first()[1] == 6

    versions = star.gold.versions("factsales"), source.versions("car_sales_source")
    assert report(withdraw_resent(spark, root, copies)) == {(b, new, new, units) for b, _, new, units in EXPECTED}
    assert versions == (star.gold.versions("factsales"), source.versions("car_sales_source"))


def test_grain_without_remaining_sales_leaves_the_fact(spark, deliveries):
    root = new_run_dir(spark, "gone")
    initial_load(spark, deliveries, root)
    only = spark.createDataFrame([("b.csv",)], "feed_file string")
    assert report(withdraw_resent(spark, root, only)) == {("B1", 65, 60, 12), ("B2", 9, 9, 6)}


def test_resent_deliveries_are_looked_for_once(spark, deliveries):
    root = new_run_dir(spark, "once")
    initial_load(spark, deliveries, root)
    looked = spark.sparkContext.accumulator(0)

    def name(_):
        looked.add(1)
        return ("b.csv",)

    withdraw_resent(spark, root, spark.sparkContext.parallelize([0], 1).map(name).toDF("feed_file string")).collect()
    assert looked.value == 1
