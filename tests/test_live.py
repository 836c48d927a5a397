"""A star refreshed batch by batch: a run may stop at any step, and the next one finishes it.

The sales are made up for the test.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampNTZType

import martkit.plans.live as live
from martkit.operators.compare import multiset_differs
from martkit.operators.date_parts import PartitionedFact
from martkit.operators.extract import WatermarkStore, bronze_sink
from martkit.plans.backfill import backfill_missed_sales
from martkit.plans.live import LiveStar, initial_load, with_business_keys
from martkit.plans.repair import repair_and_refresh
from martkit.plans.silver import silver_build
from martkit.schema import DIMENSIONS, FACT_SCHEMA, SALES_COLUMNS, SALES_SCHEMA
from martkit.session import new_run_dir
from martkit.sources.tables import Warehouse


def sale(branch, date, revenue, name="North", model="Aa-M1"):
    return (branch, "D1", model, revenue, 2, date, 1, 1, 2020, name, "Able", "P")


DAY1 = [sale("B1", "DT00001", 10), sale("B2", "DT00001", 20, "South"), sale(None, "DT00002", 5)]
DAY2 = DAY1 + [sale("B1", "DT00003", 7, "East"), sale("B0", "DT00003", 8), sale("B0", "DT00003", 8), sale("B9", "DT00001", 99), sale("B1", None, 1)]


@pytest.fixture(scope="module")
def days(spark):
    return [spark.createDataFrame(rows, SALES_SCHEMA) for rows in (DAY1, DAY2)]


def state(star):
    fact = with_business_keys(star.fact(), star.dimensions())
    return sorted(map(str, fact.collect())), [sorted(map(str, star.dimensions()[s.name].collect())) for s in DIMENSIONS]


@pytest.fixture(scope="module")
def undisturbed(spark, days):
    star = LiveStar(spark, new_run_dir(spark, "live"))
    assert [star.run(day, i) for i, day in enumerate(days)] == [True, True]
    return state(star)


STEPS = [
    (live, "bronze_sink"),
    (live, "refresh_dimensions"),
    (live, "write_fact_upsert"),
    (PartitionedFact, "_write"),
    (PartitionedFact, "_replace_staged"),
    (WatermarkStore, "flush"),
]


@pytest.mark.parametrize("before", [True, False], ids=["before", "after"])
@pytest.mark.parametrize("owner, step", STEPS, ids=[s for _, s in STEPS])
def test_interrupted_run_is_finished_by_the_next(spark, days, undisturbed, monkeypatch, owner, step, before):
    root = new_run_dir(spark, "stopped")
    LiveStar(spark, root).run(days[0])
    work = getattr(owner, step)

    def stop(*args, **kwargs):
        if not before:
            work(*args, **kwargs)
        raise OSError(f"stopped at {step}")

    with monkeypatch.context() as patch:
        patch.setattr(owner, step, stop)
        with pytest.raises(OSError):
            LiveStar(spark, root).run(days[1])
    star = LiveStar(spark, root)
    star.run(days[1])
    assert state(star) == undisturbed
    assert star.extract.bronze().count() == star.silver().count() == 6


def test_batch_changes_only_its_own_grains(undisturbed):
    fact, (branches, *_) = undisturbed
    assert len(fact) == 5 and not any("B9" in row for row in fact)  # came late
    assert [b for b in branches if "B1" in b][0].count("East") == 1


def test_empty_batch_writes_nothing(spark, days):
    star = LiveStar(spark, new_run_dir(spark, "idle"))
    star.run(days[0])
    versions = {name: star.gold.versions(name) for name in ("dim_branch", "factsales", "fact_grains")}
    assert not star.run(days[0], 2) and not star.run(days[0].limit(0), 3)
    assert {name: star.gold.versions(name) for name in versions} == versions
    assert star.extract.control.current() == "DT00002"


def test_seeded_star_without_news_is_the_seed(spark, days):
    seed = spark.createDataFrame([(1, 1, 1.0, 5, 6, 7, 8)] * 2, FACT_SCHEMA)
    star = LiveStar(spark, new_run_dir(spark, "seeded"), {"factsales": seed}, watermark="DT00009")
    assert not star.run(days[1]) and star.fact().collect() == seed.collect()


HEADER = ",".join(SALES_COLUMNS)
# Made-up deliveries: one malformed line, one blank line, one line delivered twice.
FILES = {
    "a.csv": [HEADER, "B1,D1,Aa-M1,10,2,DT00001,1,1,2020,North,Able,P", "B1,D1", "", "B2,D1,M,x,1,DT00002,2,1,2020,South,Able,P"],
    "b.csv": [HEADER, "B1,D1,Aa-M1,10,2,DT00001,1,1,2020,North,Able,P"],
}


@pytest.mark.parametrize("table", ["quarantine", "car_sales_source", "dim_branch", "factsales"])
def test_initial_load_goes_on_after_a_stop(spark, monkeypatch, tmp_path, table):
    for name, lines in FILES.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    root, write = new_run_dir(spark, "first"), Warehouse.write

    def stop(self, df, name, **kwargs):
        if name == table:
            raise OSError(f"stopped before {name}")
        return write(self, df, name, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "write", stop)
        with pytest.raises(OSError):
            initial_load(spark, str(tmp_path), root)
    star = initial_load(spark, str(tmp_path), root)
    rows = with_business_keys(star.fact(), star.dimensions()).select("Branch_ID", "Revenue", "Units_Sold").collect()
    assert sorted(map(tuple, rows)) == [("B1", 20, 4), ("B2", None, 1)]
    tables = Warehouse(spark, f"{root}/source")
    assert tables.read("car_sales_source").count() == 3 and tables.read("quarantine").count() == 1


def test_backfill_brings_in_late_sales_once(spark):
    loaded = [dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 2), dt.datetime(2020, 1, 9)]
    rows = [(*s, loaded[0]) for s in DAY1] + [(*s, loaded[1]) for s in DAY2[3:6]]
    rows += [(*s, loaded[2]) for s in (sale("B1", "DT00001", 100, "Oldest"), sale("B7", "DT00002", 3, model=None), sale(None, "DT00002", 1), sale("B1", None, 1))]
    source = spark.createDataFrame(rows, StructType([*SALES_SCHEMA.fields, StructField("loaded_at", TimestampNTZType())]))
    runs = spark.createDataFrame([(i + 1, t, True) for i, t in enumerate(loaded)], "run_id bigint, run_at timestamp_ntz, copy_ok boolean")
    star = LiveStar(spark, new_run_dir(spark, "late"))
    star.replay(source, runs)
    dims = {name: set(map(tuple, dim.collect())) for name, dim in star.dimensions().items()}
    watermark = star.extract.control.current()
    columns = ["Branch_ID", "Date_ID", "is_new", "old_revenue", "Revenue"]
    first = {tuple(r) for r in backfill_missed_sales(star, source, runs).select(columns).collect()}
    assert first == {("B1", "DT00001", False, 10, 110), ("B7", "DT00002", True, None, 3), (None, "DT00002", False, 5, 6)}
    assert star.fact().agg(F.sum("Revenue")).first()[0] == source.where("Date_ID is not null").agg(F.sum("Revenue")).first()[0]
    after = {name: set(map(tuple, dim.collect())) for name, dim in star.dimensions().items()}
    assert all(dims[name] <= after[name] for name in dims) and len(after["dim_branch"]) == len(dims["dim_branch"]) + 1
    again = backfill_missed_sales(star, source, runs)
    assert again.where("is_new or not old_revenue <=> Revenue or not old_units <=> Units_Sold").isEmpty()
    assert star.extract.control.current() == watermark


def test_backfill_joins_the_source_once_and_keeps_only_sales_of_missed_grains(spark):
    at = dt.datetime(2024, 1, 1)
    rows = [(*sale("B1", "DT00001", 10), at), (*sale("B2", "DT00002", 20), at), (*sale("B1", "DT00001", 5), at + dt.timedelta(days=9))]
    source = spark.createDataFrame(rows, [*SALES_SCHEMA.names, "loaded_at"])
    source = source.select(*[F.col(f.name).cast(f.dataType) for f in SALES_SCHEMA.fields], "loaded_at")
    runs = spark.createDataFrame([(1, at + dt.timedelta(days=1), True), (2, at + dt.timedelta(days=10), True)], "run_id long, run_at timestamp, copy_ok boolean")
    star = LiveStar(spark, new_run_dir(spark, "backfill"))
    star.replay(source, runs)
    backfill_missed_sales(star, source, runs)
    assert sorted(r["Revenue"] for r in star.gold.read("missed_sales").collect()) == [5, 10]


def test_batch_lands_in_the_folder_of_its_lower_bound(spark, days, tmp_path):
    for _ in range(2):
        assert bronze_sink(days[0], str(tmp_path / "bronze"), "DT00000") == len(DAY1)
    assert [r["batch_from"] for r in spark.read.parquet(str(tmp_path / "bronze")).collect()] == ["DT00000"] * len(DAY1)


def double_members(spark):
    """A stored star with B1 under keys 3 and 9, a member without a key, and facts that use all of them."""
    seeds = {s.name: spark.createDataFrame([], s.schema) for s in DIMENSIONS}
    branches = [("B1", "Old", 9), ("B1", "North", 3), (None, "Nobody", 4), ("B2", "South", 5)]
    seeds["dim_branch"] = spark.createDataFrame(branches, seeds["dim_branch"].schema)
    facts = [(10, 1, 99.0, None, b, None, None) for b in (3, 9, 4, None, 5, 77)]
    return seeds | {"factsales": spark.createDataFrame(facts, FACT_SCHEMA)}


def test_repair_joins_double_members_and_then_changes_nothing(spark, days):
    warehouse = Warehouse(spark, new_run_dir(spark, "repair"))
    silver = silver_build(days[0].where("Date_ID = 'DT00001'").withColumn("Branch_ID", F.regexp_replace("Branch_ID", "B2", "B3")))
    fact = repair_and_refresh(warehouse, silver, double_members(spark))
    stored = {r.dim_branch_key: (r.Revenue, r.RevenuePerUnit) for r in fact.where("dim_date_key is null").collect()}
    assert stored == {3: (20, 10.0), None: (20, 10.0), 5: (10, 10.0), 77: (10, 10.0)}
    branches = {r.Branch_ID: r.dim_branch_key for r in warehouse.read("dim_branch").collect()}
    assert branches == {"B1": 3, "B2": 5, "B3": 10}  # above 9, which is gone
    before = warehouse.write(fact, "before")
    assert not multiset_differs(before, repair_and_refresh(warehouse, silver, {}))


def test_repair_stopped_before_the_fact_can_be_finished(spark, days, monkeypatch):
    warehouse, seeds = Warehouse(spark, new_run_dir(spark, "repair")), double_members(spark)
    silver = silver_build(days[0].limit(0))
    with monkeypatch.context() as patch:
        patch.setattr("martkit.plans.repair.repoint_fact", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            repair_and_refresh(warehouse, silver, seeds)
    fact = repair_and_refresh(warehouse, silver, seeds)
    assert {r.dim_branch_key: r.Revenue for r in fact.collect()} == {3: 20, None: 20, 5: 10, 77: 10}
