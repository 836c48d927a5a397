"""Per-run upper bounds of the extract schedule against a brute-force computation."""

import datetime as dt
import random

from martkit.operators.extract import schedule_bounds


def test_schedule_bounds_brute_force(spark):
    rng = random.Random(11)
    base = dt.datetime(2021, 3, 1)
    # Several runs on some days, none on others.
    run_times = sorted({base + dt.timedelta(hours=rng.randint(0, 24 * 20)) for _ in range(30)})
    schedule = [{"run_id": i + 1, "run_at": t} for i, t in enumerate(run_times)]
    rows = []
    for _ in range(2000):
        t = base + dt.timedelta(minutes=rng.randint(-600, 60 * 24 * 22))
        rows.append((rng.choice([None] + [f"DT{d:05d}" for d in range(100, 140)]), t))
    # Rows loaded exactly at a run time are seen by that run.
    rows += [(f"DT{200 + i:05d}", t) for i, t in enumerate(run_times[:5])]
    df = spark.createDataFrame(rows, "Date_ID string, loaded_at timestamp_ntz")
    got = schedule_bounds(df, schedule)
    for r in schedule:
        seen = [d for d, t in rows if t <= r["run_at"]]
        ids = [d for d in seen if d is not None]
        assert got[r["run_id"]] == (max(ids) if ids else None, len(seen))


def test_replay_does_not_depend_on_session_time_zone(spark):
    from martkit.operators.extract import replay_schedule
    from martkit.plans.extracts import ExtractPipeline
    from martkit.session import new_run_dir

    # Two made-up sales, loaded one hour before and one hour after the only run.
    ddl = (
        "Branch_ID string, Dealer_ID string, Model_ID string, Revenue bigint, Units_Sold bigint, Date_ID string, "
        "Day int, Month int, Year int, BranchName string, DealerName string, Product_Name string, loaded_at timestamp_ntz"
    )
    source = spark.createDataFrame(
        [
            ("B1", "D1", "M-1", 5, 1, "DT00001", 1, 1, 2020, "N", "D", "P", dt.datetime(2020, 1, 1, 9, 0)),
            ("B1", "D1", "M-1", 5, 1, "DT00002", 1, 1, 2020, "N", "D", "P", dt.datetime(2020, 1, 1, 11, 0)),
        ],
        ddl,
    )
    runs = spark.createDataFrame([(1, dt.datetime(2020, 1, 1, 10, 0), True)], "run_id bigint, run_at timestamp_ntz, copy_ok boolean")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        pipe = ExtractPipeline(spark, new_run_dir(spark, "tz"))
        (result,) = replay_schedule(spark, source, runs, pipe.bronze_root, pipe.control, column="Date_ID")
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert (result.rows_seen, result.batch_to, result.rows_landed) == (1, "DT00001", 1)


def test_extract_and_late_rows_cover_the_source_once(spark, odd_dir):
    from martkit.operators.compare import multiset_differs
    from martkit.plans.extracts import ExtractPipeline, unlanded_rows
    from martkit.plans.inputs import car_sales_source, extract_runs
    from martkit.schema import SALES_COLUMNS
    from martkit.session import new_run_dir

    source = car_sales_source(spark, odd_dir)
    pipe = ExtractPipeline(spark, new_run_dir(spark, "cover"))
    pipe.replay(source, extract_runs(spark, odd_dir))
    landed = pipe.bronze().select(*SALES_COLUMNS)
    late = unlanded_rows(source.select(*SALES_COLUMNS, "loaded_at"), pipe.control.history(), extract_runs(spark, odd_dir))
    both = landed.unionByName(late.select(*SALES_COLUMNS))
    assert not multiset_differs(both, source.select(*SALES_COLUMNS))
