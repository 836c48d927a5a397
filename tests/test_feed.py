"""Loading delivered CSV files written by the test itself (the rows are made up for the test)."""

import pytest
from pyspark.sql import functions as F

from martkit.plans.feed_checks import feed_file_summary
from martkit.session import new_run_dir
from martkit.schema import SALES_COLUMNS
from martkit.sources.feed import StrictLoadError, csv_scan, load_feed, numbered_lines, parse_feed, text_lines, validate_lines
from martkit.sources.tables import HadoopFiles

HEADER = "Branch_ID,Dealer_ID,Model_ID,Revenue,Units_Sold,Date_ID,Day,Month,Year,BranchName,DealerName,Product_Name"
GOOD = [
    'B1,D1,Aa-M1,100,4,DT00001,1,1,2020,North,"Able, Inc",P',
    'B2,D1,Bb-M2-X, 7 ,2,DT00002,1,1,2020,"Say ""Hi""",Able,P',
]
BAD = [
    "B3,D1,Aa-M1,x,1,DT00003,1,1,2020,N,D,P",
    "B3,D1,Aa-M1,1.5,1,DT00003,1,1,2020,N,D,P",
    "B4,D1,Aa-M1,5,-2,DT00003,1,1,2020,N,D,P",
    "B5,D1,too,few",
    "",
]


def write_files(spark, files: dict[str, list[str]], crlf: bool = False) -> str:
    root = f"{new_run_dir(spark, 'feedtest')}/files"
    rows = [(name, i, line) for name, lines in files.items() for i, line in enumerate(lines)]
    end = "\r" if crlf else ""
    df = spark.createDataFrame([(n, i, line + end) for n, i, line in rows], "f string, i int, line string")
    staged = root + "_staged"
    df.repartition("f").sortWithinPartitions("f", "i").select("f", "line").write.partitionBy("f").text(staged)
    fs = HadoopFiles(spark)
    fs.mkdirs(root)
    for folder in fs.list_dirs(staged):
        part = [p for p in fs.list_files(f"{staged}/{folder}") if p.startswith("part-")][0]
        fs.rename(f"{staged}/{folder}/{part}", f"{root}/{folder.split('=', 1)[1]}")
    return root


@pytest.fixture(scope="module")
def files(spark):
    return write_files(spark, {"a.csv": [HEADER, *GOOD, *BAD], "b.csv": [HEADER, GOOD[0]]}, crlf=True)


def test_numbered_lines_follow_the_files(spark, files):
    got = {(r.feed_file, r.line_no): r.line for r in numbered_lines(spark, files).collect()}
    assert got[("a.csv", 1)] == HEADER
    assert got[("a.csv", 3)] == GOOD[1]
    assert got[("a.csv", 8)] == ""
    assert max(n for f, n in got if f == "a.csv") == 8


def test_csv_scan_reads_strings(spark, files):
    collected = csv_scan(spark, files).collect()
    assert len(collected) == 7
    rows = {(r.feed_file, r.Branch_ID): r for r in collected}
    assert rows[("a.csv", "B1")].DealerName == "Able, Inc"
    assert rows[("a.csv", "B2")].BranchName == 'Say "Hi"'
    assert rows[("a.csv", "B2")].Revenue == " 7 "
    assert rows[("a.csv", "B5")].Date_ID is None


def test_lenient_load_converts_and_quarantines(spark, files):
    run = new_run_dir(spark, "load")
    load_feed(spark, files, f"{run}/src", f"{run}/q")
    src = spark.read.parquet(f"{run}/src")
    assert src.count() == 6
    assert dict(src.where(F.col("Branch_ID").isin("B2", "B3")).groupBy("Branch_ID").agg(F.max("Revenue")).collect()) == {"B2": 7, "B3": None}
    assert src.where(F.col("Branch_ID") == "B4").first().Units_Sold == -2
    q = spark.read.parquet(f"{run}/q").collect()
    assert [(r.feed_file, r.line_no, r.reason) for r in q] == [("a.csv", 7, "field_count")]


def test_strict_load_fails_and_loads_nothing(spark, files):
    run = new_run_dir(spark, "strict")
    with pytest.raises(StrictLoadError):
        load_feed(spark, files, f"{run}/src", f"{run}/q", strict=True)
    assert not HadoopFiles(spark).exists(f"{run}/src")


def test_validation_reasons_and_summary(spark):
    lines = spark.createDataFrame(
        [("a.csv", i + 1, line) for i, line in enumerate([HEADER, *GOOD, *BAD])]
        + [("b.csv", 1, HEADER), ("b.csv", 2, GOOD[0])]
        + [("c.csv", 1, HEADER), ("c.csv", 2, GOOD[0]), ("c.csv", 2, GOOD[0])],
        "feed_file string, line_no bigint, line string",
    )
    bad = validate_lines(lines)
    assert sorted((r.line_no, r.reason) for r in bad.collect()) == [
        (4, "bad_number"), (5, "bad_number"), (6, "negative_units"), (7, "field_count"), (8, "blank")]
    summary = {r.feed_file: r for r in feed_file_summary(lines, bad).collect()}
    assert summary["a.csv"].bad_lines == 5 and summary["a.csv"].data_lines == 7
    assert summary["c.csv"].physical_rows == 3 and summary["c.csv"].resent_of == "b.csv"
    assert summary["b.csv"].resent_of is None and summary["a.csv"].resent_of is None


def test_good_lines_are_not_shuffled(spark, files):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        rows, _ = parse_feed(text_lines(spark, files))
        plan = rows._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastExchange" in plan and "hashpartitioning" not in plan and "SortMergeJoin" not in plan


def test_columns_follow_the_header_of_their_file_in_every_split(spark):
    turned = ",".join(reversed(HEADER.split(",")))
    lines = [",".join(reversed(f"B{i},D1,M,{i},1,DT00001,1,1,2020,N,D,P".split(","))) for i in range(300)]
    files = write_files(spark, {"a.csv": [turned, *lines, "bad", *lines], "b.csv": [HEADER, "", GOOD[0]]})
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
        rows, quarantine = parse_feed(text_lines(spark, files))
        assert rows.where("Branch_ID = concat('B', Revenue)").count() == 600 and rows.count() == 601
        assert [tuple(r) for r in quarantine.collect()] == [("a.csv", 302, "field_count", "bad")]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_loading_twice_appends_twice(spark, files):
    run = new_run_dir(spark, "twice")
    load_feed(spark, files, f"{run}/src", f"{run}/q")
    load_feed(spark, files, f"{run}/src", f"{run}/q")
    assert spark.read.parquet(f"{run}/src").count() == 12
    assert spark.read.parquet(f"{run}/q").count() == 2


def test_csv_scan_keeps_lines_of_blanks(spark, tmp_path):
    (tmp_path / "a.csv").write_text(",".join(SALES_COLUMNS) + "\nB1\n  \r\n\n\r\n")
    rows = csv_scan(spark, str(tmp_path)).select("feed_file", "Branch_ID", "Dealer_ID").collect()
    assert sorted(map(tuple, rows)) == [("a.csv", "  ", None), ("a.csv", "B1", None)]
