"""Jobs around the incremental extract: the scheduled replay, its history and recovery.

The schedule (``extract_runs``) says when each run read the source and
whether its copy succeeded.  A run sees the source rows loaded by then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.extract import (
    ExtractInterrupted,
    WatermarkStore,
    extract_run,
    read_bronze,
    replay_schedule,
    schedule_bounds,
)
from martkit.operators.splits import split_plan
from martkit.plans.inputs import car_sales_source, extract_runs
from martkit.schema import INITIAL_WATERMARK, SALES_COLUMNS, WATERMARK_COLUMN
from martkit.session import new_run_dir
from martkit.sources.tables import Warehouse


class ExtractPipeline:
    """Bronze folder plus control table under one root."""

    def __init__(self, spark: SparkSession, root: str, initial: str = INITIAL_WATERMARK):
        self.spark = spark
        self.root = root
        self.control = WatermarkStore(Warehouse(spark, f"{root}/control"), initial)
        self.bronze_root = f"{root}/bronze"

    def replay(self, source: DataFrame, runs: DataFrame, **kw):
        return replay_schedule(self.spark, source, runs, self.bronze_root, self.control, **kw)

    def bronze(self) -> DataFrame:
        return read_bronze(self.spark, self.bronze_root)


def _replayed(spark: SparkSession, data_dir: str, label: str) -> ExtractPipeline:
    pipe = ExtractPipeline(spark, new_run_dir(spark, label))
    pipe.replay(car_sales_source(spark, data_dir), extract_runs(spark, data_dir))
    return pipe


def incremental_extract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the extract schedule into bronze; return every landed row with its run and batch."""
    pipe = _replayed(spark, data_dir, "extract")
    return pipe.bronze().select(*SALES_COLUMNS, "run_id", "batch_from")


def watermark_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: what it saw, the range it copied, rows landed and the watermark it left."""
    pipe = _replayed(spark, data_dir, "watermark")
    return pipe.control.history().select(
        "run_id", "copy_ok", "rows_seen", "batch_from", "batch_to", "rows_landed", "watermark_after"
    )


def extract_restart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the first landing run between its bronze write and its watermark update,
    then resume the schedule in a new session from the stored state."""
    root = new_run_dir(spark, "restart")
    try:
        ExtractPipeline(spark, root).replay(
            car_sales_source(spark, data_dir), extract_runs(spark, data_dir), interrupt_first_landing=True
        )
    except ExtractInterrupted:
        pass
    resumed = spark.newSession()
    pipe = ExtractPipeline(resumed, root)
    pipe.replay(car_sales_source(resumed, data_dir), extract_runs(resumed, data_dir))
    return pipe.bronze().select(*SALES_COLUMNS, "run_id", "batch_from")


def reset_reload(
    pipe: ExtractPipeline, source: DataFrame, bronze_root: str, run_id: int, empty_source=None
) -> DataFrame:
    """Rewind the watermark to its initial value and extract everything into a new bronze root.

    Rows the watermark skipped land now.  The source table is left as it is
    unless ``empty_source`` (a callable, such as a JDBC truncate) is given;
    it then runs after the reload, on explicit request only.
    """
    pipe.control.reset(run_id)
    extract_run(source, bronze_root, pipe.control, run_id + 1)
    if empty_source is not None:
        empty_source()
    return read_bronze(pipe.spark, bronze_root)


def reset_reload_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """After the scheduled replay, rewind and reload the whole source into a new bronze root."""
    pipe = _replayed(spark, data_dir, "reset")
    last = extract_runs(spark, data_dir).agg(F.max("run_id")).first()[0] or 0
    source = car_sales_source(spark, data_dir).drop("loaded_at")
    bronze = reset_reload(pipe, source, f"{pipe.root}/bronze_reload", int(last) + 1)
    return bronze.select(*SALES_COLUMNS, "batch_from")


def bronze_inventory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed batches with their run, row count and Date_ID range."""
    pipe = _replayed(spark, data_dir, "inventory")
    return pipe.bronze().groupBy("batch_from", "run_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("Date_ID").alias("min_date_id"),
        F.max("Date_ID").alias("max_date_id"),
    )


# Lookup tables up to this many rows are broadcast to every task.
_MAX_BROADCAST_ROWS = 1_000_000


def unlanded_rows(source: DataFrame, history: DataFrame, runs: DataFrame, column: str = "Date_ID") -> DataFrame:
    """Source rows that no run landed, with ``reason`` 'null_date' or 'late'.

    A row lands in the run whose range ``(batch_from, batch_to]`` holds its
    watermark value, if that run saw it (``loaded_at <= run_at``).  The
    landing ranges are disjoint, so each distinct watermark value maps to
    at most one run: that small mapping (distinct values times landing
    runs) is built first, and the rows are then matched to it by an
    equi-join on the value, broadcast when its checked size allows.
    """
    ranges = (
        history.where(F.col("watermark_after") > F.col("batch_from"))
        .join(runs.select("run_id", "run_at"), "run_id")
        .select(F.col("batch_from").alias("__lo"), F.col("batch_to").alias("__hi"), F.col("run_at").alias("__at"))
    )
    values = source.where(F.col(column).isNotNull()).select(F.col(column).alias("__v")).distinct()
    inside = (F.col("__v") > F.col("__lo")) & (F.col("__v") <= F.col("__hi"))
    value_run = values.join(ranges, inside, "inner").select("__v", "__at")
    if value_run.count() <= _MAX_BROADCAST_ROWS:
        value_run = F.broadcast(value_run)
    seen = (F.col(column) == F.col("__v")) & (F.col("loaded_at") <= F.col("__at"))
    missed = source.join(value_run, seen, "left_anti")
    reason = F.when(F.col(column).isNull(), F.lit("null_date")).otherwise(F.lit("late"))
    return missed.select(*source.columns, reason.alias("reason"))


def landing_ranges(source: DataFrame, runs: DataFrame, initial: str = INITIAL_WATERMARK) -> DataFrame:
    """The history of the runs that would land rows, worked out from the schedule without copying any.

    A run lands rows if its copy succeeds and it sees a Date_ID above the watermark.
    """
    schedule = runs.select("run_id", "run_at", "copy_ok").orderBy("run_id").collect()
    bounds = schedule_bounds(source, schedule)
    ranges, watermark = [], initial
    for run in schedule:
        hi, _ = bounds[run["run_id"]]
        if run["copy_ok"] and hi is not None and hi > watermark:
            ranges.append((run["run_id"], watermark, hi, hi))
            watermark = hi
    return source.sparkSession.createDataFrame(ranges, "run_id bigint, batch_from string, batch_to string, watermark_after string")


def late_row_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source rows the scheduled extract never lands: late arrivals and NULL Date_IDs."""
    source, runs = car_sales_source(spark, data_dir).select(*SALES_COLUMNS, "loaded_at"), extract_runs(spark, data_dir)
    return unlanded_rows(source, landing_ranges(source, runs), runs)


def extract_split_plan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen Date_ID ranges of nearly equal size for a parallel extract of the whole source."""
    return split_plan(car_sales_source(spark, data_dir), WATERMARK_COLUMN, INITIAL_WATERMARK, 16)


def bronze_file_inventory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per data file the scheduled extract landed: its batch, name, size and rows."""
    pipe = _replayed(spark, data_dir, "files")
    files = pipe.bronze().select(
        "batch_from",
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_size").alias("file_size"),
    )
    return files.groupBy("batch_from", "file_name", "file_size").agg(F.count(F.lit(1)).alias("row_count"))
