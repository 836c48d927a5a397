"""Incremental extract by high-watermark, with the watermark kept in a control table.

One run reads the stored watermark ``w``, fixes the upper bound ``hi`` as
the greatest watermark value it can see, copies the rows with
``w < value <= hi`` into bronze, and only then records ``hi`` as the new
watermark.  Bronze accumulates one partition folder per batch, named by the
batch's lower bound, so a retried run replaces its earlier, unrecorded
write instead of adding to it.  The watermark never moves backwards: a
failed copy or an empty range leaves it where it was.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.schema import INITIAL_WATERMARK, SALES_SCHEMA, WATERMARK_COLUMN
from martkit.sources.tables import HadoopFiles, Warehouse, parquet_scan

CONTROL_TABLE = "watermark"

CONTROL_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("copy_ok", T.BooleanType()),
        T.StructField("rows_seen", T.LongType()),
        T.StructField("batch_from", T.StringType()),
        T.StructField("batch_to", T.StringType()),
        T.StructField("rows_landed", T.LongType()),
        T.StructField("watermark_after", T.StringType()),
        T.StructField("recorded_at", T.TimestampType()),
        T.StructField("tables", T.MapType(T.StringType(), T.StringType())),
    ]
)

_FIELD = {f.name: i for i, f in enumerate(CONTROL_SCHEMA.fields)}

BRONZE_SCHEMA = T.StructType(
    SALES_SCHEMA.fields
    + [T.StructField("run_id", T.LongType()), T.StructField("batch_from", T.StringType())]
)


class ExtractInterrupted(RuntimeError):
    """Raised on request between the bronze write and the watermark update."""


def time_literal(value, data_type: T.DataType) -> Column:
    """A literal of ``value`` typed like the column it is compared with.

    Wall-clock (``timestamp_ntz``) columns get a wall-clock literal built
    from text, so neither the session nor the machine time zone shifts it.
    """
    if isinstance(data_type, T.TimestampNTZType):
        return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
    return F.lit(value)


def watermark_range(df: DataFrame, column: str, lo: str, hi: str) -> DataFrame:
    """Rows with ``lo < column <= hi`` in the column's order; NULL never qualifies.

    Written as Column predicates, so both bounds reach the scan as pushed filters.
    """
    c = F.col(column)
    return df.where((c > F.lit(lo)) & (c <= F.lit(hi)))


def high_watermark(column: str) -> Column:
    """The greatest value of ``column`` in its order (NULL when there is none), as an aggregate."""
    return F.max(column)


def bronze_sink(batch: DataFrame, bronze_root: str, batch_from: str) -> int:
    """Land one extracted batch under ``bronze_root`` and return its row count.

    The batch becomes the partition folder of ``batch_from``.  Dynamic partition
    overwrite replaces exactly that folder, so writing the same batch again
    (a retry) leaves one copy, and other batches are untouched.  The rows
    are counted while they are written.
    """
    counter = Observation(f"bronze_{uuid.uuid4().hex}")
    (
        batch.observe(counter, F.count(F.lit(1)).alias("rows"))
        # Set last, the folder is a visible constant, so Spark need not sort the whole batch by it.
        .withColumn("batch_from", F.lit(batch_from))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_from")
        .parquet(bronze_root)
    )
    return int(counter.get["rows"])


@dataclass
class RunResult:
    run_id: int
    copy_ok: bool
    rows_seen: int
    batch_from: str
    batch_to: str | None
    rows_landed: int
    watermark_after: str
    tables: dict[str, str] | None = None  # the versions of the tables that go with this watermark


class WatermarkStore:
    """The control table: one appended row per recorded run.

    The watermark is that of the newest row, so it is either the old one or
    the new one, never half-written.  Only that row ever reaches the driver,
    however long the log is.
    """

    def __init__(self, warehouse: Warehouse, initial: str = INITIAL_WATERMARK):
        self.spark = warehouse.spark
        self.files = warehouse.files
        self.path = warehouse.table_path(CONTROL_TABLE)
        self.initial = initial
        self._newest: tuple | None = None
        self._waiting: list[tuple] = []

    def history(self) -> DataFrame:
        """All recorded runs; ``seq`` numbers them in the order they were recorded."""
        if not self.files.exists(self.path):
            return self.spark.createDataFrame([], CONTROL_SCHEMA)
        return parquet_scan(self.spark, self.path, CONTROL_SCHEMA)

    def _last(self) -> tuple | None:
        # Read the stored log once; this object is its only writer afterwards.
        if self._newest is None:
            row = self.history().orderBy(F.desc("seq")).limit(1).first()
            self._newest = None if row is None else tuple(row)
        return self._newest

    def current(self) -> str:
        last = self._last()
        return last[_FIELD["watermark_after"]] if last else self.initial

    def record(self, result: RunResult, flush: bool = True) -> None:
        """Append this run to the log.

        With ``flush=False`` the row waits for the next one that is written.
        Only runs that leave the watermark unchanged may wait: if the job
        stops first, re-running them changes nothing.
        """
        last = self._last()
        self._newest = (
            last[_FIELD["seq"]] + 1 if last else 1,
            result.run_id,
            result.copy_ok,
            result.rows_seen,
            result.batch_from,
            result.batch_to,
            result.rows_landed,
            result.watermark_after,
            _dt.datetime.now(),
            result.tables,
        )
        self._waiting.append(self._newest)
        if flush:
            self.flush()

    def flush(self) -> None:
        """Write the waiting rows as one file."""
        if self._waiting:
            self.spark.createDataFrame(self._waiting, CONTROL_SCHEMA).coalesce(1).write.mode("append").parquet(self.path)
            self._waiting = []

    def reset(self, run_id: int, to: str | None = None, tables: dict[str, str] | None = None) -> None:
        """Rewind the watermark (to its initial value by default); bronze is untouched."""
        to = self.initial if to is None else to
        self.record(RunResult(run_id, True, 0, to, None, 0, to, tables))


def extract_run(
    source: DataFrame,
    bronze_root: str,
    store: WatermarkStore,
    run_id: int,
    column: str = WATERMARK_COLUMN,
    copy_ok: bool = True,
    interrupt_before_commit: bool = False,
    bound: tuple[str | None, int] | None = None,
    defer_noop_log: bool = False,
) -> RunResult:
    """One scheduled extract from ``source`` into bronze.

    ``copy_ok=False`` stands for a copy that failed: nothing is recorded as
    landed and the watermark stays.  ``interrupt_before_commit`` stops the
    run after the bronze write and before the watermark update, as a crash
    there would.  ``bound`` passes an upper bound and seen-row count that
    were already fixed for this run (see ``schedule_bounds``).
    """
    w = store.current()
    if bound is None:
        # Fix the upper bound before copying: rows inserted meanwhile wait for the next run.
        stats = source.agg(high_watermark(column).alias("hi"), F.count(F.lit(1)).alias("seen")).first()
        bound = (stats["hi"], int(stats["seen"]))
    hi, seen = bound
    landed = 0
    new_w = w
    if copy_ok and hi is not None and hi > w:
        batch = watermark_range(source, column, w, hi).select(
            *[F.col(f.name) for f in SALES_SCHEMA.fields],
            F.lit(run_id).cast("long").alias("run_id"),
        )
        landed = bronze_sink(batch, bronze_root, w)
        if interrupt_before_commit:
            raise ExtractInterrupted(f"run {run_id} stopped after writing batch {w}")
        new_w = hi
    result = RunResult(run_id, copy_ok, seen, w, hi, landed, new_w)
    # A run that leaves the watermark alone may wait to be logged with the next one.
    store.record(result, flush=new_w != w or not defer_noop_log)
    return result


def read_bronze(spark: SparkSession, bronze_root: str) -> DataFrame:
    """All landed batches, with ``run_id`` and the ``batch_from`` folder value."""
    if not HadoopFiles(spark).list_dirs(bronze_root):
        return spark.createDataFrame([], BRONZE_SCHEMA)
    return parquet_scan(spark, bronze_root, BRONZE_SCHEMA)


def schedule_bounds(
    source: DataFrame,
    schedule: list,
    column: str = WATERMARK_COLUMN,
    loaded_at: str = "loaded_at",
) -> dict[int, tuple[str | None, int]]:
    """Upper bound and seen-row count of every scheduled run, in one pass over the source.

    Each row belongs to the first run that sees it: the run whose interval
    ``(previous run_at, run_at]`` holds its ``loaded_at``.  Rows loaded by the
    first run need no lookup.  The other intervals are listed once per
    calendar day they cover and joined on the row's day, so a row meets
    only the runs of its own day instead of the whole schedule.  The
    per-run maxima and counts are then accumulated in run order.
    """
    spark = source.sparkSession
    intervals = []
    prev = None
    for r in schedule:
        intervals.append((int(r["run_id"]), prev, r["run_at"]))
        prev = r["run_at"]
    if not intervals:
        return {}
    at_type = source.schema[loaded_at].dataType.simpleString()
    first_run, _, first_until = intervals[0]
    iv = spark.createDataFrame(intervals[1:], f"__run long, __after {at_type}, __until {at_type}")
    by_day = iv.select(
        "*", F.explode(F.sequence(F.to_date("__after"), F.to_date("__until"))).alias("__day")
    )
    t = F.col(loaded_at)
    at = source.schema[loaded_at].dataType
    rest = source.select(column, loaded_at).where(t > time_literal(first_until, at))
    # One row per (run, day) of the schedule: bounded by its calendar span.
    matched = rest.join(
        F.broadcast(by_day),
        (F.to_date(t) == F.col("__day")) & (t > F.col("__after")) & (t <= F.col("__until")),
        "inner",
    ).select(column, "__run")
    early = source.select(column, loaded_at).where(t <= time_literal(first_until, at)).select(
        column, F.lit(first_run).cast("long").alias("__run")
    )
    per_run = (
        early.unionByName(matched)
        # Counting equal values first leaves few rows for the maximum, for which Spark sorts its text input.
        .groupBy("__run", column)
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("__run")
        .agg(F.max(column).alias("hi"), F.sum("n").alias("n"))
        .collect()
    )
    stats = {int(r["__run"]): (r["hi"], int(r["n"])) for r in per_run}
    out, hi, seen = {}, None, 0
    for run_id, _, _ in intervals:
        part_hi, n = stats.get(run_id, (None, 0))
        if part_hi is not None and (hi is None or part_hi > hi):
            hi = part_hi
        seen += n
        out[run_id] = (hi, seen)
    return out


def replay_schedule(
    spark: SparkSession,
    source: DataFrame,
    runs: DataFrame,
    bronze_root: str,
    store: WatermarkStore,
    column: str = WATERMARK_COLUMN,
    loaded_at: str = "loaded_at",
    interrupt_first_landing: bool = False,
    on_landed=None,
) -> list[RunResult]:
    """Run every scheduled extract in ``run_id`` order; each sees rows loaded by its ``run_at``.

    Runs already in the control table are skipped, so a replay resumes
    where a stopped one left off.  ``on_landed(result)`` is called after
    each run that landed rows.
    """
    # Only runs still to do reach the driver, which starts a job for each of them.
    todo = runs.select("run_id", "run_at", "copy_ok").join(store.history().select("run_id"), "run_id", "left_anti")
    todo = todo.orderBy("run_id").collect()
    bounds = schedule_bounds(source, todo, column, loaded_at) if todo else {}
    results = []
    for r in todo:
        run_at = time_literal(r["run_at"], source.schema[loaded_at].dataType)
        seen = source.where(F.col(loaded_at) <= run_at).drop(loaded_at)
        res = extract_run(
            seen,
            bronze_root,
            store,
            int(r["run_id"]),
            column=column,
            copy_ok=bool(r["copy_ok"]),
            interrupt_before_commit=interrupt_first_landing,
            bound=bounds[int(r["run_id"])],
            defer_noop_log=True,
        )
        results.append(res)
        if res.rows_landed and on_landed is not None:
            on_landed(res)
    store.flush()
    return results
