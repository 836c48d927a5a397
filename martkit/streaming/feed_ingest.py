"""Continuous load of delivered CSV files into the typed source table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from martkit.sources.feed import load_lines, with_line_source
from martkit.streaming.common import batch_path, file_stream, read_batches, run


def ingest_feed(
    spark: SparkSession,
    watch_dir: str,
    table_path: str,
    quarantine_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Load every file that arrives in ``watch_dir``, each exactly once.

    A file is read whole within one micro-batch and parsed as a
    batch load would; typed rows and quarantined lines go to one folder
    per micro-batch, which a replay after a failure overwrites.  A file
    re-sent under a new name is a new file and loads again.
    """
    lines = with_line_source(file_stream(spark, watch_dir, "text", max_files_per_trigger=max_files_per_trigger))

    def load(batch: DataFrame, batch_id: int) -> None:
        load_lines(batch, batch_path(table_path, batch_id), batch_path(quarantine_path, batch_id), mode="overwrite")

    return run(lines.writeStream.foreachBatch(load), checkpoint, available_now)


def ingested_rows(spark: SparkSession, table_path: str) -> DataFrame:
    return read_batches(spark, table_path)
