"""Streams over the typed source table: bronze landing and the running units report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martkit.schema import SALES_COLUMNS
from martkit.sources.tables import Warehouse
from martkit.streaming.common import run

UNITS_REPORT_TABLE = "units_report"


def land_in_bronze(source_stream: DataFrame, bronze_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append every streamed source row to bronze Parquet exactly once.

    Unlike the watermark extract, no Date_ID rule drops late rows.  The
    file sink commits each micro-batch in its own log, so readers of
    ``bronze_path`` never see a half-written or repeated batch.
    """
    writer = source_stream.select(*SALES_COLUMNS, "loaded_at").writeStream.format("parquet").option("path", bronze_path)
    return run(writer, checkpoint, available_now)


def running_units_report(source_stream: DataFrame, warehouse: Warehouse, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep ``Total_Units`` per (Year, BranchName) up to date.

    The running sums live in the streaming state store; after every
    micro-batch the complete totals are published as a new table version.
    """
    totals = source_stream.groupBy("Year", "BranchName").agg(F.sum("Units_Sold").alias("Total_Units"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        warehouse.write(batch.select("Year", "BranchName", "Total_Units"), UNITS_REPORT_TABLE)

    return run(totals.writeStream.outputMode("complete").foreachBatch(publish), checkpoint, available_now)
