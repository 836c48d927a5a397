"""Small helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql import types as T


def file_stream(
    spark: SparkSession,
    path: str,
    fmt: str,
    schema: T.StructType | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of the files arriving under ``path``, oldest first."""
    reader = spark.readStream.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def run(writer: DataStreamWriter, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start a streaming write with its checkpoint.

    With ``available_now`` the query processes everything that has arrived
    and stops, which suits scheduled runs; otherwise it keeps running.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def batch_path(root: str, batch_id: int) -> str:
    """Folder of one micro-batch's output; a replayed batch overwrites it."""
    return f"{root}/batch={batch_id:012d}"


def read_batches(spark: SparkSession, root: str) -> DataFrame:
    """Everything the micro-batches wrote under ``root``, without the batch column."""
    return spark.read.parquet(root).drop("batch")


def land_batch(batch: DataFrame, root: str, batch_id: int) -> DataFrame:
    """Write a micro-batch to its own folder and return it read back.

    Later steps then start from plain files: the stream's state-store
    lineage is cut, and a replay of the batch overwrites the same folder.
    """
    path = batch_path(root, batch_id)
    batch.write.mode("overwrite").parquet(path)
    return batch.sparkSession.read.parquet(path)
