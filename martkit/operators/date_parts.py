"""The sales fact in partitions of neighbouring dates, of which a merge rewrites only those it changes.

The fact is a Parquet table partitioned by ranges of ``dim_date_key``.  A merge
first writes the new rows of the changed partitions to a table of their own and
then overwrites exactly these partitions.  If it stops in between, the fact is
still the earlier one; if it stops while partitions are being replaced, the next
use of the table finishes the job from the staged rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.operators.upsert import fact_upsert
from martkit.schema import FACT_COLUMNS, FACT_KEYS, FACT_SCHEMA
from martkit.sources.tables import Warehouse, empty_frame, parquet_scan

PART = "date_part"
STORED_SCHEMA = T.StructType([*FACT_SCHEMA.fields, T.StructField(PART, T.LongType())])
_APPLIED = "_APPLIED"


class PartitionedFact:
    """Fact table ``name`` of a warehouse.

    Date keys follow the calendar, so a new batch touches few partitions.
    Rows without a date key have a partition of their own.
    """

    def __init__(self, warehouse: Warehouse, name: str = "factsales", dates_per_part: int = 32):
        self.warehouse = warehouse
        self.name = name
        self.staged = f"{name}_merged"
        self.dates_per_part = dates_per_part

    def _part(self) -> Column:
        return F.coalesce(F.floor(F.col("dim_date_key") / self.dates_per_part), F.lit(-1)).cast("long")

    def parts_of(self, rows: DataFrame) -> set[int]:
        """Partitions that hold ``rows``: at most one for every ``dates_per_part`` dates."""
        return {r[PART] for r in rows.select(self._part().alias(PART)).distinct().collect()}

    def with_part(self, rows: DataFrame) -> DataFrame:
        """Fact rows with their partition, laid out to be written by it."""
        # Rebalancing gives a partition few files, and splits one that is large.
        return rows.select(*FACT_COLUMNS, self._part().alias(PART)).hint("rebalance", PART)

    def _write(self, rows: DataFrame, name: str) -> None:
        self.warehouse.write(self.with_part(rows), name, partition_by=[PART])

    def exists(self) -> bool:
        return self.warehouse.exists(self.name)

    def read(self, parts: Iterable[int] | None = None) -> DataFrame:
        """The fact, or only the given partitions of it."""
        path = self.warehouse.current_path(self.name)
        if path is None:
            return empty_frame(self.warehouse.spark, FACT_SCHEMA)
        self._replace_staged()
        rows = parquet_scan(self.warehouse.spark, path, STORED_SCHEMA)
        if parts is not None:
            rows = rows.where(F.col(PART).isin(*parts))
        return rows.select(*FACT_COLUMNS)

    def around(self, grains: DataFrame) -> DataFrame:
        """The stored rows of all partitions in which ``grains`` lie."""
        return self.read(self.parts_of(grains))

    def load(self, rows: DataFrame) -> None:
        """Store ``rows`` as they are, repeats included, as a new version of the whole table."""
        self._replace_staged()
        self._write(rows, self.name)

    def changed_parts(self, grains: DataFrame) -> set[int]:
        """Partitions in which some grain is new, has other measures or is stored more than once."""
        measures = F.struct(*[c for c in FACT_COLUMNS if c not in FACT_KEYS])
        stored = self.around(grains).select(*FACT_KEYS, measures.alias("old"), F.lit(None).alias("new"))
        merged = stored.unionByName(grains.select(*FACT_KEYS, F.lit(None).alias("old"), measures.alias("new")))
        grouped = merged.groupBy(*FACT_KEYS).agg(F.count("old").alias("copies"), F.max("old").alias("old"), F.max("new").alias("new"))
        differs = (F.col("copies") != 1) | ~F.col("old").eqNullSafe(F.col("new"))
        return self.parts_of(grouped.where(F.col("new").isNotNull() & differs))

    def merge(self, grains: DataFrame) -> set[int]:
        """Replace or add ``grains`` (one row each) and return the partitions that were rewritten."""
        if not self.exists():
            self.load(grains)
            return self.parts_of(grains)
        parts = self.changed_parts(grains)
        if parts:
            source = grains.where(self._part().isin(*parts))
            self._write(fact_upsert(self.read(parts), source, FACT_KEYS, check_unique=False), self.staged)
            self._replace_staged()
        return parts

    def _replace_staged(self) -> None:
        """Put the partitions of the last merge in place, unless that was done already."""
        staged = self.warehouse.current_path(self.staged)
        if staged is None or self.warehouse.files.exists(f"{staged}/{_APPLIED}"):
            return
        rows = parquet_scan(self.warehouse.spark, staged, STORED_SCHEMA)
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PART)
        writer.parquet(self.warehouse.current_path(self.name))
        self.warehouse.files.mkdirs(f"{staged}/{_APPLIED}")
