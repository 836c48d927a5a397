"""Parquet tables with versions, for upserts without a table format.

Spark cannot ``MERGE`` into Parquet, and overwriting a path that the same
plan reads deletes the input first.  So every write of a table lands in a
new version folder, and readers take the newest folder whose write
committed (it holds Spark's ``_SUCCESS`` marker).  A failed write leaves the
previous version current and readable.  One writer per table is assumed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_VERSION_PREFIX = "v"
_SUCCESS = "_SUCCESS"


class HadoopFiles:
    """Listing and existence checks through the cluster's Hadoop file system."""

    def __init__(self, spark: SparkSession):
        self._new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        p = self._new_path(path)
        return p, p.getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        p, fs = self._path(path)
        return bool(fs.exists(p))

    def list_dirs(self, path: str) -> list[str]:
        p, fs = self._path(path)
        if not fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())

    def list_files(self, path: str) -> list[str]:
        p, fs = self._path(path)
        if not fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isFile())

    def find(self, pattern: str) -> list[str]:
        """Full paths of everything that matches a glob pattern, in one request however many folders it spans."""
        p, fs = self._path(pattern)
        return sorted(s.getPath().toString() for s in fs.globStatus(p) or [])

    def rename(self, src: str, dst: str) -> bool:
        p, fs = self._path(src)
        return bool(fs.rename(p, self._new_path(dst)))

    def mkdirs(self, path: str) -> None:
        p, fs = self._path(path)
        fs.mkdirs(p)


def empty_frame(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def parquet_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet dataset; with ``schema``, columns are read by name and type."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def path_sql(spark: SparkSession, path: str, columns: list[str], fmt: str = "parquet") -> DataFrame:
    """Query files that no catalog table points at, as ``SELECT ... FROM parquet.`path```."""
    cols = ", ".join(f"`{c}`" for c in columns)
    return spark.sql(f"SELECT {cols} FROM {fmt}.`{path}`")


def parquet_overwrite(df: DataFrame, path: str) -> None:
    """Replace a dataset completely.  ``df`` must not read from ``path``."""
    df.write.mode("overwrite").parquet(path)


def file_inventory(spark: SparkSession, path: str) -> DataFrame:
    """One row per non-empty data file under ``path``: its path, size and row count."""
    df = spark.read.parquet(path)
    return (
        df.select("_metadata.file_path", "_metadata.file_size")
        .groupBy("file_path", "file_size")
        .count()
        .withColumnRenamed("count", "row_count")
    )


class Warehouse:
    """Versioned Parquet tables under one root folder.

    ``write`` lands a new version and returns the DataFrame read back from
    it; ``read`` returns the current version, a given seed table when none
    was written yet, or an empty frame of a given schema.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = HadoopFiles(spark)
        self.row_counts: dict[str, int] = {}

    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _version_dirs(self, name: str) -> list[str]:
        return [d for d in self.files.list_dirs(self.table_path(name)) if d.startswith(_VERSION_PREFIX)]

    def versions(self, name: str) -> list[str]:
        """Paths of the committed versions, oldest first."""
        base = self.table_path(name)
        return [f"{base}/{d}" for d in self._version_dirs(name) if self.files.exists(f"{base}/{d}/{_SUCCESS}")]

    def current_path(self, name: str) -> str | None:
        v = self.versions(name)
        return v[-1] if v else None

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def current_versions(self, names: list[str]) -> dict[str, str]:
        """The version folder that each of these tables now reads; tables never written are left out."""
        paths = {name: self.current_path(name) for name in names}
        return {name: path.rsplit("/", 1)[1] for name, path in paths.items() if path}

    def read(
        self,
        name: str,
        schema: T.StructType | None = None,
        seed: DataFrame | None = None,
    ) -> DataFrame:
        """The current version; else ``seed``; else an empty frame of ``schema``."""
        path = self.current_path(name)
        if path is not None:
            return parquet_scan(self.spark, path, schema)
        if seed is not None:
            return seed
        if schema is None:
            raise FileNotFoundError(f"table {name} has no committed version under {self.root}")
        return empty_frame(self.spark, schema)

    def next_version_path(self, name: str) -> str:
        dirs = self._version_dirs(name)
        last = int(dirs[-1][len(_VERSION_PREFIX):]) if dirs else 0
        return f"{self.table_path(name)}/{_VERSION_PREFIX}{last + 1:09d}"

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Land ``df`` as the next version of ``name`` and return it read back.

        The number of rows written is counted during the write and kept in
        ``row_counts[name]``, so reporting it needs no second scan.
        """
        path = self.next_version_path(name)
        counter = Observation(f"rows_{name}_{uuid.uuid4().hex}")
        writer = df.observe(counter, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self.row_counts[name] = int(counter.get["rows"])
        return parquet_scan(self.spark, path, df.schema)

    def register(self, name: str, database: str) -> str:
        """Point catalog table ``database.name`` at the current version.

        The table is created at its path when it does not exist yet, and
        moved to the newest version otherwise.  A partitioned table is always
        created anew, as the catalog keeps a path for each partition; only the
        catalog's entry is dropped, never the files.
        """
        path = self.current_path(name)
        if path is None:
            raise FileNotFoundError(f"table {name} has no committed version")
        qualified = f"{database}.{name}"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        if any("=" in folder for folder in self.files.list_dirs(path)):
            self.spark.sql(f"DROP TABLE IF EXISTS {qualified}")
            self.spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{path}'")
            self.spark.catalog.recoverPartitions(qualified)
        elif self.spark.catalog.tableExists(qualified):
            self.spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{path}'")
            self.spark.sql(f"REFRESH TABLE {qualified}")
        else:
            self.spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{path}'")
        return qualified


def table_or_empty(spark: SparkSession, name: str, like: DataFrame) -> DataFrame:
    """The catalog table ``name``, or an empty relation shaped like ``like``."""
    if spark.catalog.tableExists(name):
        return spark.table(name)
    return like.limit(0)
