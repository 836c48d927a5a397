"""A star kept up to date batch by batch: each run extracts what is new and refreshes the star from that alone.

Batches cover disjoint Date_ID ranges, so every fact grain lies in one batch and
a member's newest name is that of the newest batch naming it.  The star has a
watermark of its own: how far its tables have taken in bronze.  Every step may
run twice with the same outcome (a batch replaces its own folder, members keep
their keys, grains are replaced), so a run that stopped anywhere is finished by
the next one.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.date_parts import PartitionedFact
from martkit.operators.extract import RunResult, WatermarkStore, bronze_sink, extract_run
from martkit.plans.dimensions import refresh_dimensions
from martkit.plans.extracts import ExtractPipeline
from martkit.plans.facts import write_fact_upsert
from martkit.plans.inputs import car_sales_source, extract_runs, stored_dimensions, stored_fact
from martkit.plans.silver import silver_build
from martkit.schema import BUSINESS_GRAIN, DIMENSIONS, FACT_SCHEMA, INITIAL_WATERMARK, SALES_COLUMNS, SALES_SCHEMA, WATERMARK_COLUMN
from martkit.session import new_run_dir
from martkit.sources.feed import parse_feed, text_lines
from martkit.sources.tables import Warehouse, empty_frame, parquet_scan


class LiveStar:
    """Bronze, silver, dimensions and fact under one root folder.

    ``seeds`` gives the dimensions and the fact (``factsales``) as they stand
    elsewhere before the first run, and ``watermark`` the Date_ID up to which
    they hold all sales; by default the star starts empty.
    """

    def __init__(self, spark: SparkSession, root: str, seeds: dict[str, DataFrame] | None = None, watermark: str = INITIAL_WATERMARK):
        self.spark = spark
        self.root = root
        self.seeds = seeds or {}
        self.extract = ExtractPipeline(spark, root, watermark)
        self.gold = Warehouse(spark, f"{root}/gold")
        self.silver_root = f"{root}/silver"
        self.taken_in = WatermarkStore(Warehouse(spark, f"{root}/star"), watermark)

    def run(self, source: DataFrame, run_id: int = 1) -> bool:
        """One scheduled run: land what lies above the watermark, then refresh the star; False if nothing was new."""
        extract_run(source, self.extract.bronze_root, self.extract.control, run_id)
        return self.catch_up(run_id)

    def replay(self, source: DataFrame, runs: DataFrame) -> None:
        """Run a whole schedule (see ``replay_schedule``); a schedule that stopped halfway goes on where it was."""
        self.catch_up()
        self.extract.replay(source, runs, on_landed=lambda result: self.catch_up(result.run_id))

    def catch_up(self, run_id: int = 0) -> bool:
        """Take in the bronze batches that the star lacks; False if there are none."""
        done, landed = self.taken_in.current(), self.extract.control.current()
        if landed <= done:
            return False
        # batch_from names the folders, so only those of the new batches are read.
        batch = self.extract.bronze().where((F.col("batch_from") >= done) & (F.col("batch_from") < landed))
        rows = bronze_sink(silver_build(batch), self.silver_root, done)
        silver = self.silver().where(F.col("batch_from") == done)
        dims = refresh_dimensions(self.gold, silver, self.seeds)
        write_fact_upsert(self.gold, silver, dims, self.seeds.get("factsales"))
        self.taken_in.record(RunResult(run_id, True, rows, done, landed, rows, landed, self._dimension_versions()))
        return True

    def _dimension_versions(self) -> dict[str, str]:
        return self.gold.current_versions([s.name for s in DIMENSIONS])

    def rewind(self, to: str, run_id: int) -> None:
        """Undo every run since the watermark was ``to``: bronze, silver, dimensions, fact and watermark return to that state.

        Members that a remaining fact row uses stay, whenever they came in.  The
        undone batches are moved to the folder ``undone``, last of all and the
        newest first, so a rewind that stopped is finished by repeating it.
        """
        taken = self.taken_in.history().where(F.col("watermark_after") <= to).orderBy(F.desc("seq")).limit(1).first()
        mark, versions = (taken["watermark_after"], taken["tables"]) if taken else (self.taken_in.initial, {})
        dims, fact = self.dimensions(), PartitionedFact(self.gold)
        if fact.exists():
            undone = dims["dim_date"].where(F.col(WATERMARK_COLUMN) > mark).select("dim_date_key")
            fact.load(fact.read().join(undone, "dim_date_key", "left_anti"))
        for spec in DIMENSIONS:
            key = spec.surrogate_key
            if spec.name in versions:
                before = parquet_scan(self.spark, f"{self.gold.table_path(spec.name)}/{versions[spec.name]}", spec.schema)
            else:
                before = self.seeds.get(spec.name, empty_frame(self.spark, spec.schema))
            used = dims[spec.name].join(self.fact().select(key), key, "left_semi").join(before.select(key), key, "left_anti")
            self.gold.write(before.unionByName(used), spec.name)
        self.taken_in.reset(run_id, mark, self._dimension_versions())
        self._set_aside(self.silver_root, mark)
        self.extract.control.reset(run_id, to)
        self._set_aside(self.extract.bronze_root, to)

    def _set_aside(self, folder: str, start: str) -> None:
        """Move the batches of ``folder`` that begin at ``start`` or later out of it, the newest first."""
        files, aside = self.gold.files, f"{self.root}/undone/{uuid.uuid4().hex}"
        batches = {unquote(d.split("=", 1)[1]): d for d in files.list_dirs(folder) if d.startswith("batch_from=")}
        files.mkdirs(aside)
        for begin in sorted(batches, reverse=True):
            if begin >= start and not files.rename(f"{folder}/{batches[begin]}", f"{aside}/{batches[begin]}"):
                raise OSError(f"could not move {folder}/{batches[begin]}")

    def silver(self) -> DataFrame:
        """All silver rows, with the lower bound of the batch they came in."""
        return parquet_scan(self.spark, self.silver_root)

    def dimensions(self) -> dict[str, DataFrame]:
        return {s.name: self.gold.read(s.name, schema=s.schema, seed=self.seeds.get(s.name)) for s in DIMENSIONS}

    def fact(self) -> DataFrame:
        fact = PartitionedFact(self.gold)
        return fact.read() if fact.exists() else self.seeds.get("factsales", empty_frame(self.spark, FACT_SCHEMA))


MEASURES = ("Revenue", "Units_Sold", "RevenuePerUnit")


def with_business_keys(fact: DataFrame, dims: dict[str, DataFrame], measures: tuple[str, ...] = MEASURES) -> DataFrame:
    """The fact with each surrogate key replaced by its member's business key."""
    for spec in DIMENSIONS:
        members = dims[spec.name].select(spec.business_key, F.col(spec.surrogate_key).alias("__key"))
        fact = fact.join(members, fact[spec.surrogate_key] == members["__key"], "left").drop("__key")
    return fact.select(*BUSINESS_GRAIN, *measures)


def initial_load(spark: SparkSession, files: str, root: str) -> LiveStar:
    """From delivered CSV files to the finished star, all under ``root``.

    The lines are loaded once into the typed source table, with the file each came
    in, and malformed ones into the quarantine; then everything with a Date_ID above the initial watermark
    is landed and taken into the star.  A call that stopped anywhere can be
    repeated: complete steps are skipped and no line is loaded twice.
    """
    tables = Warehouse(spark, f"{root}/source")
    if not tables.exists("car_sales_source"):
        rows, quarantine = parse_feed(text_lines(spark, files), keep_file=True)
        if not tables.exists("quarantine"):
            tables.write(quarantine, "quarantine")
        tables.write(rows, "car_sales_source")
    star = LiveStar(spark, root)
    star.run(tables.read("car_sales_source", schema=SALES_SCHEMA))
    return star


def incremental_batch_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One run on the stored star: its newest date is the watermark, and only sales above it are taken in."""
    seeds = {**stored_dimensions(spark, data_dir), "factsales": stored_fact(spark, data_dir)}
    newest = seeds["dim_date"].agg(F.max(WATERMARK_COLUMN)).first()[0]
    star = LiveStar(spark, new_run_dir(spark, "live"), seeds, newest or INITIAL_WATERMARK)
    star.run(car_sales_source(spark, data_dir).select(*SALES_COLUMNS))
    return star.fact()


def incremental_star_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """From an empty star, replay the extract schedule and refresh the star after every run that lands rows.

    Returns the final fact with surrogate keys swapped back to business keys.
    """
    star = LiveStar(spark, new_run_dir(spark, "star_replay"))
    star.replay(car_sales_source(spark, data_dir), extract_runs(spark, data_dir))
    return with_business_keys(star.fact(), star.dimensions())
