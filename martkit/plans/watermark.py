"""Repair of a watermark that a malformed Date_ID has pushed above every sale to come."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.plans.inputs import car_sales_source, extract_runs
from martkit.plans.live import LiveStar, with_business_keys
from martkit.schema import SALES_COLUMNS, WATERMARK_COLUMN
from martkit.session import new_run_dir

WELL_FORMED = r"\ADT[0-9]{5}\z"


def repair_watermark(star: LiveStar, source: DataFrame, run_id: int) -> bool:
    """Undo the runs since a malformed Date_ID first landed, then take in what it kept out; False if nothing was new.

    Sales with a malformed Date_ID go to the table ``malformed_dates`` and into no
    batch; those without any Date_ID belong to no batch anyway.  The last step is
    an ordinary run, recorded as ``run_id``, over the other sales.  A repair that
    stopped must be repeated before the next scheduled run.
    """
    good = F.col(WATERMARK_COLUMN).rlike(WELL_FORMED)
    star.gold.write(source.where(~good), "malformed_dates")
    # Batches follow each other in Date_ID order, so the lowest one landed first.
    first = star.extract.bronze().where(~good).agg(F.min("batch_from")).first()[0]
    if first is not None:
        star.rewind(first, run_id)
    return star.run(source.where(good), run_id)


def watermark_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the extract schedule into a star, then free its watermark; the fact with business keys."""
    source, runs = car_sales_source(spark, data_dir), extract_runs(spark, data_dir)
    star = LiveStar(spark, new_run_dir(spark, "watermark_repair"))
    star.replay(source, runs)
    last = runs.agg(F.max("run_id")).first()[0] or 0
    repair_watermark(star, source.select(*SALES_COLUMNS), last + 1)
    return with_business_keys(star.fact(), star.dimensions())
