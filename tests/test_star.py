"""A failing step of the star refresh leaves the earlier table versions current and readable."""

import pytest

import martkit.plans.star as star_module
from martkit.plans.inputs import source_as_bronze
from martkit.session import new_run_dir
from martkit.sources.tables import Warehouse


def test_failed_fact_step_keeps_previous_versions(spark, odd_dir, monkeypatch):
    wh = Warehouse(spark, new_run_dir(spark, "star_fail"))
    bronze = source_as_bronze(spark, odd_dir)
    first = star_module.star_refresh(wh, bronze)
    fact_before = wh.current_path("factsales")

    def broken(*args, **kwargs):
        raise RuntimeError("fact step failed")

    monkeypatch.setattr(star_module, "write_fact_upsert", broken)
    with pytest.raises(RuntimeError):
        star_module.star_refresh(wh, bronze)
    assert wh.current_path("factsales") == fact_before
    assert wh.read("factsales").count() == first["factsales"].count()
    # Dimensions were written before the fact, so their new versions are complete.
    assert len(wh.versions("dim_branch")) == 2


def test_refresh_registers_catalog_tables(spark, odd_dir):
    wh = Warehouse(spark, new_run_dir(spark, "star_catalog"))
    bronze = source_as_bronze(spark, odd_dir)
    star_module.star_refresh(wh, bronze, database="martkit_star_test")
    first = spark.table("martkit_star_test.factsales").count()
    star_module.star_refresh(wh, bronze, database="martkit_star_test")
    # The catalog follows the newest version; a rerun on the same input changes nothing.
    assert spark.table("martkit_star_test.factsales").count() == first
    assert spark.table("martkit_star_test.dim_branch").count() == wh.read("dim_branch").count()
