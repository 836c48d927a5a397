"""Corrections and deletions in the source reach the fact.  The sales are made up for the test."""

from martkit.operators.date_parts import PartitionedFact
from martkit.plans.silver import silver_build
from martkit.plans.sync import sync_with_source
from martkit.schema import SALES_SCHEMA
from martkit.session import new_run_dir
from martkit.sources.tables import Warehouse


def sales(spark, *rows):
    full = [(branch, "D1", "M-1", revenue, 1, "DT00001", 1, 1, 2020, "N", "D", "P") for branch, revenue in rows]
    return silver_build(spark.createDataFrame(full, SALES_SCHEMA))


def test_changes_are_listed_once(spark):
    warehouse = Warehouse(spark, new_run_dir(spark, "sync"))

    def sync(*rows):
        return sorted((r.change, r.old_revenue, r.Revenue) for r in sync_with_source(warehouse, sales(spark, *rows)).collect())

    assert sync(("B1", 5), ("B2", 7), (None, 1)) == [("insert", None, 1), ("insert", None, 5), ("insert", None, 7)]
    assert sync(("B1", 5), ("B1", 3), (None, 1)) == [("delete", 7, None), ("update", 5, 8)]
    assert sync(("B1", 5), ("B1", 3), (None, 1)) == []
    assert sorted(r.Revenue for r in PartitionedFact(warehouse).read().collect()) == [1, 8]
    assert warehouse.read("dim_branch").count() == 2
    assert sync() == [("delete", 1, None), ("delete", 8, None)] and PartitionedFact(warehouse).read().isEmpty()
