"""A merge rewrites only the date partitions it changes, and can be stopped anywhere."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from martkit.operators.date_parts import PartitionedFact
from martkit.schema import FACT_SCHEMA
from martkit.session import new_run_dir
from martkit.sources.tables import Warehouse


def rows(spark, *sales):
    """Fact rows from (revenue, date key) pairs."""
    values = [{f.name: 1 for f in FACT_SCHEMA.fields} | {"Revenue": r, "RevenuePerUnit": float(r), "dim_date_key": d} for r, d in sales]
    return spark.createDataFrame([tuple(v[f.name] for f in FACT_SCHEMA.fields) for v in values], FACT_SCHEMA)


def content(fact):
    return sorted(((r.Revenue, r.dim_date_key) for r in fact.read().collect()), key=str)


def files(fact):
    """The data files of every partition."""
    found = defaultdict(set)
    path = fact.warehouse.current_path(fact.name)
    for part, name in fact.warehouse.spark.read.parquet(path).select("date_part", F.col("_metadata.file_name")).distinct().collect():
        found[part].add(name)
    return dict(found)


@pytest.fixture
def fact(spark):
    fact = PartitionedFact(Warehouse(spark, new_run_dir(spark, "parts")), dates_per_part=10)
    fact.load(rows(spark, (5, 1), (5, 1), (6, 12), (7, None)))
    return fact


def test_unchanged_partitions_keep_their_files(spark, fact):
    before = files(fact)
    grains = rows(spark, (6, 12), (8, None), (9, 25))
    assert fact.merge(grains) == {-1, 2}
    after = files(fact)
    assert {p for p in after if after[p] == before.get(p)} == {0, 1}
    assert content(fact) == sorted([(5, 1), (5, 1), (6, 12), (8, None), (9, 25)], key=str)
    assert fact.merge(grains) == set() and files(fact) == after


def test_stored_repeats_of_a_merged_grain_become_one(spark, fact):
    assert fact.merge(rows(spark, (5, 1))) == {0}
    assert content(fact) == sorted([(5, 1), (6, 12), (7, None)], key=str)


def test_failed_merge_leaves_the_fact_readable(spark, fact, monkeypatch):
    before = content(fact)

    def fail(*_, **__):
        raise OSError("stopped before the new rows were staged")

    monkeypatch.setattr(fact.warehouse, "write", fail)
    with pytest.raises(OSError):
        fact.merge(rows(spark, (1, 1)))
    assert content(fact) == before


def test_merge_stopped_while_replacing_partitions_is_finished_by_the_next_reader(spark, fact, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setattr(fact.warehouse.files, "mkdirs", lambda path: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            fact.merge(rows(spark, (1, 1), (2, 40)))
    # As if the replaced partition had been removed and its new files were not in place yet.
    again = PartitionedFact(Warehouse(spark, fact.warehouse.root), dates_per_part=10)
    path = again.warehouse.current_path("factsales")
    assert again.warehouse.files.rename(f"{path}/date_part=4", f"{again.warehouse.root}/lost")
    assert content(again) == sorted([(1, 1), (6, 12), (7, None), (2, 40)], key=str)


def test_empty_fact_and_empty_merge(spark):
    fact = PartitionedFact(Warehouse(spark, new_run_dir(spark, "parts")))
    assert fact.merge(rows(spark)) == set() and content(fact) == []
    assert fact.merge(rows(spark, (1, None))) == {-1} and content(fact) == [(1, None)]
