"""Names of branches and dealers over time.  The sales are made up for the test."""

from martkit.plans import history
from martkit.plans.silver import silver_build
from martkit.schema import SALES_SCHEMA
from martkit.session import new_run_dir
from martkit.sources.tables import Warehouse
from tests.duck import assert_same_rows


def test_history_matches_sql(spark, odd_dir):
    assert_same_rows(history.star_with_history_job(spark, odd_dir), history.NAME_HISTORY_SQL, odd_dir)


def test_a_name_that_returns_starts_a_new_version(spark):
    days = [("DT00001", None), ("DT00002", "Old"), ("DT00003", None), ("DT00004", "New"), ("DT00005", "Old"), (None, "Lost")]
    rows = [("B1", None, "M-1", 5, 1, day, 1, 1, 2020, name, "D", "P") for day, name in days]
    tables = history.build_star_with_history(Warehouse(spark, new_run_dir(spark, "history")), silver_build(spark.createDataFrame(rows, SALES_SCHEMA)))
    found = [(r.name, r.valid_from, r.valid_to, r.sales_rows) for r in history.name_history(tables).orderBy("valid_from").collect()]
    assert found == [(None, "DT00001", "DT00002", 1), ("Old", "DT00002", "DT00004", 2), ("New", "DT00004", "DT00005", 1), ("Old", "DT00005", None, 1)]
    assert tables["factsales"].count() == 6
