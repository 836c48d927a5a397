"""Range predicates for parallel JDBC reads, checked against a DataFrame filter."""

from pyspark.sql import functions as F

from martkit.sources.jdbc import range_predicates, sql_literal


def test_predicates_cover_range_once(spark):
    ids = [f"DT{i:05d}" for i in range(3400, 3700)] + ["DT1778", None, "DT03500", "DT03500"]
    df = spark.createDataFrame([(i,) for i in ids], "Date_ID string")
    preds = range_predicates("Date_ID", "DT03500", "DT1778", ["DT03550", "DT03600", "DT00001", "DT03600"])
    assert len(preds) == 3
    parts = [df.where(F.expr(p)) for p in preds]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionAll(p)
    single = df.where((F.col("Date_ID") > "DT03500") & (F.col("Date_ID") <= "DT1778"))
    assert sorted(r[0] for r in union.collect()) == sorted(r[0] for r in single.collect())


def test_literals_escape_quotes():
    assert sql_literal("O'Neil") == "'O''Neil'"
