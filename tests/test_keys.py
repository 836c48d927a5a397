import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from martkit.operators.keys import assign_keys, dense_ordinal, next_key


def test_assign_keys_matches_global_numbering(spark):
    ids = [f"BR{random.Random(7).randint(0, 10**6) + i:07d}" for i in range(1500)]
    members = spark.createDataFrame([(i,) for i in ids], "Branch_ID string")
    keyed = assign_keys(members, "Branch_ID", "k", 11)
    got = dict(keyed.collect())
    expected = {bk: 11 + i for i, bk in enumerate(sorted(ids))}
    assert got == expected


def test_keys_do_not_depend_on_partitioning(spark):
    rows = [(f"m{i % 977:04d}x{i}",) for i in range(900)]
    a = spark.createDataFrame(rows, "id string").repartition(1)
    b = spark.createDataFrame(rows, "id string").repartition(13)
    ka = dict(dense_ordinal(a, [F.col("id").asc()], "n", num_partitions=3).collect())
    kb = dict(dense_ordinal(b, [F.col("id").asc()], "n", num_partitions=11).collect())
    assert ka == kb
    assert sorted(ka.values()) == list(range(1, 901))


def test_grouped_dense_ordinal_equals_dense_rank(spark):
    rng = random.Random(3)
    rows = {(rng.choice([2019, 2020, None]), rng.choice([None] + list(range(40)))) for _ in range(400)}
    df = spark.createDataFrame(sorted(rows, key=str), "y int, v int")
    got = {(r.y, r.v): r.n for r in dense_ordinal(df, [F.col("v").desc_nulls_last()], "n", partition_by=["y"]).collect()}
    w = Window.partitionBy("y").orderBy(F.col("v").desc_nulls_last())
    want = {(r.y, r.v): r.n for r in df.select("y", "v", F.dense_rank().over(w).alias("n")).collect()}
    assert got == want


def test_next_key(spark):
    empty = spark.createDataFrame([], "k bigint")
    assert next_key(empty, "k") == 1
    assert next_key(spark.createDataFrame([(5,), (8589934593,)], "k bigint"), "k") == 8589934594


def test_few_rows_take_few_tasks(spark):
    numbered = dense_ordinal(spark.range(20), [F.col("id").asc()], "n")
    assert numbered.rdd.getNumPartitions() < int(spark.conf.get("spark.sql.shuffle.partitions"))
