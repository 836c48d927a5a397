import pytest

from martkit.operators.upsert import DuplicateSourceKeys, fact_upsert, scd1_upsert


def test_scd1_upsert_replaces_inserts_and_keeps(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, v int")
    source = spark.createDataFrame([("b", 20), ("c", 30), (None, 40)], "k string, v int")
    got = sorted(scd1_upsert(target, source, ["k"]).collect(), key=str)
    # NULL keys never match: both NULL rows stay.
    assert got == sorted([("a", 1), ("b", 20), ("c", 30), (None, 3), (None, 40)], key=str)


def test_scd1_upsert_rejects_duplicate_source_keys(spark):
    target = spark.createDataFrame([("a", 1)], "k string, v int")
    source = spark.createDataFrame([("b", 1), ("b", 2)], "k string, v int")
    with pytest.raises(DuplicateSourceKeys):
        scd1_upsert(target, source, ["k"], check_unique=True)


def test_fact_upsert_is_null_safe_and_keeps_stored_repeats(spark):
    target = spark.createDataFrame([(1, None, 10), (1, None, 11), (2, 5, 7), (2, 5, 7)], "a bigint, b bigint, m bigint")
    source = spark.createDataFrame([(1, None, 99)], "a bigint, b bigint, m bigint")
    got = sorted(fact_upsert(target, source, ["a", "b"]).collect(), key=str)
    assert got == sorted([(1, None, 99), (2, 5, 7), (2, 5, 7)], key=str)


def test_pruned_fact_upsert_equals_plain(spark):
    import random

    from martkit.operators.compare import multiset_differs

    rng = random.Random(5)
    target = spark.createDataFrame(
        [(rng.choice([1, 2, None]), rng.choice([10, 11, 12, None]), rng.randint(0, 9)) for _ in range(300)],
        "a bigint, d bigint, m bigint",
    )
    source = spark.createDataFrame([(1, 10, 100), (None, None, 200), (2, 13, 300)], "a bigint, d bigint, m bigint")
    plain = fact_upsert(target, source, ["a", "d"])
    pruned = fact_upsert(target, source, ["a", "d"], prune_on="d")
    assert not multiset_differs(plain, pruned)


def test_fact_upsert_rejects_duplicate_grains(spark):
    target = spark.createDataFrame([(1, 2, 3)], "a bigint, b bigint, m bigint")
    source = spark.createDataFrame([(1, None, 1), (1, None, 2)], "a bigint, b bigint, m bigint")
    with pytest.raises(DuplicateSourceKeys):
        fact_upsert(target, source, ["a", "b"])


def test_multisets_are_compared_by_rows_repeats_and_places_of_nulls(spark):
    from martkit.operators.compare import _digest, multiset_differs

    def table(*rows):
        return spark.createDataFrame(list(rows), "a string, b string, n long")

    base = table((None, "x", 1), ("y", None, 2), ("y", None, 2))
    assert not multiset_differs(base, table(("y", None, 2), (None, "x", 1), ("y", None, 2)).repartition(3))
    for other in [(("x", None, 1), ("y", None, 2), ("y", None, 2)), ((None, "x", 1), (None, "x", 1), ("y", None, 2)), ((None, "x", 1), ("y", None, 2))]:
        assert multiset_differs(base, table(*other))
    assert _digest(base, base.columns)[0] == 3
