"""Stages of the corpus pipeline on small made-up documents."""

import random

from pyspark.sql import functions as F

import corpus_pipeline


def words(seed, n, letters=4):
    dice = random.Random(seed)
    return " ".join("".join(dice.choices("abcdefghijklmnop", k=letters)) for _ in range(n))


def table(spark, texts):
    return spark.createDataFrame([(i, t, "en", "site") for i, t in enumerate(texts)], "doc_id bigint, text string, lang string, source string")


def test_repeated_passage_of_51_short_words_is_cut(spark):
    passage = words(0, 51)
    own = [words(i, 80) for i in range(1, 5)]
    docs = table(spark, [f"{own[0]} {passage} {own[1]}", f"{own[2]} {passage}", own[3], f"{words(9, 30)} {words(10, 20)}", words(10, 20), None, ""])
    kept = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert passage[10:] not in kept[0] and passage[:-10] not in kept[1]
    assert own[0] in kept[0] and own[1] in kept[0] and own[2] in kept[1] and kept[2] == own[3]
    assert words(10, 20) in kept[3] and kept[4] == words(10, 20)  # too short to count


def test_all_stages_on_odd_documents(spark, tmp_path):
    copies = [words(1, 200)] * 3 + [words(1, 199) + " end"]
    texts = copies + [None, "", "short", words(2, 20_000), f"{words(3, 60)} mail jane.roe@example.org", words(4, 60), words(4, 60).upper()]
    rows = table(spark, texts)
    rows = rows.unionByName(rows.where("doc_id = 9")).withColumns({"n_chars": F.length("text").cast("bigint"), "label": F.lit(1), "key": F.lit("clash"), "length": F.lit(0)})
    rows.withColumn("source", F.when(F.col("doc_id") != 9, F.col("source"))).write.parquet(f"{tmp_path}/documents.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert len({r.doc_id for r in pieces} & {0, 1, 2, 3}) == 1 and {7, 8} <= {r.doc_id for r in pieces}
    assert not {4, 5, 6} & {r.doc_id for r in pieces}
    rows.limit(0).write.parquet(f"{tmp_path}/empty/documents.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/empty").collect() == []
