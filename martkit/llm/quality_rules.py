"""Document quality rules with host-level verdicts.

Every document is measured on its whole text.  Rule failures are then summed
by host, each host's failure rate is shrunk towards the rate of all hosts with
an empirical beta prior, and the host's verdict is joined back: documents of a
host that nearly always fails are rejected even if they pass on their own.
"""

from __future__ import annotations

from collections import Counter
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from martkit.llm.common import save, text_bytes, text_udf

BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MEASURE_TYPE = StructType([StructField(name, LongType()) for name in MEASURES])


def repeated_window_words(words: list[bytes], size: int = 5) -> int:
    """Words that lie in a window of `size` words which the text holds twice or more."""
    windows = list(zip(*(islice(words, i, None) for i in range(size))))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered = end = 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            covered += start + size - max(start, end)
            end = start + size
    return covered


def measure(text: str | None) -> tuple[int, int, int, int, int]:
    """The five measures of one text; a missing text measures as empty."""
    text = text or ""
    words = text_bytes(text).split()
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    return (
        len(words),
        len(text) - sum(map(text.count, BLANKS)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_window_words(words),
    )


def _measures(texts: list[str | None]) -> pa.Array:
    columns = zip(*map(measure, texts))
    return pa.StructArray.from_arrays([pa.array(list(c), pa.int64()) for c in columns], list(MEASURES))


text_measures = text_udf(_measures, MEASURE_TYPE)


def base_failed(measures: Column, min_words: int = 10, max_repeat_pct: int = 20) -> Column:
    """True if a text is too short or mostly repeats its own five-word windows."""
    n = measures["n_words"]
    return (n < min_words) | (100 * measures["n_repeat_words"] > max_repeat_pct * n)


def rules_failed(measures: Column, max_symbol_pct: int = 30) -> Column:
    """True if the base rules fail or the text has more than `max_symbol_pct` symbols per 100 words."""
    return base_failed(measures) | (100 * measures["n_symbols"] > max_symbol_pct * measures["n_words"])


def host_rates(failures: DataFrame, host: str, failed: str) -> DataFrame:
    """One row per host (NULL is a host too): documents, failures and the shrunk failure rate.

    The beta prior is fitted to all hosts by moments: hosts that agree give a
    strong prior, hosts that differ a weak one.  Without any spread the prior
    counts as much as an average host.
    """
    hosts = failures.groupBy(host).agg(
        F.count("*").alias("n_docs"), F.sum(F.col(failed).cast("bigint")).alias("n_failed")
    )
    hosts = save(hosts, "host-failures")
    rate = F.col("n_failed") / F.col("n_docs")
    fit = hosts.agg(
        (F.sum("n_failed") / F.sum("n_docs")).alias("mean"),
        F.var_pop(rate).alias("spread"),
        F.avg(1 / F.col("n_docs")).alias("noise"),
        F.avg("n_docs").alias("size"),
    ).first()
    mean = fit["mean"] or 0.0
    between = (fit["spread"] or 0.0) - mean * (1 - mean) * (fit["noise"] or 0.0)
    weight = mean * (1 - mean) / between - 1 if between > 0 else fit["size"] or 1.0
    weight = max(weight, 1.0)
    return hosts.withColumn("failure_rate", (F.col("n_failed") + mean * weight) / (F.col("n_docs") + weight))


def with_host_verdicts(documents: DataFrame, hosts: DataFrame, host: str, max_host_rate: float = 0.8) -> DataFrame:
    """Add ``host_rejected`` to every row.

    Only rejected hosts are joined, so the joined table is small; Spark
    broadcasts it if its size allows and otherwise splits a hot host.
    """
    bad = hosts.where(F.col("failure_rate") > max_host_rate).select(F.col(host).alias("_host"), F.lit(True).alias("_bad"))
    joined = documents.join(bad, documents[host].eqNullSafe(bad["_host"]), "left")
    return joined.withColumn("host_rejected", F.coalesce("_bad", F.lit(False))).drop("_host", "_bad")


def quality_rules(documents: DataFrame, text: str = "text", host: str = "source", max_host_rate: float = 0.8) -> DataFrame:
    """Documents that pass the rules, with the columns they came with.

    Texts are measured twice (once for the hosts, once to filter) rather than
    copied to disk between the two.  Missing and empty texts fail as too short;
    repeated rows count and stay once each; an empty table gives an empty table.
    """
    failed = documents.select(F.col(host).alias("host"), rules_failed(text_measures(text)).alias("failed"))
    passed = documents.where(~rules_failed(text_measures(text))).select(F.struct("*").alias("doc"), F.col(host).alias("host"))
    judged = with_host_verdicts(passed, host_rates(failed, "host", "failed"), "host", max_host_rate)
    return judged.where(~F.col("host_rejected")).select("doc.*")


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule measures and the verdict on every document; the source is its host."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    measured = save(documents.select("doc_id", "source", text_measures("text").alias("m")), "rule-measures")
    measured = measured.withColumn("failed", rules_failed(F.col("m")))
    hosts = host_rates(measured, "source", "failed")
    judged = with_host_verdicts(measured, hosts, "source")
    return judged.select(
        "doc_id",
        "m.*",
        base_failed(F.col("m")).alias("base_failed"),
        (~F.col("failed") & ~F.col("host_rejected")).alias("kept"),
    )
