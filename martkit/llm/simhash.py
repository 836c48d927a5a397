"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A 64-bit fingerprint is cut into two 32-bit segments.  If two fingerprints
differ in at most four bits, their first segments differ in at most two or
their second ones in at most one.  So small Hamming balls around the segments
are looked up in a table of segments, and every match is checked on all 64 bits.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from martkit.llm.common import save, text_bytes, text_udf
from martkit.llm.components import connected_components

SEED = 42
MAX_DISTANCE = 4


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """64-bit SimHash of the lower-cased word shingles of a text; 0 if it has no word."""
    words = text_bytes(text).lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(word) + 1 for word in words))
    starts = [0, *ends]
    size = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a : b - 1], SEED) for a, b in zip(starts, ends[size - 1 :])], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        block = hashes[at : at + (1 << 16)]
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def simhash(text: str | Column, shingle: int = 4) -> Column:
    """Fingerprint column as a signed long with the same 64 bits."""

    def fingerprints(texts: list[str | None]) -> pa.Array:
        return pa.array(np.array([fingerprint(t, shingle) for t in texts], dtype=np.uint64).view(np.int64))

    return text_udf(fingerprints, LongType())(text)


def _ball(segment: Column) -> Column:
    """A 32-bit segment and the 32 values one bit away."""
    return F.explode(F.array(*(segment.bitwiseXOR(F.lit(mask)) for mask in [0, *(1 << i for i in range(32))])))


def near_fingerprints(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs (u, v), u < v, of distinct fingerprints that differ in at most max_distance (up to 4) bits.

    First segments meet if both sides look one bit around their own, which
    covers two bits; for second segments only one side looks around.  Of the keys
    under which a pair meets only one counts, so every pair comes once.
    """
    if not 0 <= max_distance <= 4:
        raise ValueError("two segments cover distances from 0 to 4 bits")
    high, low = F.shiftrightunsigned("fp", 32), F.col("fp").bitwiseAND(F.lit(0xFFFFFFFF))
    first = fingerprints.select("fp", F.lit(0).alias("segment"), _ball(high).alias("key"))
    table = first.unionByName(fingerprints.select("fp", F.lit(1).alias("segment"), low.alias("key")))
    probes = first.unionByName(fingerprints.select("fp", F.lit(1).alias("segment"), _ball(low).alias("key")))
    a, b = probes.withColumnRenamed("fp", "u"), table.withColumnRenamed("fp", "v")
    both = F.col("u").bitwiseXOR(F.col("v"))
    near = (F.col("u") < F.col("v")) & (F.bit_count(both) <= max_distance)
    first_u, first_both = F.shiftrightunsigned("u", 32), F.shiftrightunsigned(both, 32)
    # Two first segments one or two bits apart meet under two keys, equal ones under all.
    one_key = F.when(first_both == 0, F.col("key") == first_u).otherwise(F.col("key") < F.col("key").bitwiseXOR(first_both))
    once = F.when(F.col("segment") == 0, one_key).otherwise(F.bit_count(first_both) > 2)
    # Spark takes both sides to be as small as the fingerprints' file, though each holds 34 or more rows
    # a fingerprint: without the hint it would broadcast one through the driver.
    return a.join(b.hint("merge"), ["segment", "key"]).where(near & once).select("u", "v")


def near_duplicate_groups(fingerprints: DataFrame, doc_id: str = "doc_id", max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(fp, root, component_id): for every fingerprint the smallest fingerprint and the smallest doc_id that it reaches over links.

    Documents with equal fingerprints are one node, so copies cost one row.
    Only ``root`` tells groups apart: a doc_id may be missing or used twice.
    """
    nodes = save(fingerprints.groupBy("fp").agg(F.min(doc_id).alias("least_id")), "fingerprints")
    roots = connected_components(near_fingerprints(nodes.select("fp"), max_distance))
    placed = nodes.join(roots, nodes["fp"] == roots["node"], "left").select("fp", "least_id", F.coalesce("root", "fp").alias("root"))
    groups = placed.groupBy("root").agg(F.min("least_id").alias("component_id"))
    return placed.join(groups, "root").select("fp", "root", "component_id")


def simhash_dedup(documents: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle: int = 4, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest doc_id.

    Documents without a word share fingerprint zero and so are one group.  If
    a group has no doc_id at all, or its smallest one occurs in several rows,
    exactly one of those rows stays.  Columns stay as they came.
    """
    names = documents.columns
    marked = save(documents.select(F.struct(*documents.columns).alias("doc"), simhash(text, shingle).alias("fp")), "marked")
    best = near_duplicate_groups(marked.select("fp", F.col(f"doc.{doc_id}").alias("doc_id")), "doc_id", max_distance)
    # The winning row of each group: rows of other ids are dropped before texts move.
    key = F.col(f"doc.{doc_id}")
    members = marked.join(best, "fp").where(key.eqNullSafe(F.col("component_id")))
    kept = members.groupBy("root").agg(F.max_by("doc", F.xxhash64("doc")).alias("doc"))
    return kept.select(*(F.col("doc")[name].alias(name) for name in names))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    marked = save(documents.select("doc_id", simhash("text").alias("fp")), "document-fingerprints")
    groups = near_duplicate_groups(marked)
    return marked.join(groups, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
