"""Ranked search for words, with the terms split among owners that queries visit one after another.

Documents are cut into blocks of a few thousand.  Every block keeps, for each
term that is asked for, the documents holding it.  Queries travel in bundles:
a bundle visits the owners of the terms in turn and carries along, for every
query, the documents met so far with their scores; each owner adds what its own
terms contribute.  After the last owner the best documents of each block are
left, and from these the best of all are taken.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from martkit.llm.common import plain_words, save, slices, text_udf

OWNERS = 4
DOCUMENTS_PER_BLOCK = 8192
QUERIES_PER_BUNDLE = 64
MAX_TERMS_IN_TASKS = 1_000_000  # beyond, tasks list every term and a join picks the wanted ones
LENGTH_PCT = 75  # how much of a term's damping depends on the document's length

POSTINGS = "block bigint, term string, n_docs bigint, n_terms bigint, documents binary, counts binary"
BUNDLES = "block bigint, bundle int, doc_ids binary, lengths binary, scores array<struct<item_id: bigint, documents: binary, scores: binary>>"

_terms = text_udf(lambda texts: pa.array([[w.decode() for w in plain_words(t)] for t in texts], pa.list_(pa.string())), ArrayType(StringType()))


def query_terms(items: DataFrame) -> DataFrame:
    """(item_id, term, times): how often each query holds a term."""
    words = items.select(F.col("item_id").cast("bigint"), F.explode(_terms("text")).alias("term"))
    return words.groupBy("item_id", "term").agg(F.count("*").alias("times"))


class Block:
    """Postings of up to a few thousand documents, for the wanted terms or for all."""

    def __init__(self, number: int):
        self.number = number
        self.ids: list[int] = []
        self.lengths: list[int] = []
        self.postings: dict[bytes, list[int]] = defaultdict(list)

    def add(self, doc_id: int, words: list[bytes], wanted: frozenset[bytes] | None) -> None:
        for word in words if wanted is None else filter(wanted.__contains__, words):
            self.postings[word].append(len(self.ids))
        self.ids.append(doc_id)
        self.lengths.append(len(words))

    def rows(self) -> pa.RecordBatch:
        """One row per term, and one without a term for the block itself: document ids and lengths."""
        lengths = np.array(self.lengths, np.int64)
        out = [(None, np.count_nonzero(lengths), lengths.sum(), np.array(self.ids, np.int64).tobytes(), lengths.tobytes())]
        for term, places in self.postings.items():
            documents, counts = np.unique(np.array(places, np.int32), return_counts=True)
            out.append((term.decode(), len(documents), len(places), documents.tobytes(), counts.astype(np.int32).tobytes()))
        types = [pa.string(), pa.int64(), pa.int64(), pa.binary(), pa.binary()]
        columns = [pa.array([self.number] * len(out), pa.int64()), *map(pa.array, zip(*out), types)]
        return pa.RecordBatch.from_arrays(columns, ["block", "term", "n_docs", "n_terms", "documents", "counts"])


def index_documents(documents: DataFrame, wanted: frozenset[bytes] | None) -> DataFrame:
    """Postings of every block of documents; ``documents`` has doc_id and text."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = Block(TaskContext.get().partitionId() << 32)
        for batch in batches:
            ids = iter(batch.column(0).to_pylist())
            for run in slices(batch.column(1)):
                for text in run.to_pylist():
                    block.add(next(ids), plain_words(text), wanted)
                    if len(block.ids) == DOCUMENTS_PER_BLOCK:
                        yield block.rows()
                        block = Block(block.number + 1)
        if block.ids:
            yield block.rows()

    return documents.select(F.col("doc_id").cast("bigint"), "text").where("doc_id is not null").mapInArrow(index, POSTINGS)


def add_owner_scores(bundle: pa.Table, postings: pa.Table, n_docs: int, n_terms: int) -> pa.Table:
    """The bundle after one owner has added its terms' scores for one block, in 64-bit integers."""
    if not postings.num_rows or not bundle.num_rows:
        return bundle
    (row,) = bundle.to_pylist()
    lengths = np.frombuffer(row["lengths"], np.int64)
    damping = 100 - LENGTH_PCT + LENGTH_PCT * lengths * n_docs // n_terms
    totals = defaultdict(lambda: np.zeros(len(lengths), np.int64))
    for item in row["scores"]:
        totals[item["item_id"]][np.frombuffer(item["documents"], np.int32)] = np.frombuffer(item["scores"], np.int64)
    for documents, counts, asked in zip(*(postings[c].to_pylist() for c in ("documents", "counts", "asked"))):
        documents, counts = np.frombuffer(documents, np.int32), np.frombuffer(counts, np.int32).astype(np.int64)
        gain = 1_000_000_000 * counts // (1000 * counts + 8 * damping[documents])
        for item in asked:
            totals[item["item_id"]][documents] += item["weight"] * gain
    row["scores"] = [
        {"item_id": item_id, "documents": met.astype(np.int32).tobytes(), "scores": scores[met].tobytes()}
        for item_id, scores in totals.items()
        for met in [np.flatnonzero(scores)]
    ]
    return pa.Table.from_pylist([row], bundle.schema)


def best_of_blocks(bundles: DataFrame, k: int) -> DataFrame:
    """(item_id, doc_id, score): the k best documents of every block for each query."""

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in map(lambda i: batch.slice(i, 1).to_pylist()[0], range(len(batch))):
                ids = np.frombuffer(row["doc_ids"], np.int64)
                for item in row["scores"]:
                    found = ids[np.frombuffer(item["documents"], np.int32)]
                    scores = np.frombuffer(item["scores"], np.int64)
                    best = np.lexsort((found, -scores))[:k]
                    columns = [pa.array(repeat(item["item_id"], len(best)), pa.int64()), pa.array(found[best]), pa.array(scores[best])]
                    yield pa.RecordBatch.from_arrays(columns, ["item_id", "doc_id", "score"])

    return bundles.mapInArrow(select, "item_id bigint, doc_id bigint, score bigint")


def ranked_search(documents: DataFrame, items: DataFrame, k: int = 10, owners: int = OWNERS) -> DataFrame:
    """(item_id, rank, doc_id, score): each query's k best documents with a score above 0, ties to the smaller id.

    ``documents`` has doc_id and text, ``items`` item_id and text; other columns
    are ignored.  A rare term weighs more, further occurrences in a document add
    less and less, and long documents are damped; a term that a query holds twice
    counts twice.  Missing and empty texts match nothing.  Documents without an id
    are left out altogether; a repeated document row is found once per row.  Items
    without an id are left out, and rows with the same item_id form one query.
    Without matches the result is empty.

    A task holds one block for one bundle of queries, whatever the number of
    documents or queries, and a very common term is spread over all blocks.
    """
    asked = save(query_terms(items.where("item_id is not null")), "query-terms")
    terms = asked.select("term").distinct()
    few = terms.limit(MAX_TERMS_IN_TASKS + 1).count() <= MAX_TERMS_IN_TASKS
    wanted = frozenset(row.term.encode() for row in terms.toLocalIterator()) if few else None
    postings = save(index_documents(documents, wanted), "postings")
    blocks, postings = postings.where("term is null"), postings.where("term is not null")
    size = blocks.agg(F.sum("n_docs").alias("docs"), F.sum("n_terms").alias("terms")).first()
    n_docs, n_terms = size.docs or 0, size.terms or 1

    held = postings.groupBy("term").agg(F.sum("n_docs").alias("df"))
    weight = F.floor(1000 * F.log((2.0 * n_docs + 2) / (2 * F.col("df") + 1)))
    n_bundles = 1 + asked.agg(F.count_distinct("item_id")).first()[0] // QUERIES_PER_BUNDLE
    weighted = asked.join(held, "term").withColumn("bundle", F.pmod(F.xxhash64("item_id"), F.lit(n_bundles)).cast("int"))
    # One row per term and bundle: its list holds at most the bundle's queries.
    weighted = save(weighted.groupBy("term", "bundle").agg(F.collect_list(F.struct("item_id", (weight * F.col("times")).alias("weight"))).alias("asked")), "term-weights")
    routed = postings.join(weighted, "term").withColumn("owner", F.pmod(F.xxhash64("term"), F.lit(owners)))

    bundles = blocks.select(
        "block",
        F.explode(F.sequence(F.lit(0), F.lit(n_bundles - 1))).alias("bundle"),
        F.col("documents").alias("doc_ids"),
        F.col("counts").alias("lengths"),
        F.expr("cast(array() as array<struct<item_id: bigint, documents: binary, scores: binary>>)").alias("scores"),
    )
    for owner in range(owners):
        own = routed.where(F.col("owner") == owner).select(
            F.col("block").alias("at_block"), F.col("bundle").alias("for_bundle"), "documents", "counts", "asked"
        )
        bundles = bundles.groupBy("block", "bundle").cogroup(own.groupBy("at_block", "for_bundle")).applyInArrow(
            lambda bundle, postings: add_owner_scores(bundle, postings, n_docs, n_terms), BUNDLES
        )
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = best_of_blocks(bundles, k).where("score > 0").withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that best match each benchmark item."""
    return ranked_search(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
