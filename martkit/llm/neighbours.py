"""Approximate nearest neighbours with a forest of hash prefixes.

Every vector has one long bit string per tree: the sides of random planes it
lies on.  Each tree is a sorted array of these strings, so the rows that share a
prefix with a query lie side by side.  A search descends to the longest matches
in all trees and then shortens the prefix in all of them together until it has
met enough rows; those are ranked by their exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TREES = 48
BITS = 24
HITS_PER_ROW = 0.8  # rows met in all trees together, as a share of the rows searched
ROWS_PER_NEIGHBOUR = 10  # rows met at least, for each neighbour wanted
ROWS_PER_BLOCK = 4096
QUERIES_PER_BLOCK = 2048


def hash_planes(dimensions: int, trees: int = TREES, seed: int = 7) -> np.ndarray:
    """The same random planes for every task."""
    return np.random.default_rng(seed).standard_normal((dimensions, trees * BITS))


def hash_strings(vectors: np.ndarray, trees: int = TREES) -> np.ndarray:
    """One bit string per tree (rows) and vector (columns), as an integer whose first bit is the highest."""
    sides = (vectors @ hash_planes(vectors.shape[1], trees) > 0).reshape(len(vectors), trees, BITS)
    return (sides @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))).T


class PrefixForest:
    """Sorted hash strings per tree over a block of vectors."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES):
        self.vectors, self.trees = vectors, trees
        self.norms = np.sqrt(np.square(vectors).sum(axis=1))
        strings = hash_strings(vectors, trees)
        self.order = strings.argsort(axis=1, kind="stable")
        self.sorted = np.take_along_axis(strings, self.order, axis=1)

    def candidates(self, queries: np.ndarray, own: np.ndarray, hits: float, least: int) -> Iterable[np.ndarray]:
        """Rows met by each query once the common prefix is short enough for `hits` hits and `least` rows.

        `own` counts the rows of the block that are the query itself: they match
        in every tree, but don't count.
        """
        strings = hash_strings(queries, self.trees)
        free = np.arange(BITS + 1)  # bits left open, from the whole string to no bit at all
        low = strings[:, :, None] >> free << free
        first = np.stack([np.searchsorted(s, q) for s, q in zip(self.sorted, low)])
        last = np.stack([np.searchsorted(s, q) for s, q in zip(self.sorted, low + (1 << free))])
        others = len(self.vectors) - own
        enough = np.minimum(hits, others * self.trees)
        level = ((last - first).sum(axis=0) - (own * self.trees)[:, None] >= enough[:, None]).argmax(axis=1)
        for i, x in enumerate(level):
            met = np.zeros(len(self.vectors), bool)
            while True:
                for tree in range(self.trees):
                    met[self.order[tree, first[tree, i, x] : last[tree, i, x]]] = True
                if x == BITS or met.sum() - own[i] >= min(least, others[i]):
                    break
                x += 1
            yield np.flatnonzero(met)


def nearest_in_block(rows: pa.Table, queries: pa.Table, k: int, hits_per_row: float) -> pa.Table:
    """The k nearest rows found for every query in one block of rows; a row is never its own neighbour."""
    ids, query_ids = rows["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    if len(ids) and len(query_ids):
        vectors, wanted = (np.stack(t["vector"].to_numpy()).astype(np.float64) for t in (rows, queries))
        forest = PrefixForest(vectors)
        own = np.array([np.count_nonzero(ids == query_id) for query_id in query_ids])
        for query_id, query, met in zip(query_ids, wanted, forest.candidates(wanted, own, hits_per_row * len(ids), ROWS_PER_NEIGHBOUR * k)):
            met = met[ids[met] != query_id]
            # Row-wise sums give equal vectors equal scores, so ties stay ties.
            scores = (vectors[met] * query).sum(axis=1) / (forest.norms[met] * np.sqrt(np.square(query).sum()))
            best = np.lexsort((ids[met], -scores))[:k]
            found.append((np.full(len(best), query_id), ids[met][best], scores[best]))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.array([], np.int64)] * 2 + [np.array([])]
    return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()), "score": pa.array(columns[2], pa.float64())})


def usable(vector: Column) -> Column:
    """True for vectors with a direction: no missing or non-finite component, and not all zero."""
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~broken & F.exists(vector, lambda x: x != 0)


def _one_of(blocks: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")


def _each_of(blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, hits_per_row: float = HITS_PER_ROW) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k nearest rows found, by cosine; ties go to the smaller id.

    ``vectors`` has vec_id (long) and vector (array).  Rows without an id or a
    usable vector take no part; vectors meet only those of their own length; an
    id that occurs in several rows is listed once.  Rows are dealt into blocks of
    a few thousand, each with a forest of its own, and blocks of queries visit
    every block of rows.  So memory is bounded and a very common vector is spread
    over all blocks.  Vectors without any structure, the hardest case, need
    `hits_per_row` of about 0.6 for a recall above 0.9; clustered ones far less.
    An empty table gives an empty result.
    """
    vectors = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("vector"))).withColumn("size", F.size("vector"))
    queries = vectors.where(is_query)
    n_rows, n_queries = vectors.count(), queries.count()
    row_blocks, query_blocks = 1 + n_rows // ROWS_PER_BLOCK, 1 + n_queries // QUERIES_PER_BLOCK
    rows = vectors.withColumn("rows", _one_of(row_blocks)).withColumn("queries", _each_of(query_blocks))
    asked = queries.withColumn("rows", _each_of(row_blocks)).withColumn("queries", _one_of(query_blocks))
    keys = ["size", "rows", "queries"]
    near = rows.groupBy(keys).cogroup(asked.groupBy(keys)).applyInArrow(
        lambda left, right: nearest_in_block(left, right, k, hits_per_row), "query_id bigint, vec_id bigint, score double"
    )
    near = near.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five nearest vectors of every fiftieth embedding, searched among all."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", F.col("embedding").alias("vector"))
    return nearest_neighbours(vectors, F.col("vec_id") % 50 == 0)
