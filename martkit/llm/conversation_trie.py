"""Prefix trie of conversations, with totals of every subtree.

A node is a distinct sequence of first turns.  Totals climb the trie by
time-forward processing: the nodes of a shard are sorted by reverse level, and
each sends its totals to its parent through a priority queue that spills to disk.
Shards are whole subtrees of few conversations; the totals of their roots are
summed by parent and processed with the next, much smaller layer of shards.
"""

from __future__ import annotations

import hashlib
import struct
import tempfile
from collections.abc import Iterator
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.llm.common import save
from martkit.operators.keys import dense_ordinal

SHARD_CONVERSATIONS = 10_000  # nodes shared by more conversations go to a later layer
SHARD_LEVELS = 100_000  # a longer conversation is cut into several shards
QUEUE_MESSAGES = 1_000_000  # messages a task holds in memory
ID = ["a", "b"]  # a node's identity: 128 bits that stand for its sequence of turns
NO_MEMBERS = hashlib.sha256().hexdigest()
TOTALS = "conv_id bigint, depth bigint, a bigint, b bigint, up_a bigint, up_b bigint, n_convs bigint, top boolean, n_children bigint, n_leaves bigint, saved_tokens bigint"


def number_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, depth, role, text): every conversation's turns numbered from 1 by ``turn``, missing ones first.

    Turns with the same number are ordered by role and text.  Missing roles and
    texts are empty, repeated rows stay, and rows without a conv_id are left out.
    """
    turns = conversations.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    # The start of a text nearly always decides; sort keys stay short.
    keyed = turns.withColumns({"start": F.substring("text", 1, 100), "rest": F.xxhash64("text")})
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("start"), F.col("rest")]
    return dense_ordinal(keyed, order, "depth", ["conv_id"]).select("conv_id", "depth", "role", "text")


def _paths(turns: DataFrame, members: DataFrame) -> DataFrame:
    """One row per conversation and node on its path: the node's identity, its parent's, and the size of its last text.

    A turn's mark depends on its place, so the marks of a sequence may be
    combined in any order; long conversations are combined in spans.
    """
    marks = {name: F.xxhash64(F.lit(name), "depth", "role", "text") for name in ID}
    spans = save(turns.select("conv_id", "depth", F.length("text").cast("bigint").alias("size"), *(m.alias(n) for n, m in marks.items())), "turn-marks")
    spans = spans.withColumn("span", F.floor(F.col("depth") / SHARD_LEVELS))
    inside = Window.partitionBy("conv_id", "span").orderBy("depth")
    earlier = Window.partitionBy("conv_id").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    before = spans.groupBy("conv_id", "span").agg(*(F.bit_xor(n).alias(n) for n in ID)).select(
        "conv_id", "span", *(F.coalesce(F.bit_xor(n).over(earlier), F.lit(0)).alias(f"before_{n}") for n in ID)
    )
    found = spans.select("*", *(F.bit_xor(n).over(inside).alias(f"in_{n}") for n in ID)).join(before, ["conv_id", "span"])
    node = {n: F.col(f"in_{n}").bitwiseXOR(F.col(f"before_{n}")) for n in ID}
    turn_nodes = found.select("conv_id", "depth", *(c.alias(n) for n, c in node.items()), *(c.bitwiseXOR(F.col(n)).alias(f"up_{n}") for n, c in node.items()), "size")
    zero, none = F.lit(0).cast("bigint"), F.lit(None).cast("bigint")
    roots = members.select("conv_id", zero.alias("depth"), *(zero.alias(n) for n in ID), *(none.alias(f"up_{n}") for n in ID), zero.alias("size"))
    return save(turn_nodes.unionByName(roots), "trie-paths")


def _layer(n_convs: Column, shard_conversations: int) -> Column:
    """Shards are processed by ascending layer; towards the root it never falls."""
    shared = F.floor(F.log(F.greatest(n_convs, F.lit(1))) / F.log(F.lit(float(shard_conversations))))
    return (shared - 64 * F.floor(F.col("depth") / SHARD_LEVELS)).cast("bigint")


def _nodes(paths: DataFrame, shard_conversations: int) -> DataFrame:
    """One row per node with its smallest conversation, its layer and the root of its shard."""
    nodes = save(
        paths.groupBy("depth", *ID).agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), *(F.first(c).alias(c) for c in ("up_a", "up_b", "size"))
        ),
        "trie-nodes",
    )
    popular = nodes.where(F.col("n_convs") >= shard_conversations).select("depth", *ID, "n_convs")
    placed = paths.join(popular, ["depth", *ID], "left")
    placed = placed.withColumn("layer", _layer(F.coalesce("n_convs", F.lit(1)), shard_conversations))
    shards = placed.groupBy("conv_id", "layer").agg(F.min(F.struct("depth", *ID)).alias("shard"))
    layered = nodes.withColumn("layer", _layer(F.when(F.col("n_convs") >= shard_conversations, F.col("n_convs")).otherwise(1), shard_conversations))
    return save(layered.join(shards, ["conv_id", "layer"]), "trie-shards")


class SpillingQueue:
    """Messages in ascending order; all but the newest are kept in sorted files.

    The files have no name and vanish with the task, which starts over if it is lost.
    """

    RECORD = struct.Struct("5q")

    def __init__(self, limit: int = QUEUE_MESSAGES):
        self.limit = limit
        self.recent: list[tuple] = []
        self.files: list[tuple] = []

    def push(self, message: tuple) -> None:
        heappush(self.recent, message)
        if len(self.recent) > self.limit:
            file = tempfile.TemporaryFile()
            file.writelines(self.RECORD.pack(*m) for m in sorted(self.recent))
            file.seek(0)
            self.recent = []
            self._next_of(len(self.files), file)

    def _next_of(self, number: int, file) -> None:
        record = file.read(self.RECORD.size)
        if record:
            heappush(self.files, (self.RECORD.unpack(record), number, file))
        else:
            file.close()

    def take(self, receiver: tuple) -> Iterator[tuple]:
        """Remove and give the messages to one receiver; the queue must hold none for earlier ones."""
        n = len(receiver)
        while self.recent and self.recent[0][:n] == receiver:
            yield heappop(self.recent)[n:]
        while self.files and self.files[0][0][:n] == receiver:
            message, number, file = heappop(self.files)
            self._next_of(number, file)
            yield message[n:]


def send_totals_up(batches: Iterator[pa.RecordBatch], queue_messages: int = QUEUE_MESSAGES) -> Iterator[pa.RecordBatch]:
    """Complete the totals of nodes that come by falling depth, then by identity.

    They bring what other shards sent them; a childless node is one leaf.
    """
    queue = SpillingQueue(queue_messages)
    for batch in batches:
        columns = batch.to_pydict()
        totals: tuple[list, ...] = ([], [], [])
        names = ("depth", *ID, "up_a", "up_b", "top", "n_children", "n_leaves", "saved_tokens")
        for depth, a, b, up_a, up_b, top, children, leaves, saved in zip(*(columns[name] for name in names)):
            for more_leaves, more_saved in queue.take((-depth, a, b)):
                children, leaves, saved = children + 1, leaves + more_leaves, saved + more_saved
            leaves = leaves or 1
            if not top:
                queue.push((1 - depth, up_a, up_b, leaves, saved))
            for column, value in zip(totals, (children, leaves, saved)):
                column.append(value)
        columns.update(zip(names[-3:], totals))
        yield pa.RecordBatch.from_pydict(columns, batch.schema)


def _with_totals(nodes: DataFrame) -> DataFrame:
    """The nodes with children, leaves and saved tokens of their subtrees, layer after layer."""
    done = None
    for (layer,) in nodes.select("layer").distinct().orderBy("layer").collect():
        own = (F.col("n_convs") - 1) * F.col("size")
        shard = nodes.where(F.col("layer") == layer)
        received = {name: F.lit(0).cast("bigint") for name in ("n_children", "n_leaves", "from_below")}
        if done is not None:
            sent = done.where("top").groupBy(F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(
                F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("from_below")
            )
            shard, received = shard.join(sent, ID, "left"), {name: F.coalesce(name, F.lit(0)) for name in received}
        rows = shard.select(
            "conv_id", "depth", *ID, "up_a", "up_b", "n_convs", (F.col("depth") == F.col("shard.depth")).alias("top"),
            received["n_children"].alias("n_children"), received["n_leaves"].alias("n_leaves"), (own + received["from_below"]).alias("saved_tokens"), "shard",
        )
        ordered = rows.repartition("shard").sortWithinPartitions(F.desc("depth"), *ID).drop("shard")
        finished = save(ordered.mapInArrow(send_totals_up, TOTALS), "trie-totals")
        done = finished if done is None else done.unionByName(finished)
    return done


def _member_digests(paths: DataFrame) -> DataFrame:
    """SHA-256 of the conversations that end at a node: their ids in ascending order, joined by commas.

    Runs of ids are joined in parallel first; one task then hashes a node's runs as they stream by.
    """
    ends = paths.groupBy("conv_id").agg(F.max(F.struct("depth", *ID)).alias("node")).select("conv_id", "node.*")
    ids = F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string"))
    runs = ends.groupBy("depth", *ID, F.shiftright("conv_id", 16).alias("run")).agg(F.array_join(ids, ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, sha = None, None
        for batch in batches:
            out = []
            for *key, ids in zip(*(batch.column(name).to_pylist() for name in ("depth", *ID, "ids"))):
                if key == node:
                    sha.update(b",")
                else:
                    if node:
                        out.append((*node, sha.hexdigest()))
                    node, sha = key, hashlib.sha256()
                sha.update(ids.encode())
            yield _digest_rows(out)
        if node:
            yield _digest_rows([(*node, sha.hexdigest())])

    return runs.repartition("depth", *ID).sortWithinPartitions("depth", *ID, "run").mapInArrow(digest, "depth bigint, a bigint, b bigint, ends_sha256 string")


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 4
    types = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
    return pa.RecordBatch.from_arrays(list(map(pa.array, columns, types)), ["depth", *ID, "ends_sha256"])


def prefix_trie(turns: DataFrame, members: DataFrame | None = None, shard_conversations: int = SHARD_CONVERSATIONS) -> DataFrame:
    """One row per node of the trie over numbered turns (conv_id, depth from 1 without gaps, role, text).

    ``members`` lists all conversations (conv_id), also those without a turn; by
    default those that have one.  A node is named by its smallest conversation
    and its depth; the root has depth 0 and no parent.

    * n_convs: conversations that start with the node's turns
    * n_children, n_leaves: nodes right below, and childless nodes of the subtree
    * saved_tokens: over the subtree, characters that sharing saves: last text times conversations but one
    * ends_sha256: digest of the conversations that end there (that of the empty string if none)

    Without conversations there is no node.
    """
    members = (turns if members is None else members).select("conv_id").distinct()
    paths = _paths(turns, members)
    nodes = _nodes(paths, shard_conversations)
    totals = _with_totals(nodes)
    if totals is None:
        return turns.sparkSession.createDataFrame([], "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string")
    parents = totals.where("n_children > 0").select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))
    named = totals.join(parents, ["up_a", "up_b"], "left").join(_member_digests(paths), ["depth", *ID], "left")
    return named.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(NO_MEMBERS)).alias("ends_sha256"),
    )


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """Trie of a table of turns: conv_id, turn, role and text (see ``number_turns`` and ``prefix_trie``)."""
    return prefix_trie(number_turns(conversations))
