"""Exact removal of passages that occur more than once, in one text or across texts.

A byte goes if it lies in a string of `length` bytes that also starts elsewhere.
Every such string has an anchor: the 32 bytes in it with the least hash, the last
of them on a tie.  Equal strings have equal anchors, so only runs of strings that
share an anchor need to be compared, and most texts need no comparison at all.
A run that occurs twice as a whole is repeated throughout; what is left are the
runs at the edges of repeated passages.  Their strings are compared in suffix arrays,
one for the runs of some anchors; an anchor with too many runs for one task has its
strings dealt out by hash instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from martkit.llm.common import save, text_bytes, text_udf
from martkit.llm.suffix_order import suffix_order

LENGTH = 400
ANCHOR = 32
BLOCK = 1 << 20  # bytes of one text looked at together
BYTES = 8  # bytes of a block, the symbol of the suffix arrays
RUNS_TOGETHER = 4000  # runs with one anchor that are compared in one task

RUN = StructType([StructField("anchor", LongType()), StructField("content", LongType()), StructField("start", IntegerType()), StructField("end", IntegerType())])
SPAN = StructType([StructField("start", IntegerType()), StructField("end", IntegerType())])


def _mix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    h = left * np.uint64(0xBF58476D1CE4E5B9)
    h += right * np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(29)
    return h


def window_hashes(data: bytes, length: int) -> np.ndarray:
    """A 64-bit hash of the `length` bytes at every start, built from halves, quarters and so on."""
    level = np.frombuffer(data, np.uint8).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(0x1234567)
    total, done, size = None, 0, 1
    n = len(data) - length + 1
    while True:
        if length & size:
            part = level[done : done + n]
            total = part if total is None else _mix(total, part)
            done += size
        size *= 2
        if size > length:
            return total
        level = _mix(level[: -size // 2], level[size // 2 :])


def anchored_runs(data: bytes, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring strings with the same anchor: first start, last start, hash of the anchor."""
    hashes = window_hashes(data, ANCHOR)
    places = np.arange(len(hashes), dtype=np.uint64)
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | (np.uint64(0xFFFFFFFF) - places)
    width, size = length - ANCHOR + 1, 1
    while 2 * size <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    least = np.minimum(least[: len(least) - (width - size)], least[width - size :])
    anchors = (np.uint64(0xFFFFFFFF) - (least & np.uint64(0xFFFFFFFF))).astype(np.int64)
    first = np.flatnonzero(np.diff(anchors, prepend=-1))
    return first, np.append(first[1:], len(anchors)) - 1, hashes[anchors[first]].view(np.int64)


def text_runs(text: str | None, length: int = LENGTH) -> list[tuple[int, int, int, int]]:
    """(anchor, content, start, end) of every run of a text; content is a hash of all bytes the run covers."""
    data, runs = text_bytes(text), []
    for at in range(0, len(data) - length + 1, BLOCK):
        block = data[at : at + BLOCK + length - 1]
        for first, last, anchor in zip(*map(np.ndarray.tolist, anchored_runs(block, length))):
            content = xxhash.xxh3_64_intdigest(block[first : last + length]) - (1 << 63)
            runs.append((anchor, content, at + first, at + last + 1))
    return runs


def _packed_runs(texts: list[str | None], length: int) -> pa.Array:
    rows = [text_runs(text, length) for text in texts]
    columns = list(zip(*(run for runs in rows for run in runs))) or [()] * 4
    types = [pa.int64(), pa.int64(), pa.int32(), pa.int32()]
    values = pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], RUN.names)
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, rows)]), pa.int32()), values)


def _starts(pieces: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run, place in the run and place in the joined pieces of every string of `length` bytes."""
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    counts = sizes - length + 1
    run = np.repeat(np.arange(len(pieces)), counts)
    place = np.arange(len(run)) - np.repeat(np.cumsum(counts) - counts, counts)
    return run, place, (np.cumsum(sizes) - sizes)[run] + place


def _common_blocks(blocks: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """How many blocks, up to `most`, each suffix shares with the one before it in the order."""
    shared = np.zeros(len(order), np.int64)
    alike = np.arange(1, len(order))
    for depth in range(most):
        left, right = order[alike - 1] + depth, order[alike] + depth
        alike = alike[np.maximum(left, right) < len(blocks)]
        alike = alike[blocks[order[alike - 1] + depth] == blocks[order[alike] + depth]]
        shared[alike] += 1
    return shared


def repeated_starts(anchors: np.ndarray, pieces: list[bytes], length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run and place in the run of every string in the given runs, and whether another one here equals it.

    Pieces are cut into blocks of eight bytes, counted from their anchor, so
    equal strings are cut alike.  In a suffix array of the blocks, strings with
    equal blocks are neighbours; the bytes around the blocks decide the rest.
    """
    data = b"".join(pieces)
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    begins = np.cumsum(sizes) - sizes
    hashes = window_hashes(data, ANCHOR).view(np.int64)
    owner = np.repeat(np.arange(len(pieces)), sizes)[: len(hashes)]
    hits = np.flatnonzero(hashes == anchors[owner])
    hits = hits[hits - begins[owner[hits]] <= length - ANCHOR]
    shift = np.zeros(len(pieces), np.int64)
    shift[owner[hits]] = (hits - begins[owner[hits]]) % BYTES  # the last hit in the first string is its anchor
    del hashes, owner

    eight = np.frombuffer(data, np.uint8).astype(np.uint64)
    for width in (1, 2, 4):
        eight = eight[:-width] | (eight[width:] << np.uint64(8 * width))
    counts = (sizes - shift) // BYTES
    firsts = np.cumsum(counts) - counts
    at = np.repeat(begins + shift - BYTES * firsts, counts) + BYTES * np.arange(counts.sum())
    blocks = np.unique(eight[at], return_inverse=True)[1]
    order = suffix_order(blocks)
    shared = _common_blocks(blocks, order, length // BYTES)
    same_all, same_but_one = np.empty_like(order), np.empty_like(order)
    same_all[order] = np.cumsum(shared < length // BYTES)
    same_but_one[order] = np.cumsum(shared < length // BYTES - 1)

    run, place, start = _starts(pieces, length)
    head = (shift[run] - place) % BYTES  # bytes before the first whole block
    block = firsts[run] + (place + head - shift[run]) // BYTES
    inner = np.where(head > length % BYTES, same_but_one[block], same_all[block]) * BYTES + head
    keys = (inner, eight[start], eight[start + length - BYTES])
    ranked = np.lexsort(keys)
    equal = np.logical_and.reduce([key[ranked[1:]] == key[ranked[:-1]] for key in keys])
    again = np.zeros(len(run), bool)
    again[ranked[1:]] = equal
    again[ranked[:-1]] |= equal
    return run, place, again


def _intervals(run: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring places of a run as (run, first, last + 1)."""
    breaks = np.flatnonzero((np.diff(run, prepend=-1) != 0) | (np.diff(place, prepend=-1) != 1))
    ends = np.append(breaks[1:], len(run)) - 1
    return (run[breaks], place[breaks], place[ends] + 1) if len(run) else (run, place, place)


def _strings_compared(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Spans of repeated starts among runs that come sorted by anchor; the runs of an anchor are compared together."""

    def compared(rows: pa.Table) -> pa.RecordBatch:
        run, place, again = repeated_starts(rows["anchor"].to_numpy(), rows["piece"].to_pylist(), length)
        which, first, end = _intervals(run[again], place[again])
        text_no, start = rows["text_no"].to_numpy()[which], rows["start"].to_numpy()[which]
        columns = [pa.array(text_no, pa.int64()), pa.array(start + first, pa.int32()), pa.array(start + end, pa.int32())]
        return pa.RecordBatch.from_arrays(columns, ["text_no", "start", "end"])

    held = None
    for batch in (whole.slice(at, 1000) for whole in batches for at in range(0, whole.num_rows, 1000)):
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([held, rows]) if held is not None else rows
        anchors = rows["anchor"].to_numpy()
        last = int(np.argmax(anchors == anchors[-1])) if len(anchors) else 0
        if last:
            yield compared(rows.slice(0, last))
        held = rows.slice(last)
    if held is not None and held.num_rows:
        yield compared(held)


def _strings_listed(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """One row per string of the given runs, for anchors with too many runs to compare in one task."""
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            pieces = part["piece"].to_pylist()
            run, place, start_at = _starts(pieces, length)
            hashes = _mix(window_hashes(b"".join(pieces), length)[start_at], part["anchor"].to_numpy().view(np.uint64)[run])
            anchor, text_no, start = (part[name].to_numpy()[run] for name in ("anchor", "text_no", "start"))
            columns = [pa.array(anchor), pa.array(hashes.view(np.int64)), pa.array(text_no), pa.array(start + place, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, ["anchor", "string", "text_no", "start"])


def _merged(spans: pa.Array, length: int) -> pa.Array:
    """Spans of removed bytes per text from spans of repeated starts."""
    result = []
    for starts in spans.to_pylist():
        merged: list[dict[str, int]] = []
        for span in sorted(starts, key=lambda s: s["start"]):
            end = span["end"] - 1 + length
            if merged and span["start"] <= merged[-1]["end"]:
                merged[-1]["end"] = max(end, merged[-1]["end"])
            else:
                merged.append({"start": span["start"], "end": end})
        result.append(merged)
    return pa.array(result, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))


def text_key(text: str) -> Column:
    """SHA-256 of a text's bytes as hex; a missing text is empty."""
    return F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256)


def repeated_spans(documents: DataFrame, text: str = "text", length: int = LENGTH) -> DataFrame:
    """(key, spans): for every text with repeated passages, the bytes to remove.

    Copies of a whole text are one text here; all of it goes if it is long
    enough.  Texts shorter than `length` bytes never lose anything.
    """
    if length < 2 * ANCHOR:
        raise ValueError(f"passages of under {2 * ANCHOR} bytes can't be anchored")
    runs_of = text_udf(lambda texts: _packed_runs(texts, length), ArrayType(RUN))
    scanned = documents.select(text_key(text).alias("key"), runs_of(text).alias("runs"))
    scanned = save(scanned.where(F.size("runs") > 0), "text-runs")
    texts = scanned.groupBy("key").agg(F.count("*").alias("copies"), F.first("runs").alias("runs"))
    texts = save(texts.withColumn("text_no", F.monotonically_increasing_id()), "texts")

    # Runs whose anchor occurs elsewhere; nothing else can hold a repeated string.
    runs = texts.select("text_no", F.explode("runs").alias("run")).select("text_no", "run.*")
    shared = runs.groupBy("anchor").count().where("count > 1").select("anchor")
    runs = save(runs.join(shared, "anchor"), "shared-runs")
    place = F.struct("text_no", "start", "end")
    contents = save(runs.groupBy("anchor", "content").agg(F.count("*").alias("times"), F.min(place).alias("place")), "run-contents")
    whole = runs.join(contents.where("times > 1").select("anchor", "content"), ["anchor", "content"]).select("text_no", "start", "end")

    # One run of each content stands for all in the comparison of strings.
    kinds = contents.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    edges = contents.join(kinds, "anchor").select("anchor", "kinds", "place.*")
    wanted = edges.groupBy("text_no").agg(F.collect_list(F.struct("anchor", "kinds", "start", "end")).alias("edges"))
    wanted = wanted.join(texts.select("text_no", "key"), "text_no")
    keyed = documents.select(text_key(text).alias("key"), F.col(text).cast("binary").alias("data")).dropDuplicates(["key"])
    piece = F.substring("data", F.col("edge.start") + 1, F.col("edge.end") - F.col("edge.start") + (length - 1))
    pieces = keyed.join(wanted, "key").select("data", "text_no", F.explode("edges").alias("edge"))
    pieces = save(pieces.select("edge.anchor", "edge.kinds", "text_no", "edge.start", piece.alias("piece")), "edge-runs")
    few = pieces.where(F.col("kinds") <= RUNS_TOGETHER).drop("kinds").repartition("anchor").sortWithinPartitions("anchor")
    many = pieces.where(F.col("kinds") > RUNS_TOGETHER).drop("kinds")
    compared = few.mapInArrow(lambda batches: _strings_compared(batches, length), "text_no bigint, start int, end int")
    listed = many.mapInArrow(lambda batches: _strings_listed(batches, length), "anchor bigint, string bigint, text_no bigint, start int")
    again = listed.groupBy("anchor", "string").count().where("count > 1").select("anchor", "string")
    listed = listed.join(again, ["anchor", "string"]).select("text_no", "start", (F.col("start") + 1).alias("end"))

    found = whole.unionByName(compared).unionByName(listed).groupBy("text_no").agg(F.collect_list(F.struct("start", "end")).alias("starts"))

    @F.arrow_udf(ArrayType(SPAN))
    def merged(starts: pa.Array) -> pa.Array:
        return _merged(starts, length)

    found = found.select("text_no", merged("starts").alias("spans"))
    last = F.element_at("runs", -1)["end"] + F.lit(length - 1)
    everything = F.array(F.struct(F.lit(0).alias("start"), last.cast("int").alias("end")))
    copied = texts.where("copies > 1").select("key", everything.alias("spans"))
    return copied.unionByName(texts.where("copies = 1").select("key", "text_no").join(found, "text_no").select("key", "spans"))


def remove_repeated_passages(documents: DataFrame, text: str = "text", length: int = LENGTH) -> DataFrame:
    """(doc, kept, removed): each row as a struct, the bytes that remain of its text, and the spans that went (NULL if none).

    A missing text counts as empty; every row is judged on the texts as they came in.
    """
    spans = save(repeated_spans(documents, text, length), "repeated-spans").withColumnRenamed("spans", "removed")
    marked = documents.select(F.struct("*").alias("doc"), text_key(text).alias("key")).join(spans, "key", "left")
    data = F.coalesce(F.col("doc")[text], F.lit("")).cast("binary")

    def keep(state: Column, span: Column) -> Column:
        between = F.substring(data, state["at"] + 1, span["start"] - state["at"])
        return F.struct(span["end"].alias("at"), F.concat(state["kept"], between).alias("kept"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").cast("binary").alias("kept"))
    rest = F.aggregate("removed", start, keep, lambda s: F.concat(s["kept"], F.substring(data, s["at"] + 1, F.lit(2147483647))))
    return marked.select("doc", F.when(F.col("removed").isNull(), data).otherwise(rest).alias("kept"), "removed")


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of every document, what its repeated passages take, and a digest of the rest."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    cut = remove_repeated_passages(documents)
    n_removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    n_spans = F.when(F.col("removed").isNull(), 0).otherwise(F.size("removed"))
    return cut.select(
        "doc.doc_id",
        F.coalesce(F.octet_length("doc.text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        F.coalesce(n_removed, F.lit(0).cast("bigint")).alias("n_removed"),
        n_spans.cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
