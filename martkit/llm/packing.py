"""Packing of tokenised documents into training sequences of several lengths.

Whole windows are cut from long documents.  What is left, and every short
document, is routed to the smallest context tier that holds it.  Tiers are packed
from the longest down; gaps in a longer window are filled with documents of
shorter tiers, and a document is cut only where none fits.  Full windows have a
power-of-two length and need no padding.  Each task packs the documents it reads,
so nothing is shuffled, and sequences are dealt to step groups of equal size.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType
from tokenizers import Tokenizer

from martkit.llm.common import slices, text_bytes

WINDOW = 2048
TIERS = (2048, 1024, 512, 256)
STEP_TOKENS = 16 * WINDOW
END_OF_DOCUMENT = (1).to_bytes(4, "little")
MAX_KNOWN = 600_000  # words whose ids a worker remembers

PIECE_COLUMNS = ("start", "length", "doc_tokens", "sequence_id", "offset", "window", "step_group")


class WordTokenizer:
    """Token ids of whole texts for a tokenizer that drops white space; remembers words.

    Texts are cut at blanks, which the tokenizer drops anyway.  Words of plain
    Latin letters, digits and signs are lower-cased and cut here by the
    tokenizer's own rule and go straight to its merge model; all other words
    take the tokenizer's full path.
    """

    CUT = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")
    PLAIN = re.compile("[!-~À-ÖØ-öø-ÿ]+").fullmatch

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.merge = self.tokenizer.model.tokenize
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        self.symbols = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}
        self.words: dict[bytes, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def part(self, part: str) -> bytes:
        ids = self.parts.get(part)
        if ids is None:
            tokens = self.merge(part.encode().decode("latin-1").translate(self.symbols))
            ids = self.parts[part] = b"".join(token.id.to_bytes(4, "little") for token in tokens)
        return ids

    def word(self, word: bytes) -> bytes:
        text = word.decode()
        if self.PLAIN(text):
            return b"".join(map(self.part, self.CUT.findall(text.lower())))
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return b"".join(i.to_bytes(4, "little") for i in ids)

    def encode(self, text: str | None) -> bytes:
        """Ids of a text as packed little-endian 32-bit integers; a missing text has none."""
        words, known = text_bytes(text).split(), self.words
        try:
            return b"".join(map(known.__getitem__, words))
        except KeyError:
            if len(known) > MAX_KNOWN:
                known.clear()
                self.parts.clear()
            for word in words:
                if word not in known:
                    known[word] = self.word(word)
            return b"".join(map(known.__getitem__, words))


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


class Packer:
    """Places pieces (length, order, document, start) into windows; keeps what doesn't fill one yet."""

    def __init__(self, tiers: tuple[int, ...] = TIERS, step_tokens: int = STEP_TOKENS):
        self.tiers, self.step_tokens = tiers, step_tokens
        self.waiting: list[tuple] = []  # sorted by length
        self.n_sequences = self.n_added = 0
        self.in_tier: dict[int, int] = defaultdict(int)

    def add(self, document, length: int) -> Iterator[tuple]:
        """Take a document; gives the whole longest windows that it fills alone."""
        start, window = 0, self.tiers[0]
        while length - start >= window:
            yield from self._close([(window, 0, document, start)], window)
            start += window
        if start < length:
            self.n_added += 1
            insort(self.waiting, (length - start, self.n_added, document, start))

    def _close(self, pieces: list[tuple], window: int) -> Iterator[tuple]:
        per_group = max(1, self.step_tokens // window)
        group = self.in_tier[window] // per_group << 16 | window
        self.in_tier[window] += 1
        offset = 0
        for length, _, document, start in pieces:
            yield document, start, length, self.n_sequences, offset, window, group
            offset += length
        self.n_sequences += 1

    def _fill(self, window: int) -> list[tuple]:
        """Pieces for one window, longest first, then the longest that fits each gap; the last may be cut."""
        chosen, gap = [], window
        while gap and self.waiting:
            at = bisect_right(self.waiting, gap, key=lambda piece: piece[0])
            if at:
                chosen.append(self.waiting.pop(at - 1))
            else:
                length, order, document, start = self.waiting.pop(0)
                chosen.append((gap, order, document, start))
                insort(self.waiting, (length - gap, order, document, start + gap))
            gap -= chosen[-1][0]
        return chosen

    def pack(self, last: bool = False) -> Iterator[tuple]:
        """Windows that the waiting pieces fill.

        At the end the rest goes to windows of smaller and smaller powers of
        two, so it needs no padding either.
        """
        left = sum(piece[0] for piece in self.waiting)
        sizes = [*self.tiers, *(1 << k for k in reversed(range(self.tiers[-1].bit_length() - 1)))] if last else self.tiers
        for window in sizes:
            shorter = 0 if window <= self.tiers[-1] else window // 2
            while left >= window and self.waiting[-1][0] > shorter:
                yield from self._close(self._fill(window), window)
                left -= window


def pack_documents(documents: DataFrame, tokenizer_path: str, text: str = "text", doc_id: str = "doc_id", tiers: tuple[int, ...] = TIERS) -> DataFrame:
    """One row per piece of a document: where it starts, its ids, and its place in a sequence.

    ``tokenizer_path`` is a tokenizer file every executor can open.  Every
    document ends with id 1, so an empty or missing text is that id alone; rows
    with the same doc_id are packed each for itself.  ``ids`` holds packed
    little-endian 32-bit integers.  An empty table gives an empty table.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, packer = _tokenizer(tokenizer_path), Packer(tiers)
        first = TaskContext.get().partitionId() << 33

        def rows(placed: Iterator[tuple]) -> pa.RecordBatch:
            out = [
                (doc[0], start, length, len(doc[1]) // 4, first + sequence, offset, window, first + group, doc[1][4 * start : 4 * (start + length)])
                for doc, start, length, sequence, offset, window, group in placed
            ]
            columns = list(zip(*out)) or [()] * 9
            types = [batch_type, *[pa.int64()] * 7, pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", *PIECE_COLUMNS, "ids"])

        batch_type = pa.int64()
        for batch in batches:
            keys, done = batch.column(0), 0
            batch_type = keys.type
            for run in slices(batch.column(1), 4 << 20):
                placed = []
                for key, content in zip(keys.slice(done, len(run)).to_pylist(), run.to_pylist()):
                    ids = tokenizer.encode(content) + END_OF_DOCUMENT
                    placed.extend(packer.add((key, ids), len(ids) // 4))
                done += len(run)
                placed.extend(packer.pack())
                yield rows(placed)
        yield rows(packer.pack(last=True))

    key = documents.schema[doc_id]
    schema = StructType([
        StructField("doc_id", key.dataType),
        *(StructField(name, LongType()) for name in PIECE_COLUMNS),
        StructField("ids", BinaryType()),
    ])
    return documents.select(doc_id, text).mapInArrow(packed, schema)


def tokenizer_file(name: str) -> str:
    """A file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place and checksum of every piece of every document."""
    return packing_report(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_file("word_bpe_49k.json"))


def packing_report(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Pieces with a CRC-32 of their ids in place of the ids."""
    pieces = pack_documents(documents, tokenizer_path)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "window", "step_group"
    )
