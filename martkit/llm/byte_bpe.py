"""Byte-level BPE encoding and decoding with recursive queries per partition.

Each text is cut by the split pattern; every distinct piece that a worker has
not met yet becomes token rows in an in-process DuckDB table.  A recursive query
joins neighbouring tokens with the merge table and contracts the pair of least
rank in each piece, from the left, until no piece has a known pair.  Ordered
aggregation gives the ids of each piece.  Decoding joins ids with the vocabulary and
aggregates the tokens of each text in order.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache
from itertools import islice

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from martkit.llm.common import text_udf

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
MAX_KNOWN = 400_000  # texts' words and pieces a worker remembers between batches
MAX_STATE_ROWS = 4_000_000  # token rows one recursive query may gather before it hands over

# One recursive query; {contract} says how a step turns `tokens` into the next state.
CONTRACTIONS = """
WITH RECURSIVE tokens AS (
  SELECT 0 AS step, {columns} FROM state
  UNION ALL ({contract})
)
SELECT step, {columns} FROM tokens
JOIN (SELECT piece, max(step) AS step FROM tokens GROUP BY piece) USING (piece, step)
"""

# The leftmost pair of least rank, one for each piece and step.  `pair` holds a token's own
# id and the next one's, so the tokens need no join with themselves; a merged token takes
# the row of its second part.
NO_TOKEN = (1 << 20) - 1
LEFTMOST = CONTRACTIONS.format(columns="piece, pos, nxt, id, pair", contract=f"""
    WITH best AS (
      SELECT t.piece,
             min((m.merged::BIGINT << 32) | t.pos) AS place,
             arg_min(t.nxt, (m.merged::BIGINT << 32) | t.pos) AS second
      FROM tokens t JOIN merges m USING (pair)
      WHERE t.step < $depth GROUP BY t.piece
    ),
    hits AS (SELECT piece, second, (place & 4294967295)::INT AS first, (place >> 32)::INT AS merged FROM best)
    SELECT t.step + 1, t.piece, t.pos,
           CASE WHEN t.nxt = first THEN second ELSE t.nxt END,
           CASE WHEN t.pos = second THEN merged ELSE t.id END,
           (CASE WHEN t.pos = second THEN merged ELSE t.id END)::BIGINT << 20
             | CASE WHEN t.nxt = first THEN merged ELSE t.pair & {NO_TOKEN} END
    FROM tokens t JOIN hits USING (piece) WHERE t.pos <> first
""")

# All places of that pair at once, from the left and without overlap; for long pieces.
EVERYWHERE = CONTRACTIONS.format(columns="piece, pos, nxt, id", contract="""
    WITH pairs AS (
      SELECT a.piece, a.pos, a.nxt AS gone, b.nxt, m.merged
      FROM tokens a JOIN tokens b ON b.pos = a.nxt
      JOIN merges m ON m.pair = (a.id::BIGINT << 20) | b.id
      WHERE a.step < $depth
    ),
    least AS (SELECT piece, min(merged) AS merged FROM pairs GROUP BY piece),
    hits AS (
      SELECT *, lag(gone) OVER (PARTITION BY piece ORDER BY pos) IS DISTINCT FROM pos AS fresh
      FROM pairs SEMI JOIN least USING (piece, merged)
    ),
    runs AS (SELECT *, sum(fresh::INT) OVER (PARTITION BY piece ORDER BY pos) AS run FROM hits),
    picked AS (SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY piece, run ORDER BY pos) % 2 = 1)
    SELECT t.step + 1, t.piece, t.pos, coalesce(p.nxt, t.nxt), coalesce(p.merged, t.id)
    FROM tokens t SEMI JOIN least USING (piece)
    LEFT JOIN picked p ON p.pos = t.pos
    ANTI JOIN picked g ON g.gone = t.pos
""")
LONG_PIECE = 128

COLLECT = """
SELECT list(id ORDER BY pos) AS ids FROM settled GROUP BY piece ORDER BY piece
"""

# The tokens of each text in order.
DECODE = """
SELECT text, list(token ORDER BY pos) AS tokens FROM coded JOIN vocabulary USING (id) GROUP BY text
"""
DECODED_TOGETHER = 250_000  # ids per query; a longer text takes several


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Ranks by token from the lines of a rank file: base64 token, blank, rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines()) if token}


class PieceEncoder:
    """Encodes and decodes texts; remembers what it has met, up to a bound."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        self.split = regex.compile(PATTERN).findall
        self.odd_blanks = re.compile(r"\s(?:\s|$)|^\s").search
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}
        pairs = [
            (ranks[token[:cut]] << 20 | ranks[token[cut:]], rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        ]
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "300MB"})
        self._table("merges", {"pair": np.array([p for p, _ in pairs], np.int64), "merged": np.array([m for _, m in pairs], np.int32)})
        self._table("vocabulary", {"id": pa.array(ranks.values(), pa.int32()), "token": pa.array(ranks.keys(), pa.binary())})

    def _table(self, name: str, columns: dict) -> None:
        self.db.register("incoming", pa.table(columns))
        self.db.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM incoming")
        self.db.unregister("incoming")

    def merge(self, pieces: list[bytes], query: str = LEFTMOST) -> list[bytes]:
        """Ids of every piece as little-endian 32-bit integers; pieces aren't empty."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        nxt = np.arange(1, lengths.sum() + 1, dtype=np.int32)
        ids = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        next_ids = np.append(ids[1:], NO_TOKEN).astype(np.int64)
        lasts = np.cumsum(lengths) - 1
        state = {"piece": np.repeat(np.arange(len(pieces), dtype=np.int32), lengths), "pos": nxt - 1, "nxt": nxt, "id": ids}
        state["nxt"][lasts], next_ids[lasts] = -1, NO_TOKEN
        state = pa.table({**state, "pair": ids.astype(np.int64) << 20 | next_ids})
        settled = []
        while state.num_rows:
            # A query ends at the fixpoint, or early when long pieces would gather too many rows.
            depth = max(8, MAX_STATE_ROWS // state.num_rows)
            self.db.register("state", state)
            reached = self.db.sql(query, params={"depth": depth}).to_arrow_table()
            unsettled = pc.equal(reached["step"], depth)
            settled.append(reached.filter(pc.invert(unsettled)).select(["piece", "pos", "id"]))
            state = reached.filter(unsettled).drop_columns(["step"])
        self.db.register("settled", pa.concat_tables(settled))
        ids = self.db.sql(COLLECT).to_arrow_table().combine_chunks()["ids"].chunk(0)
        packed, ends = ids.values.to_numpy().astype("<u4").tobytes(), ids.offsets.to_pylist()
        return [packed[4 * a : 4 * b] for a, b in zip(ends, ends[1:])]

    def learn(self, pieces: set[str]) -> None:
        """Encode the pieces that aren't known; a piece that is a token needs no merge."""
        short, long = [], []
        for piece in pieces - self.pieces.keys():
            data = piece.encode()
            rank = self.ranks.get(data)
            if rank is None:
                (short if len(data) <= LONG_PIECE else long).append((piece, data))
            else:
                self.pieces[piece] = rank.to_bytes(4, "little")
        for query, new in ((LEFTMOST, short), (EVERYWHERE, long)):
            for at in range(0, len(new), 50_000):
                part = new[at : at + 50_000]
                self.pieces.update(zip((p for p, _ in part), self.merge([d for _, d in part], query)))

    def learn_words(self, words: set[str]) -> None:
        """Encode words that follow a space; all are split in one go, as each piece that begins with a space begins a word."""
        new = list(words - self.words.keys())
        pieces = self.split(" " + " ".join(new)) if new else []
        self.learn(set(pieces))
        starts = [i for i, piece in enumerate(pieces) if piece[0] == " "]
        found = list(map(self.pieces.__getitem__, pieces))
        for word, a, b in zip(new, starts, [*starts[1:], len(pieces)]):
            self.words[word] = found[a] if b == a + 1 else b"".join(found[a:b])

    def encode(self, texts: list[str]) -> list[tuple[bytes, bytes]]:
        """(ids, decoded bytes) of every text.

        Where no two blanks meet, a text may be cut before every space: no piece
        crosses such a cut, so whole words can be looked up.
        """
        self.forget()
        cuts = []
        for text in texts:
            if self.odd_blanks(text):
                cuts.append((self.split(text), []))
            else:
                first, *rest = text.split(" ")
                cuts.append((self.split(first), rest))
        self.learn_words(set().union(*(rest for _, rest in cuts)))
        self.learn(set().union(*(start for start, _ in cuts)))
        coded = [b"".join([*map(self.pieces.__getitem__, start), *map(self.words.__getitem__, rest)]) for start, rest in cuts]
        return list(zip(coded, self.decode(coded)))

    def decode(self, coded: list[bytes]) -> list[bytes]:
        """Bytes that the packed ids of every text stand for."""
        ids = np.frombuffer(b"".join(coded), "<i4")
        text = np.repeat(np.arange(len(coded), dtype=np.int32), [len(c) // 4 for c in coded])
        parts: list[list[bytes]] = [[] for _ in coded]
        for at in range(0, len(ids), DECODED_TOGETHER):
            part = slice(at, at + DECODED_TOGETHER)
            self.db.register("coded", pa.table({"text": text[part], "pos": np.arange(len(ids[part]), dtype=np.int32), "id": ids[part]}))
            rows = self.db.sql(DECODE).to_arrow_table()
            for number, data in zip(rows["text"].to_pylist(), pc.binary_join(rows["tokens"], b"").to_pylist()):
                parts[number].append(data)
        return list(map(b"".join, parts))

    def forget(self) -> None:
        """Keep the older half of what is known once it exceeds its bound: frequent words come early."""
        for name in ("words", "pieces"):
            known = getattr(self, name)
            if len(known) > MAX_KNOWN:
                setattr(self, name, dict(islice(known.items(), MAX_KNOWN // 2)))


@lru_cache(maxsize=1)
def _encoder(path: str) -> PieceEncoder:
    with open(path, "rb") as file:
        return PieceEncoder(read_ranks(file.read()))


def byte_bpe(text: str | Column, ranks_path: str) -> Column:
    """Struct column (ids, decoded): ids as packed little-endian 32-bit integers, and the bytes they decode to.

    ``ranks_path`` is a rank file every executor can open.  A missing text is empty.
    """
    fields = StructType([StructField("ids", BinaryType()), StructField("decoded", BinaryType())])

    def encoded(texts: list[str | None]) -> pa.Array:
        pairs = _encoder(ranks_path).encode([text or "" for text in texts])
        return pa.StructArray.from_arrays([pa.array(column, pa.binary()) for column in zip(*pairs)], ["ids", "decoded"])

    return text_udf(encoded, fields)(text)


def byte_bpe_digests(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Token counts and digests of the ids and of the decoded bytes for every document."""
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    coded = documents.select("doc_id", byte_bpe("text", ranks_path).alias("bpe"))
    return coded.select(
        "doc_id",
        (F.octet_length("bpe.ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("bpe.ids", 256).alias("ids_sha256"),
        F.sha2("bpe.decoded", 256).alias("decoded_sha256"),
    )
