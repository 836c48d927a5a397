"""What several text operators share: whole-text helpers and saved intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from martkit.session import new_run_dir


def save(df: DataFrame, label: str) -> DataFrame:
    """Write a table into the session's shared folder and read it back.

    Later steps then start from files every executor can reach, so a lost
    executor costs only its own tasks, and nothing above the table runs twice.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_bytes(text: str | None) -> bytes:
    """UTF-8 bytes of a text; a missing text is empty.

    ``bytes.split()`` then cuts exactly at space, tab, line feed, vertical
    tab, form feed and carriage return, whatever else Unicode calls a blank.
    """
    return text.encode("utf-8", "replace") if text else b""


# Letters in lower case, digits and everything outside ASCII stay; all other bytes part words.
_WORD_BYTES = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in bytes(range(256)).lower())


def plain_words(text: str | None) -> list[bytes]:
    """Words of ASCII letters, digits and non-ASCII characters, with A-Z in lower case; a missing text has none."""
    return text_bytes(text).translate(_WORD_BYTES).split()


def held_out(doc_id: Column, folds: int = 3, fold: int = 1) -> Column:
    """True for documents that no model may learn from: crc32(doc_id as text) mod folds = fold."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def slices(texts: pa.Array, max_bytes: int = 4 << 20) -> Iterator[pa.Array]:
    """Cut a column of texts into runs of about max_bytes; a longer text is a run of its own or ends one."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    runs = np.cumsum(sizes) // max_bytes
    starts = np.flatnonzero(np.diff(runs, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield texts.slice(start, end - start)


def text_udf(function: Callable[[list[str | None]], pa.Array], return_type: DataType) -> Callable[[str | Column], Column]:
    """Column function that runs `function` over runs of whole texts, so memory stays bounded by a run."""

    @F.arrow_udf(return_type)
    def applied(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for run in slices(batch):
                yield function(run.to_pylist())

    return applied
