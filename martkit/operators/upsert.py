"""Upserts expressed as joins: what ``MERGE`` does, on plain Parquet.

Matched target rows take the source values, unmatched source rows are
inserted and the other target rows stay.  The result is a new DataFrame;
the caller writes it as a new table version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class DuplicateSourceKeys(ValueError):
    """The source of a keyed merge holds a key more than once."""


def _match(left: DataFrame, right_names: dict[str, str], keys: Sequence[str], null_safe: bool) -> Column:
    cond = F.lit(True)
    for k in keys:
        right = F.col(right_names[k])
        cond = cond & (left[k].eqNullSafe(right) if null_safe else left[k] == right)
    return cond


def assert_unique_keys(source: DataFrame, keys: Sequence[str]) -> None:
    """Raise when a key (NULL equal to NULL) occurs twice, as MERGE would."""
    dup = source.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateSourceKeys(f"source holds key {dup[0].asDict()} more than once")


def scd1_upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    null_safe: bool = False,
    check_unique: bool = False,
) -> DataFrame:
    """Type 1 merge of ``source`` into ``target`` on ``keys``.

    Target rows whose keys occur in the source are replaced by the source
    rows, the rest stay, and new source rows are inserted.  Without
    ``null_safe`` a NULL key never matches, so such target rows stay.
    """
    if check_unique:
        assert_unique_keys(source, keys)
    renamed = {k: f"__src_{k}" for k in keys}
    probe = source.select(*[F.col(k).alias(renamed[k]) for k in keys])
    kept = target.join(probe, _match(target, renamed, keys, null_safe), "left_anti")
    return source.select(*target.columns).unionByName(kept)


# Touched-value sets up to this size are broadcast to split the target.
MAX_BROADCAST_TOUCHED = 5_000_000


def fact_upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    prune_on: str | None = None,
    touched_bound: int | None = None,
    check_unique: bool = True,
) -> DataFrame:
    """Replace the measures of every grain the source holds; keep other target rows.

    Grains match NULL-safely, and stored repeats of an untouched grain stay.
    A source that holds a grain twice raises ``DuplicateSourceKeys``; callers
    that have just summed to the grain can skip that check.

    ``prune_on`` names a grain column (such as the date key) that splits the
    target: rows whose value the source never holds cannot match, so they
    pass straight through without being shuffled, and only the touched
    part of the target is merged.  The touched values are broadcast when
    their count is within ``MAX_BROADCAST_TOUCHED``; ``touched_bound`` is a
    known upper bound on that count (such as the size of the dimension the
    column points into), which saves counting them.
    """
    if check_unique:
        assert_unique_keys(source, keys)
    if prune_on is None:
        return scd1_upsert(target, source, keys, null_safe=True)
    if prune_on not in keys:
        raise ValueError(f"{prune_on} is not a grain column")
    touched = source.select(F.col(prune_on).alias("__touched")).distinct()
    bound = touched_bound if touched_bound is not None else touched.count()
    if bound <= MAX_BROADCAST_TOUCHED:
        touched = F.broadcast(touched)
    on = target[prune_on].eqNullSafe(touched["__touched"])
    hit = target.join(touched, on, "left_semi")
    untouched = target.join(touched, on, "left_anti")
    return scd1_upsert(hit, source, keys, null_safe=True).unionByName(untouched)
