"""Dimension members: resolve one row per business key, look keys up, find changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.schema import DimensionSpec


def distinct_members(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct rows over ``columns`` (the whole selected row, not only the ID)."""
    return df.select(*columns).distinct()


def latest_members(silver: DataFrame, spec: DimensionSpec) -> DataFrame:
    """One row per non-null business key with the attributes of its latest row.

    The latest row has the greatest ``spec.recency`` value, ties going to the
    greatest attribute values; NULL sorts below any value in both.  The
    aggregate is a ``max`` over a struct, so map-side partial aggregation
    collapses a hot member before the shuffle.
    """
    bk = spec.business_key
    rows = silver.where(F.col(bk).isNotNull())
    if not spec.attributes:
        return rows.select(bk).distinct()
    order = ([spec.recency] if spec.recency else []) + list(spec.attributes)
    best = F.max(F.struct(*[F.col(c).alias(f"_{i}") for i, c in enumerate(order)])).alias("__best")
    offset = 1 if spec.recency else 0
    return rows.groupBy(bk).agg(best).select(
        bk, *[F.col(f"__best._{i + offset}").alias(a) for i, a in enumerate(spec.attributes)]
    )


def key_lookup(src: DataFrame, dim: DataFrame, business_key: str, key: str) -> DataFrame:
    """Attach the stored surrogate key, or NULL; attributes always come from ``src``.

    A business key stored under several keys yields one row per key.  NULL
    business keys match nothing.  Spark chooses the join strategy from the
    dimension's measured size.
    """
    keys = dim.where(F.col(business_key).isNotNull()).select(
        F.col(business_key).alias("__lookup_bk"), F.col(key)
    )
    joined = src.join(keys, src[business_key] == keys["__lookup_bk"], "left")
    return joined.select(*[src[c] for c in src.columns], keys[key])


def existing_members(looked_up: DataFrame, key: str) -> DataFrame:
    """Rows whose lookup found a stored key."""
    return looked_up.where(F.col(key).isNotNull())


def new_members(members: DataFrame, dim: DataFrame, business_key: str) -> DataFrame:
    """Members whose business key the dimension does not hold yet."""
    stored = dim.where(F.col(business_key).isNotNull()).select(business_key)
    return members.join(stored, business_key, "left_anti")


def attribute_drift(stored: DataFrame, members: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Stored rows whose attributes a Type 1 refresh would overwrite.

    Compared NULL-safely: NULL against a value differs, NULL against NULL
    does not.  Returns the stored row's key, business key, and for each
    attribute its stored and incoming value.
    """
    bk = spec.business_key
    incoming = members.select(
        F.col(bk).alias("__bk"), *[F.col(a).alias(f"__new_{a}") for a in spec.attributes]
    )
    joined = stored.where(F.col(bk).isNotNull()).join(incoming, F.col(bk) == F.col("__bk"), "inner")
    changed = F.lit(False)
    for a in spec.attributes:
        changed = changed | ~F.col(a).eqNullSafe(F.col(f"__new_{a}"))
    return joined.where(changed).select(
        spec.surrogate_key,
        bk,
        *[c for a in spec.attributes for c in (F.col(a).alias(f"stored_{a}"), F.col(f"__new_{a}").alias(f"incoming_{a}"))],
    )
