"""Keep one row per key by an explicit order.

Implemented as ``groupBy(key).agg(min(struct(sort keys..., columns...)))``
instead of ``row_number()`` over a window: the aggregation combines partially
on the map side, so a key holding a large share of all rows (a NULL key, a
person with very many ids) never has to fit into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    sort_keys: Sequence[Column] = (),
    largest: bool = False,
) -> DataFrame:
    """One row per ``keys``: the row whose ``(sort_keys..., other columns...)``
    is smallest (or largest with ``largest=True``).

    Structs compare field by field with NULL lowest, so ties on the sort keys
    fall back to the remaining columns in their order and the result never
    depends on the input's row order. NULL keys form one group.
    """
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(
        *[k.alias(f"_sort{i}") for i, k in enumerate(sort_keys)],
        *[F.col(c) for c in others],
    )
    pick = F.max(packed) if largest else F.min(packed)
    return df.groupBy(*keys).agg(pick.alias("_kept")).select(
        *[F.col(k) for k in keys], *[F.col(f"_kept.{c}").alias(c) for c in others]
    ).select(*df.columns)


def micros_since_epoch(ts: str | Column) -> Column:
    """Zone-free microseconds since 1970 of a ``timestamp_ntz``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    # Both parts read the wall clock; timestamp_diff would go through the session's zone.
    return F.unix_timestamp(c) * 1_000_000 + F.date_format(c, "SSSSSS").cast("long")


def latest_first(ts: str | Column) -> list[Column]:
    """Sort keys that put the latest timestamp first and NULL last."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return [c.isNull(), -micros_since_epoch(c)]


def nulls_last(c: str | Column) -> list[Column]:
    """Sort keys for ascending order with NULL last."""
    col = F.col(c) if isinstance(c, str) else c
    return [col.isNull(), col]
