"""Deterministic row order and 'least row' picks.

Spark compares structs field by field with NULL lowest and strings by UTF-8
bytes, which is Unicode code point order. ``min``/``max`` over a struct is a
declarative aggregate, so it is computed partially on the map side before the
shuffle; a hot key therefore never sends all of its rows to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from retailstar.schema import FEED_COLUMNS


def _feed_col(c: str, within: str | None, prefix: str = "") -> Column:
    return F.col(f"{within}.{prefix}{c}" if within else c)


def arrival_key(within: str | None = None, prefix: str = "") -> Column:
    """Arrival order of feed rows: ingest_ts, then transaction_id, then the least row.

    ``within`` names a struct column holding the raw feed values, if any, under
    names with a prefix. Another order key is such a struct too.
    """
    return F.struct(
        _feed_col("ingest_ts", within, prefix).alias("_k0"),
        _feed_col("transaction_id", within, prefix).alias("_k1"),
        *[_feed_col(c, within, prefix).alias(f"_r_{c}") for c in FEED_COLUMNS],
    )


def id_order_key(within: str | None = None) -> Column:
    """Source-id order of feed rows: transaction_id, then ingest_ts, then the least row."""
    return F.struct(
        _feed_col("transaction_id", within).alias("_k0"),
        _feed_col("ingest_ts", within).alias("_k1"),
        *[_feed_col(c, within).alias(f"_r_{c}") for c in FEED_COLUMNS],
    )


def least_row(columns: Sequence[str]) -> Column:
    """Aggregate: the least row over ``columns`` (NULL lowest), as a struct."""
    return F.min(F.struct(*[F.col(c) for c in columns]))


def least(value: str, *order: Column | str, alias: str | None = None) -> Column:
    """Aggregate: ``value`` of the row with the least ``order``, ties by the least value.

    This is the deterministic stand-in for a column that a report selects
    without grouping on it: one of the values the group holds.
    """
    keys = [F.col(o) if isinstance(o, str) else o for o in order]
    fields = [k.alias(f"_o{i}") for i, k in enumerate(keys)] + [F.col(value).alias("_v")]
    return F.min(F.struct(*fields))["_v"].alias(alias or value)
