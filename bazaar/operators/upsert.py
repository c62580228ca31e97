"""Type-1 upsert (merge) of deduplicated incoming rows into a stored table.

A matched key is overwritten by the incoming values and drop name - an
incoming NULL overwrites too, and the update time is set even when nothing
changed; a new key is inserted with its create time; nothing is deleted. A
NULL key never matches, so an incoming NULL-key row is always an insert.
An optional guard decides per matched pair whether the update is accepted;
a rejected row is neither an insert nor an update.

The merge is phrased so that a small monthly increment never shuffles the
large stored table: the stored rows are left-joined to the increment and
the increment is anti-joined to the matched keys. Adaptive execution
broadcasts the increment when it is small, so the stored table is only
scanned; a large increment falls back to a sort-merge join. Every output
row carries ``_action`` (``insert``, ``update``, ``reject`` or ``keep``) so
the caller can count actions while writing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.logs import ntz
from ..sources.specs import CREATED_COL, UPDATED_COL

Guard = Callable[[Callable[[str], Column], Callable[[str], Column]], Column]


def scd1_upsert(target: DataFrame, incoming: DataFrame, key: Callable[[], Column], columns: Sequence[str],
                now: dt.datetime, guard: Guard | None = None) -> DataFrame:
    """Merge ``incoming`` (one row per key) into ``target``; returns all rows with ``_action``.

    ``target`` holds ``columns`` plus the create and update times;
    ``incoming`` holds ``columns``. ``key()`` builds the key expression
    from the unqualified column names, and ``guard(t, s)`` receives
    accessors for the target and incoming columns.
    """
    stamp = ntz(now)
    t = target.select(*columns, CREATED_COL, UPDATED_COL, key().alias("_k"))
    s = incoming.select(*[F.col(c).alias(f"_s_{c}") for c in columns], key().alias("_sk"))

    def tcol(c: str) -> Column:
        return F.col(c)

    def scol(c: str) -> Column:
        return F.col(f"_s_{c}")

    # Stored rows: overwritten where a key matches and the guard accepts, else kept.
    joined = t.join(s, F.col("_k") == F.col("_sk"), "left")
    matched = F.col("_sk").isNotNull()
    accept = matched & guard(tcol, scol) if guard is not None else matched
    accept = F.coalesce(accept, F.lit(False))
    stored = joined.select(
        *[F.when(accept, scol(c)).otherwise(tcol(c)).alias(c) for c in columns],
        F.col(CREATED_COL), F.when(accept, stamp).otherwise(F.col(UPDATED_COL)).alias(UPDATED_COL),
        F.when(accept, "update").when(matched, "reject").otherwise("keep").alias("_action"))

    # New keys: incoming rows whose key matched nothing stored (NULL keys included).
    stored_keys = t.select("_k").join(s.select("_sk"), F.col("_k") == F.col("_sk"), "left_semi")
    fresh = s.join(stored_keys, F.col("_sk") == F.col("_k"), "left_anti").select(
        *[scol(c).alias(c) for c in columns], stamp.alias(CREATED_COL),
        F.lit(None).cast("timestamp_ntz").alias(UPDATED_COL), F.lit("insert").alias("_action"))
    return stored.unionByName(fresh)


def not_older(date_col: str) -> Guard:
    """Accept an update only when the incoming date is on or after the stored one (NULLs block)."""
    def guard(t, s):
        return t(date_col).isNotNull() & s(date_col).isNotNull() & (s(date_col) >= t(date_col))
    return guard
