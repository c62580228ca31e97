"""Lookup joins that stay balanced when one key holds a large share of the rows.

Sales lines are skewed: one cheap cable sits on a tenth of all lines, a few
customers and branches dominate, and every orphan line shares the NULL key.
A plain shuffle join sends all rows of a key to one task. A salted lookup first
counts the rows of each key and splits only the frequent ones: such a key gets
as many salt values as its share of the rows asks for, its rows are dealt out
by a hash of their own columns (so a retried task salts identically), and only
its row on the lookup side is copied, once per salt value. All other lookup rows
travel once. The lookup side must be unique on its key (a dimension or a key
set), so the result is the same as the plain join and never fans out. When the
lookup side is small, adaptive execution still broadcasts it and the big side is
not shuffled at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 256


def hot_keys(rows: DataFrame, key: Column, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """``(_hot, _parts)``: keys on more than one ``buckets``-th of all rows, and into how many parts they have to be split.

    There are fewer than ``buckets`` such keys whatever the number of rows, so the result can be broadcast.
    """
    counts = rows.groupBy(key.alias("_hot")).agg(F.count("*").alias("_n"))
    total = counts.agg(F.sum("_n").alias("_total"))
    return counts.join(F.broadcast(total), F.col("_n") * buckets > F.col("_total")).select(
        "_hot", F.ceil(F.col("_n") * buckets / F.col("_total")).alias("_parts"))


def salted_lookup(big: DataFrame, lookup: DataFrame, big_key: Column, lookup_key: str, how: str = "left",
                  extra_condition: Column | None = None, buckets: int = DEFAULT_BUCKETS,
                  salt_from: Sequence[str] | None = None, null_safe: bool = False, counted: DataFrame | None = None) -> DataFrame:
    """Join ``big`` to ``lookup`` on ``big_key == lookup[lookup_key]`` (plus ``extra_condition``).

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. A key is split so that no part has more than one
    ``buckets``-th of the rows. The salt is a hash of the ``salt_from`` columns (default: all columns of
    ``big``); one varied column such as an order number is enough to spread
    a hot key. ``counted`` has the same keys as ``big`` and is cheaper to read, if ``big`` is itself the result of a join.
    With ``null_safe`` a NULL key matches a NULL key. Returns ``big``'s
    columns plus ``lookup``'s (for left and inner joins).
    """
    def same(a: Column, b: Column) -> Column:
        return a.eqNullSafe(b) if null_safe else a == b

    hot = F.broadcast(hot_keys(big if counted is None else counted, big_key, buckets))
    parts = F.coalesce("_parts", F.lit(1))
    if not null_safe:  # a NULL key matches nothing, so its rows can go anywhere
        parts = F.when(F.col("_jk").isNull(), buckets).otherwise(parts)
    mixed = F.xxhash64(*[F.col(f"`{c}`") for c in salt_from or big.columns])
    salted = (big.withColumn("_jk", big_key).join(hot, same(F.col("_jk"), F.col("_hot")), "left")
              .withColumn("_salt", F.pmod(mixed, parts)).drop("_hot", "_parts"))
    copies = (lookup.join(hot, same(F.col(lookup_key), F.col("_hot")), "left")
              .withColumn("_lsalt", F.explode(F.sequence(F.lit(0).cast("bigint"), F.coalesce("_parts", F.lit(1)) - 1))).drop("_hot", "_parts"))
    cond = same(F.col("_jk"), F.col(lookup_key)) & (F.col("_salt") == F.col("_lsalt"))
    if extra_condition is not None:
        cond = cond & extra_condition
    joined = salted.join(copies, cond, how)
    drop = ["_salt", "_jk"] + ([] if how in ("left_semi", "left_anti") else ["_lsalt"])
    return joined.drop(*drop)
