"""Deduplication: keep the latest or freshest row per business key.

All pickers are aggregations of ``max(struct(order..., payload...))`` rather
than ``row_number`` windows. An aggregation combines rows map-side before
the shuffle, so a key that holds a third of all rows (or the NULL key that
collects every orphan) reaches one reducer as a handful of partial results
instead of a third of the table. Struct comparison is field by field with
NULL lowest, which gives "newest first, NULLs last" for free; the payload
columns break any remaining tie deterministically.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.specs import ARRIVAL_COL, BATCH_COL
from .joins import salted_lookup


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pick_max(df: DataFrame, group: Sequence[Column], order: Sequence[Column | str],
             payload: Sequence[str]) -> DataFrame:
    """One row per ``group``: the row with the greatest ``order`` (NULL lowest), then payload."""
    packed = F.struct(*[_col(o).alias(f"_o{i}") for i, o in enumerate(order)],
                      *[F.col(c).alias(c) for c in payload])
    picked = df.groupBy(*[g.alias(f"_g{i}") for i, g in enumerate(group)]).agg(F.max(packed).alias("_m"))
    return picked.select(*[F.col(f"_m.{c}").alias(c) for c in payload])


def latest_per_key(df: DataFrame, key: Column, payload: Sequence[str], *, null_keys_per_drop: bool,
                   arrival: str = ARRIVAL_COL, batch: str = BATCH_COL) -> DataFrame:
    """Exactly one row per key: the latest arrival, ties broken on the payload, descending.

    NULL keys never match anything. With ``null_keys_per_drop`` they collapse
    to one row per drop (what promoting drops one by one leaves behind);
    otherwise all NULL keys collapse to one row.
    """
    group = [key, F.when(key.isNull(), F.col(batch))] if null_keys_per_drop else [key]
    return pick_max(df, group, [F.col(arrival)], payload)


def dedup_keep_ties(df: DataFrame, key: Column, arrival: str = ARRIVAL_COL) -> DataFrame:
    """Every row of the latest arrival per key, ties and exact repeats included.

    All NULL keys form one group. The latest arrival per key is a partial
    aggregation; the rows are then kept by a salted semi join on
    (key, arrival), so a key holding most of the rows is spread over tasks.
    """
    latest = df.groupBy(key.alias("_lk")).agg(F.max(arrival).alias("_latest"))
    return salted_lookup(df, latest, key, "_lk", how="left_semi", null_safe=True,
                         extra_condition=F.col(arrival) == F.col("_latest"))


def freshest_per_key(df: DataFrame, key: Column, version: str, payload: Sequence[str], *,
                     null_keys_per_drop: bool, arrival: str = ARRIVAL_COL,
                     batch: str = BATCH_COL) -> DataFrame:
    """One row per key: newest ``version`` (NULL last), then latest arrival, then payload."""
    group = [key, F.when(key.isNull(), F.col(batch))] if null_keys_per_drop else [key]
    return pick_max(df, group, [F.col(version), F.col(arrival)], payload)
