"""Product price history (slowly changing dimension, type 2) and point-in-time lookup.

Every incoming product row becomes a version; nothing is deduplicated. The
validity interval of each version is rebuilt from the start dates: within a
product key (case ignored), versions sorted by start date (NULL first), then
version id, end the day before the next version starts, and the last one is
open (NULL end). The window is partitioned by product key, so it shuffles
the history once and each task sorts only a few versions per key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.arith import percent
from ..functions.cleanse import match_key
from ..sources.specs import ARRIVAL_COL, BATCH_COL
from .joins import salted_lookup

HISTORY_COLUMNS = ["prd_id", "prd_key", "general_prd_key", "prd_nm", "prd_cost", "prd_line",
                   "prd_start_dt", "prd_end_dt"]


NEVER = dt.date(1900, 1, 1)


def version_order(arrival: str | None = ARRIVAL_COL) -> list[Column]:
    """Sort order of versions within a key: start (NULL first), id, then arrival as the last tie-break."""
    order = [F.col("prd_start_dt").asc_nulls_first(), F.col("prd_id").asc_nulls_first()]
    if arrival:
        order.append(F.col(arrival).asc_nulls_first())
    return order


def close_intervals(versions: DataFrame, arrival: str | None = ARRIVAL_COL,
                    keep_source_end: bool = False) -> DataFrame:
    """Replace ``prd_end_dt`` by the next version's start minus one day, NULL for the last.

    Tied starts give the earlier version an end before its start; such an
    interval never contains a date, so lookups stay unambiguous. A version
    followed by one without a start date was never valid on a known date and ends
    at ``NEVER``, so only the last version of a key is open. With
    ``keep_source_end`` the last version keeps the end date its source row
    carried, so a product the source discontinued stays closed.
    """
    w = Window.partitionBy(match_key("prd_key")).orderBy(*version_order(arrival))
    following = F.lead(F.struct("prd_start_dt")).over(w)
    derived = F.when(following.isNotNull(), F.coalesce(F.date_sub(following["prd_start_dt"], 1), F.lit(NEVER)))
    if keep_source_end:
        derived = F.coalesce(derived, F.col("prd_end_dt"))
    return versions.withColumn("prd_end_dt", derived)


def price_changes(history: DataFrame, arrival: str | None = ARRIVAL_COL) -> DataFrame:
    """Each version after a key's first, with the previous version's cost and the change.

    ``change_pct`` is ``100 * (cost - previous) / previous`` rounded half up
    to two places on exact decimals; NULL when either cost is unknown. The
    window is per product key, over that key's versions only.
    """
    w = Window.partitionBy(match_key("prd_key")).orderBy(*version_order(arrival))
    prev = F.lag("prd_cost").over(w)
    rows = history.select("prd_key", "prd_id", "prd_start_dt", prev.alias("previous_cost"),
                          F.col("prd_cost").alias("cost"), F.row_number().over(w).alias("_n"))
    change = percent(F.col("cost") - F.col("previous_cost"), "previous_cost").cast("double")
    return (rows.where(F.col("_n") > 1)
            .select("prd_key", "prd_id", "prd_start_dt", "previous_cost", "cost", change.alias("change_pct")))


def last_version_has_end(versions: DataFrame, arrival: str | None = ARRIVAL_COL) -> DataFrame:
    """Keys whose last version, by start then id, carries a source end date.

    Returns ``product_key_match`` (the compare form of the key) and
    ``product_number`` (the last version's trimmed key). The last version is
    picked by a partial aggregation of ``max(struct(...))``, NULL starts
    sorting first as in the history.
    """
    order = [F.col("prd_start_dt"), F.col("prd_id")] + ([F.col(arrival)] if arrival else [])
    last = versions.groupBy(match_key("prd_key").alias("product_key_match")).agg(
        F.max(F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                       F.col("prd_key").alias("prd_key"), F.col("prd_end_dt").alias("prd_end_dt"))).alias("_m"))
    return (last.where(F.col("_m.prd_end_dt").isNotNull() & F.col("product_key_match").isNotNull())
                .select("product_key_match", F.col("_m.prd_key").alias("product_number")))


def version_on_date(lines: DataFrame, history: DataFrame, line_key: str, line_date: str,
                    version_cols: list[str]) -> DataFrame:
    """Attach to each line the version valid on its date; NULL columns when none is.

    A salted left equi-join on the product key with the interval as a
    residual condition. The rebuilt history has disjoint intervals per key
    (tied starts give empty ones), so a line matches at most one version and
    the join cannot fan out. A NULL date or key never matches.
    """
    h = history.select(match_key("prd_key").alias("_hk"), *[F.col(c).alias(f"_v_{c}") for c in version_cols],
                       F.col("prd_start_dt").alias("_hs"), F.col("prd_end_dt").alias("_he"))
    d = F.col(line_date)
    within = (F.col("_hs") <= d) & (F.col("_he").isNull() | (d <= F.col("_he")))
    joined = salted_lookup(lines, h, match_key(F.col(line_key)), "_hk", extra_condition=within)
    return joined.select(*lines.columns, *[F.col(f"_v_{c}").alias(c) for c in version_cols])


def changed_versions(before: DataFrame, after: DataFrame, columns: list[str]) -> int:
    """Distinct version rows whose end date a rebuild changed (NULLs compare equal).

    Repeated versions are compared as often as they occur: one that gets the end its twin already had counts.
    """
    return after.select(*columns).exceptAll(before.select(*columns)).distinct().count()


def with_batch(df: DataFrame) -> list[str]:
    return HISTORY_COLUMNS + ([BATCH_COL] if BATCH_COL in df.columns else [])
