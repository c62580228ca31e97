"""Silver tables rebuilt in one pass from the full raw history (full refresh).

The incremental loader (``plans.pipeline``) promotes drops one at a time
and merges them into the stored silver tables. Replaying that fold row by
row is unnecessary: for each load rule the final state has a closed form
that one aggregation computes, so a full refresh or backfill costs one
shuffle per table instead of one merge per drop.

* Upsert, latest arrival wins: per key, the latest drop's row; NULL keys
  never match, so each drop bringing any adds one row.
* Guarded customer upsert: a stored row is replaced only by a row dated on
  or after it, and a NULL date on either side blocks the update. The stored
  date is therefore the running maximum, and the survivor is the last drop
  carrying the overall newest date - unless the first drop's row is undated,
  which then can never be replaced.
* Product history: every row is a version; intervals come from the next start.
* Sales: a narrow projection; no shuffle at all.

Tests check that each rebuild equals the incremental loader's result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.cleanse import (clean_branches, clean_categories, clean_customers, clean_demographics,
                                 clean_products, clean_regions, clean_sales, match_key)
from ..operators.dedup import freshest_per_key, latest_per_key, pick_max
from ..operators.history import close_intervals, with_batch
from ..sources.specs import ARRIVAL_COL, BATCH_COL, silver_columns
from ..sources.tables import RawTables


def _payload(name: str) -> list[str]:
    return silver_columns(name) + [BATCH_COL]


# Upsert keys: how each silver table recognises "the same" row.
UPSERT_KEYS = {
    "category_ref": lambda: match_key("ID"),
    "customer_demographics": lambda: match_key("CID"),
    "customer_region": lambda: F.col("CID"),
    "store_branches": lambda: F.col("branch_id"),
    "store_customers": lambda: F.col("cst_id"),
}


def categories(raw: DataFrame) -> DataFrame:
    return latest_per_key(clean_categories(raw), UPSERT_KEYS["category_ref"](), _payload("category_ref"),
                          null_keys_per_drop=True)


def demographics(raw: DataFrame) -> DataFrame:
    return latest_per_key(clean_demographics(raw), UPSERT_KEYS["customer_demographics"](),
                          _payload("customer_demographics"), null_keys_per_drop=True)


def regions(raw: DataFrame) -> DataFrame:
    return latest_per_key(clean_regions(raw), UPSERT_KEYS["customer_region"](), _payload("customer_region"),
                          null_keys_per_drop=True)


def branches(raw: DataFrame) -> DataFrame:
    return latest_per_key(clean_branches(raw), UPSERT_KEYS["store_branches"](), _payload("store_branches"),
                          null_keys_per_drop=True)


def customers(raw: DataFrame) -> DataFrame:
    """Guarded upsert replayed over all drops (see the module notes)."""
    payload = _payload("store_customers")
    cleansed = clean_customers(raw)
    key = F.col("cst_id")
    # One representative per (customer, drop): newest create date, NULL last.
    per_drop = pick_max(cleansed, [key, F.col(BATCH_COL)], [F.col("cst_create_date"), F.col(ARRIVAL_COL)],
                        payload + [ARRIVAL_COL])
    fields = payload + [ARRIVAL_COL]
    folded = per_drop.where(key.isNotNull()).groupBy("cst_id").agg(
        F.min(F.struct(F.col(ARRIVAL_COL).alias("_a"), *[F.col(c).alias(c) for c in fields])).alias("_first"),
        F.max(F.struct(F.col("cst_create_date").alias("_d"), F.col(ARRIVAL_COL).alias("_a"),
                       *[F.col(c).alias(c) for c in fields])).alias("_best"))
    first_undated = F.col("_first.cst_create_date").isNull()
    survivors = folded.select(*[F.when(first_undated, F.col(f"_first.{c}")).otherwise(F.col(f"_best.{c}")).alias(c)
                                for c in payload])
    null_ids = per_drop.where(key.isNull()).select(*payload)
    return survivors.unionByName(null_ids)


def customer_update_conflicts(raw: DataFrame) -> DataFrame:
    """Resent customer rows that drop-by-drop promotion rejects, with the stored row they lose to.

    Per customer id and drop, the drop's representative (newest create
    date, NULL last) is compared with the stored row before that drop: the
    first drop's row while it is undated, otherwise the last drop carrying
    the newest date so far. Reasons: ``undated incoming``, ``undated
    stored`` or ``older than stored``. The window runs per customer over at
    most one row per drop.
    """
    payload = _payload("store_customers")
    per_drop = pick_max(clean_customers(raw).where(F.col("cst_id").isNotNull()), [F.col("cst_id"), F.col(BATCH_COL)],
                        [F.col("cst_create_date"), F.col(ARRIVAL_COL)], payload + [ARRIVAL_COL])
    w = Window.partitionBy("cst_id").orderBy(ARRIVAL_COL)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    state = F.struct(F.col("cst_create_date").alias("d"), F.col(ARRIVAL_COL).alias("a"), F.col(BATCH_COL).alias("b"))
    seq = per_drop.select(
        "cst_id", BATCH_COL, "cst_create_date", F.row_number().over(w).alias("_seq"),
        F.first(state).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_first"),
        F.max(state).over(before).alias("_best"))
    stored = F.when(F.col("_first.d").isNull(), F.col("_first")).otherwise(F.col("_best"))
    seq = seq.where(F.col("_seq") > 1).withColumn("_stored", stored)
    d_in, d_st = F.col("cst_create_date"), F.col("_stored.d")
    reason = (F.when(d_in.isNull(), "undated incoming").when(d_st.isNull(), "undated stored")
              .when(d_in < d_st, "older than stored"))
    return (seq.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("cst_id", F.col(BATCH_COL).alias("batch_name"), F.col("cst_create_date").alias("incoming_create_date"),
                    d_st.alias("stored_create_date"), F.col("_stored.b").alias("stored_batch_name"), "reason")
            .orderBy("cst_id", "batch_name"))


def customers_catch_up(raw: DataFrame) -> DataFrame:
    """All drops promoted in one run: freshest row per id over every drop, NULL ids one group."""
    return freshest_per_key(clean_customers(raw), F.col("cst_id"), "cst_create_date",
                            _payload("store_customers"), null_keys_per_drop=False)


def products_history(raw: DataFrame) -> DataFrame:
    """Every raw product row as a version, intervals rebuilt from the start dates."""
    cleansed = clean_products(raw)
    return close_intervals(cleansed).select(*with_batch(cleansed))


def sales(raw: DataFrame) -> DataFrame:
    """Cleansed sales lines, one per raw line, repeats kept."""
    return clean_sales(raw).select(*_payload("store_sales"))


BUILDERS = {
    "category_ref": categories,
    "customer_demographics": demographics,
    "customer_region": regions,
    "store_branches": branches,
    "store_customers": customers,
    "store_products": products_history,
    "store_sales": sales,
}


def customer_ids_of_raw(raw_customers: DataFrame) -> DataFrame:
    """Ids present in silver customers: every non-NULL id ever delivered (rows are never deleted)."""
    return raw_customers.where(F.col("cst_id").isNotNull()).select("cst_id").distinct()


def product_numbers_of_raw(raw_products: DataFrame) -> DataFrame:
    """Product numbers (compare form) with a current version: every non-NULL key ever delivered,
    since each key's last version is the open one."""
    key = match_key(F.trim("prd_key"))
    return raw_products.where(key.isNotNull()).select(key.alias("product_ref")).distinct()


class SilverSnapshot:
    """The seven silver tables of one consistent snapshot, built lazily from raw history.

    ``customer_ids`` and ``current_product_numbers`` are the key sets of the
    customer table and of the open product versions, used for existence
    lookups; a rebuilt snapshot reads them straight from the raw feeds.
    """

    def __init__(self, frames: dict[str, DataFrame], raw: RawTables | None = None):
        self._frames = frames
        self._raw = raw

    @classmethod
    def rebuild(cls, raw: RawTables) -> "SilverSnapshot":
        return cls({name: _Lazy(raw, name) for name in BUILDERS}, raw)

    def customer_ids(self) -> DataFrame:
        if self._raw is not None:
            return customer_ids_of_raw(self._raw["store_customers"])
        return self.customers.where(F.col("cst_id").isNotNull()).select("cst_id")

    def current_product_numbers(self) -> DataFrame:
        if self._raw is not None:
            return product_numbers_of_raw(self._raw["store_products"])
        return (self.products.where(F.col("prd_end_dt").isNull() & F.col("prd_key").isNotNull())
                .select(match_key("prd_key").alias("product_ref")))

    @classmethod
    def from_frames(cls, frames: dict[str, DataFrame]) -> "SilverSnapshot":
        return cls(dict(frames))

    def __getitem__(self, name: str) -> DataFrame:
        f = self._frames[name]
        if isinstance(f, _Lazy):
            f = self._frames[name] = f.build()
        return f

    categories = property(lambda self: self["category_ref"])
    demographics = property(lambda self: self["customer_demographics"])
    regions = property(lambda self: self["customer_region"])
    branches = property(lambda self: self["store_branches"])
    customers = property(lambda self: self["store_customers"])
    products = property(lambda self: self["store_products"])
    sales = property(lambda self: self["store_sales"])


class _Lazy:
    def __init__(self, raw: RawTables, name: str):
        self.raw, self.name = raw, name

    def build(self) -> DataFrame:
        return BUILDERS[self.name](self.raw[self.name])
