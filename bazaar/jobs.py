"""Job entry points: each takes a SparkSession and the folder holding the raw feeds.

The folder holds one Parquet file per feed (``category_ref``,
``customer_demographics``, ``customer_region``, ``store_branches``,
``store_customers``, ``store_products``, ``store_sales``), every row tagged
with its drop name and arrival time. Analytic jobs rebuild silver in one
pass from that history (``plans.silver``), build the gold star on it and run
one report; load jobs run the incremental loader into a fresh warehouse
under the session's checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions.cleanse import clean_products, match_key, strip_old_prefix
from .functions.calendar import month_start
from .operators.dedup import dedup_keep_ties as _dedup_keep_ties
from .operators.history import last_version_has_end, price_changes, version_on_date
from .plans import analytics as A
from .plans import insights as I
from .plans import reports as R
from .plans import silver as S
from .plans.catalog import profile_columns
from .plans.past import category_sales_as_of_drops, write_customer_changes
from .plans.silver import SilverSnapshot
from .plans.star import Star
from .plans.summaries import SalesSummaries
from .plans.warehouse import Warehouse
from .session import new_workspace
from .sources.specs import ARRIVAL_COL, BATCH_COL, SOURCES
from .sources.tables import RawTables

# Reporting date for ages, recency and lifespans in the published reports.
REPORT_AS_OF = dt.date(2026, 1, 15)
# First month of the quarter that the demand forecast covers.
FORECAST_FROM = dt.date(2025, 10, 1)


def star_of(spark: SparkSession, folder: str) -> Star:
    return Star(SilverSnapshot.rebuild(RawTables(spark, folder)))


def silver_of(spark: SparkSession, folder: str) -> SilverSnapshot:
    return SilverSnapshot.rebuild(RawTables(spark, folder))


# ------------------------------------------------------------ silver (incremental loader)
def _replayed(spark: SparkSession, folder: str, tables: list[str] | None = None) -> Warehouse:
    """A new warehouse with every drop of the raw feeds promoted one at a time."""
    warehouse = Warehouse(spark, new_workspace(spark, "warehouse"), fresh=True)
    warehouse.replay(RawTables(spark, folder), tables)
    return warehouse


def _loaded_silver(spark: SparkSession, folder: str, name: str, one_at_a_time: bool = True) -> DataFrame:
    """Replay one feed's drops through bronze and silver in a fresh warehouse; the visible silver table."""
    wh = Warehouse(spark, new_workspace(spark, "warehouse"), fresh=True)
    wh.replay(RawTables(spark, folder), tables=[name], one_at_a_time=one_at_a_time)
    return wh.silver.table(name)


def silver_categories(spark, folder):
    """Category reference promoted drop by drop: trimmed, latest arrival per id wins."""
    return _loaded_silver(spark, folder, "category_ref")


def silver_demographics(spark, folder):
    """CRM demographics promoted drop by drop: id prefix dropped, gender mapped, upserted by number."""
    return _loaded_silver(spark, folder, "customer_demographics")


def silver_regions(spark, folder):
    """CRM regions promoted drop by drop: numeric id, regions mapped, upserted by id."""
    return _loaded_silver(spark, folder, "customer_region")


def silver_branches(spark, folder):
    """ERP branches promoted drop by drop: trimmed, upserted by branch id."""
    return _loaded_silver(spark, folder, "store_branches")


def silver_customers(spark, folder):
    """ERP customers promoted drop by drop; a stale or undated row never overwrites."""
    return _loaded_silver(spark, folder, "store_customers")


def silver_customers_catch_up(spark, folder):
    """All customer drops pending at once and promoted in one run: freshest row per id."""
    return _loaded_silver(spark, folder, "store_customers", one_at_a_time=False)


def silver_products_history(spark, folder):
    """Product versions appended drop by drop, intervals rebuilt for the keys each drop touches."""
    return _loaded_silver(spark, folder, "store_products")


def silver_sales(spark, folder):
    """Sales lines cleansed and appended drop by drop."""
    return _loaded_silver(spark, folder, "store_sales")


def late_arriving_sales(spark, folder):
    """Per drop after the first: sales lines ordered before the month the drop covers."""
    return A.late_arriving_sales(RawTables(spark, folder)["store_sales"])


def product_price_changes(spark, folder):
    """Each new product version's cost against the previous version's, with the change in percent."""
    raw = RawTables(spark, folder)["store_products"]
    return price_changes(clean_products(raw)).orderBy("prd_key", "prd_start_dt", "prd_id")


def customer_history_conflicts(spark, folder):
    """Resent customer rows rejected by the create-date guard, with the stored row and the reason."""
    return S.customer_update_conflicts(RawTables(spark, folder)["store_customers"])


def dedup_keep_ties(spark, folder):
    """Every demographics row of the latest arrival per cleansed customer number, ties kept."""
    raw = RawTables(spark, folder)["customer_demographics"]
    kept = _dedup_keep_ties(raw, strip_old_prefix("CID"))
    return kept.select(strip_old_prefix("CID").alias("CID"), "BDATE", "GEN", BATCH_COL,
                       F.col(ARRIVAL_COL).cast("timestamp").alias(ARRIVAL_COL))


def product_history_validation(spark, folder):
    """Per product key: versions, open versions, inverted intervals, repeated versions, validity."""
    h = silver_of(spark, folder).products
    ident = F.struct("prd_id", "prd_nm", "prd_cost", "prd_line", "prd_start_dt")
    per = h.groupBy(F.upper("prd_key").alias("_k")).agg(
        F.min("prd_key").alias("prd_key"), F.count(F.lit(1)).alias("version_count"),
        F.count_if(F.col("prd_end_dt").isNull()).alias("open_count"),
        F.count_if(F.col("prd_end_dt") < F.col("prd_start_dt")).alias("inverted_count"),
        (F.count(F.lit(1)) - F.count_distinct(ident)).alias("repeated_count"))
    valid = (F.col("open_count") == 1) & (F.col("inverted_count") == 0) & (F.col("repeated_count") == 0)
    return per.select("prd_key", "version_count", "open_count", "inverted_count", "repeated_count",
                      valid.alias("valid")).orderBy(F.col("prd_key").asc_nulls_first())


def sales_point_in_time(spark, folder):
    """Each silver sales line with the product version valid on its order date."""
    s = silver_of(spark, folder)
    lines = s.sales.select("sls_ord_num", "sls_prd_key", "sls_order_dt", F.col("sls_sales").alias("sales_amount"))
    return version_on_date(lines, s.products, "sls_prd_key", "sls_order_dt",
                           ["prd_id", "prd_cost", "prd_start_dt", "prd_end_dt"])


def discontinued_product_trend(spark, folder):
    """Monthly sales of products whose last raw version carries a source end date."""
    raw = RawTables(spark, folder)
    ended = last_version_has_end(clean_products(raw["store_products"]))
    sales = S.sales(raw["store_sales"]).where(F.col("sls_order_dt").isNotNull())
    monthly = sales.groupBy(month_start("sls_order_dt").alias("order_month"),
                            match_key("sls_prd_key").alias("_k")).agg(
        F.sum("sls_sales").alias("total_sales"), F.sum("sls_quantity").alias("total_quantity"))
    return (monthly.join(ended, F.col("_k") == F.col("product_key_match"), "inner")
            .select("order_month", "product_number", "total_sales", "total_quantity")
            .orderBy("order_month", "product_number"))


def column_profile(spark, folder):
    raw = RawTables(spark, folder)
    return profile_columns({s.name: raw[s.name] for s in SOURCES})


# ------------------------------------------------------------ gold views
def gold_dim_customers(spark, folder):
    return star_of(spark, folder).view("dim_customers")


def gold_dim_products(spark, folder):
    return star_of(spark, folder).view("dim_products")


def gold_dim_branches(spark, folder):
    return star_of(spark, folder).view("dim_branches")


def gold_dim_product_history(spark, folder):
    """Every price version of each product with its category and the dates on which it was valid, from the published view."""
    warehouse = _replayed(spark, folder, ["store_products", "category_ref"])
    warehouse.publish(product_history=True)
    return spark.table("gold.dim_product_history")


def gold_as_of_drop(spark, folder):
    """Monthly sales per category as the gold layer showed them after each drop, read from one loaded warehouse."""
    return category_sales_as_of_drops(_replayed(spark, folder))


def customer_change_feed(spark, folder):
    """Per drop, the customers that are new or different in the customer dimension, for other systems to read."""
    warehouse = _replayed(spark, folder, ["store_customers", "customer_demographics", "customer_region"])
    return write_customer_changes(warehouse, new_workspace(spark, "customer-changes"))


def gold_fact_sales(spark, folder):
    return star_of(spark, folder).view("fact_sales")


# ------------------------------------------------------------ analytics on the star
def _on_star(fn, *args):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return fn(star_of(spark, folder), *args)
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


distinct_cities = _on_star(A.distinct_cities)
product_hierarchy = _on_star(A.product_hierarchy)
branch_open_range = _on_star(A.branch_open_range)
order_date_range = _on_star(A.order_date_range)
customer_age_range = _on_star(A.customer_age_range, REPORT_AS_OF)
product_date_range = _on_star(A.product_date_range)
sales_measures = _on_star(A.sales_measures)
dimension_counts = _on_star(A.dimension_counts)
customers_by_city = _on_star(A.customers_by_city)
customers_by_gender = _on_star(A.customers_by_gender)
products_by_category = _on_star(A.products_by_category)
avg_cost_by_category = _on_star(A.avg_cost_by_category)
revenue_by_category = _on_star(A.revenue_by_category)
revenue_by_branch = _on_star(A.revenue_by_branch)
revenue_by_customer = _on_star(A.revenue_by_customer)
revenue_by_region = _on_star(A.revenue_by_region)
monthly_trend = _on_star(A.monthly_trend)
monthly_rollup = _on_star(A.monthly_rollup)
monthly_labelled = _on_star(A.monthly_labelled)
product_cost_segments = _on_star(A.product_cost_segments)
customer_segments = _on_star(A.customer_segments)
top_products_ranked = _on_star(A.top_products_ranked)
cumulative_sales = _on_star(A.cumulative_sales)
branch_yoy = _on_star(A.branch_yoy)
product_yoy = _on_star(A.product_yoy)
branch_share = _on_star(A.branch_share)
category_share = _on_star(A.category_share)
branch_directory = _on_star(A.branch_directory)
top_products = _on_star(A.top_products)
top_branches = _on_star(A.top_branches)
bottom_products = _on_star(A.bottom_products)
top_customers = _on_star(A.top_customers)
least_active_customers = _on_star(A.least_active_customers)
kpi_report = _on_star(A.kpi_report)
top_branch_per_month = _on_star(A.top_branch_per_month)
category_margin = _on_star(A.category_margin)
repeat_rate_by_region = _on_star(A.repeat_rate_by_region)
order_value_mom = _on_star(A.order_value_mom)
branch_performance_mom = _on_star(A.branch_performance_mom)
product_performance_mom = _on_star(A.product_performance_mom)
report_customers = _on_star(R.report_customers, REPORT_AS_OF)
report_products = _on_star(R.report_products, REPORT_AS_OF)
report_branches = _on_star(R.report_branches, REPORT_AS_OF)
historical_margin = _on_star(I.historical_margin)
customer_source_exceptions = _on_star(I.customer_source_exceptions)
customer_retention_cohorts = _on_star(I.customer_retention_cohorts)
products_bought_together = _on_star(I.products_bought_together)
sales_cube = _on_star(I.sales_cube)
demand_forecast = _on_star(I.demand_forecast, FORECAST_FROM)
segment_migration = _on_star(I.segment_migration)


def revenue_reconciliation(spark, folder):
    """Sales of each drop from the source lines to the reports; fails if they do not add up to the reports' own totals."""
    raw = RawTables(spark, folder)
    star = Star(SilverSnapshot.rebuild(raw))
    drops = I.revenue_reconciliation(star, raw["store_sales"])
    reports = {"fact_sales": A.sales_measures(star), "product_report": R.report_products(star, REPORT_AS_OF),
               "customer_report": R.report_customers(star, REPORT_AS_OF)}
    found = drops.agg(*[F.sum(c).alias(c) for c in reports]).first()
    for column, report in reports.items():
        total = report.agg(F.sum("total_sales")).first()[0]
        if (found[column] or 0) != (total or 0):
            raise ValueError(f"{column}: the drops add up to {found[column]}, the report to {total}")
    return drops


def product_lifecycle(spark, folder):
    """Active and discontinued products, with their sales before and after the source's end date."""
    raw = RawTables(spark, folder)
    return I.product_lifecycle(clean_products(raw["store_products"]), S.sales(raw["store_sales"]))


def sales_quality_by_drop(spark, folder):
    """Per drop: lines repaired, undated, or with an unknown product, customer or branch."""
    raw = RawTables(spark, folder)
    return A.sales_quality_by_drop(Star(SilverSnapshot.rebuild(raw)), raw["store_sales"])


def sales_measures_approx(spark, folder):
    """Headline measures with HyperLogLog++ distinct counts (about 1% relative error)."""
    return A.sales_measures(star_of(spark, folder), approx=True)


def monthly_trend_approx(spark, folder):
    """Monthly trend with HyperLogLog++ distinct counts (about 1% relative error)."""
    return A.monthly_trend(star_of(spark, folder), approx=True)


def monthly_trend_from_summaries(spark, folder):
    """Monthly trend of a warehouse loaded drop by drop, merged from the sketches that it keeps for each drop's sales."""
    return SalesSummaries(_replayed(spark, folder, ["store_customers", "store_sales"])).monthly_trend()
