"""Exploration, magnitude, ranking, trend, segmentation and share-of-total jobs on the star.

Shape of every plan: aggregate the sales lines first, then join the (much
smaller) aggregate to a dimension, then aggregate again by the dimension
attribute. Sums, counts, minima and maxima decompose, so lines are grouped
by the raw lookup key (product number, customer id, branch id) with
map-side partial aggregation and never join a dimension line by line.
Distinct customers are counted over distinct pairs with the raw id, which are
looked up afterwards and group exactly like the surrogate keys; numbered dimensions are joined only to aggregated rows, and only by jobs
that output a surrogate key. Windows (running totals, ranks, year over
year) only ever see aggregated rows - one per month, branch or product.

Fact-to-dimension joins are left joins from the fact: lines with no match
form one NULL group, and a dimension member with no sales never appears.
Ties in sorted output are broken by the grouping key, ascending, NULL first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.arith import iavg, iavg_over, idiv, percent_text
from ..functions.calendar import as_date, month_start, months, years
from ..functions.cleanse import match_key, repaired_amount, repaired_price, yyyymmdd_to_date
from ..sources.specs import BATCH_COL
from .star import Star


def _asc(c: str) -> Column:
    return F.col(c).asc_nulls_first()


def _desc(c: str) -> Column:
    return F.col(c).desc_nulls_last()


# ------------------------------------------------------------ pre-aggregation
def sales_by_product(star: Star, *aggs: Column, dated_only: bool = False, extra_keys=(),
                     keyed: bool = False) -> DataFrame:
    """Sales aggregated per product number, then attached to the current product (NULL if none).

    ``product_ref`` is the matched product number (NULL for no match);
    ``keyed`` attaches the numbered dimension, adding ``product_key``.
    """
    s = star.silver.sales
    if dated_only:
        s = s.where(F.col("sls_order_dt").isNotNull())
    partial = s.groupBy(match_key("sls_prd_key").alias("_pk"), *extra_keys).agg(*aggs)
    dim = star.products if keyed else star.product_attributes
    prod = dim.select(match_key("product_number").alias("product_ref"), *dim.columns)
    return partial.join(prod, F.col("_pk") == F.col("product_ref"), "left").drop("_pk")


def sales_by_customer(star: Star, *aggs: Column, how: str = "left", dated_only: bool = False,
                      extra_keys=(), keyed: bool = False) -> DataFrame:
    """Sales aggregated per customer id, then attached to the customer (NULL if none)."""
    s = star.silver.sales
    if dated_only:
        s = s.where(F.col("sls_order_dt").isNotNull())
    partial = s.groupBy(F.col("sls_cust_id").alias("_cid"), *extra_keys).agg(*aggs)
    dim = star.customers if keyed else star.customer_attributes
    return partial.join(dim, F.col("_cid") == F.col("customer_id"), how).drop("_cid")


def sales_by_branch(star: Star, *aggs: Column, dated_only: bool = False, extra_keys=()) -> DataFrame:
    """Sales aggregated per branch id, then attached to the branch (NULL if none)."""
    s = star.silver.sales
    if dated_only:
        s = s.where(F.col("sls_order_dt").isNotNull())
    partial = s.groupBy(F.col("sls_store_id").alias("_bid"), *extra_keys).agg(*aggs)
    return partial.join(star.branches, F.col("_bid") == F.col("branch_key"), "left").drop("_bid")


# ------------------------------------------------------------ dimension exploration
def distinct_cities(star: Star) -> DataFrame:
    return star.customer_attributes.select("city").distinct().orderBy(_asc("city"))


def product_hierarchy(star: Star) -> DataFrame:
    cols = ["category_name", "sub_category", "product_name"]
    return star.product_attributes.select(*cols).distinct().orderBy(*[_asc(c) for c in cols])


def branch_directory(star: Star) -> DataFrame:
    cols = ["city", "branch_name", "open_date"]
    return star.branches.select(*cols).orderBy(*[_asc(c) for c in cols])


def branch_open_range(star: Star) -> DataFrame:
    return star.branches.agg(F.min("open_date").alias("first_open_branch"),
                             F.max("open_date").alias("last_open_branch"))


def order_date_range(star: Star) -> DataFrame:
    s = star.silver.sales
    r = s.agg(F.min("sls_order_dt").alias("first_order"), F.max("sls_order_dt").alias("last_order"))
    return r.select("*", months("first_order", "last_order").alias("order_range_months"))


def customer_age_range(star: Star, as_of: dt.date) -> DataFrame:
    r = star.customer_attributes.agg(F.min("birthdate").alias("oldest_birthdate"), F.max("birthdate").alias("youngest_birthdate"))
    ref = as_date(as_of)
    return r.select("oldest_birthdate", years("oldest_birthdate", ref).alias("oldest_age"),
                    "youngest_birthdate", years("youngest_birthdate", ref).alias("youngest_age"))


def product_date_range(star: Star) -> DataFrame:
    return star.product_attributes.agg(F.min("start_date").alias("first_product_date"),
                             F.max("start_date").alias("last_product_date"))


# ------------------------------------------------------------ measures
def distinct_orders(approx: bool = False) -> Column:
    count = F.approx_count_distinct("sls_ord_num", 0.01) if approx else F.count_distinct("sls_ord_num")
    return count.cast("double" if approx else "bigint").alias("total_orders")


def buyers(star: Star, sales: DataFrame, *by: str) -> DataFrame:
    """The distinct ``customer_ref`` of each group of ``sales``: ids that exist as customers.

    Lines are reduced to distinct ids before any of them is looked up.
    """
    ids = star.silver.customer_ids().select(F.col("cst_id").alias("customer_ref"))
    return sales.select(*by, F.col("sls_cust_id").alias("customer_ref")).distinct().join(ids, "customer_ref")


def sales_measures(star: Star, approx: bool = False) -> DataFrame:
    """Headline measures over all lines; ``approx`` estimates the number of orders with HyperLogLog++."""
    totals = star.silver.sales.agg(
        F.sum("sls_sales").alias("total_sales"), F.sum("sls_quantity").alias("total_quantity"),
        iavg("sls_price").alias("avg_price"), F.count("sls_ord_num").alias("total_order_lines"), distinct_orders(approx))
    return _one_row(totals, buyers(star, star.silver.sales).agg(
        F.count("*").cast("double" if approx else "bigint").alias("total_customers")))


def _one_row(*parts: DataFrame) -> DataFrame:
    """Combine one-row aggregates side by side without a cross join (union, then max)."""
    cols = [c for p in parts for c in p.columns]
    kinds = {f.name: f.dataType for p in parts for f in p.schema.fields}
    rows = [p.select(*[F.col(c) if c in p.columns else F.lit(None).cast(kinds[c]).alias(c) for c in cols])
            for p in parts]
    stacked = rows[0]
    for r in rows[1:]:
        stacked = stacked.unionByName(r)
    return stacked.agg(*[F.max(c).alias(c) for c in cols])


def _dimension_counts(star: Star) -> list[DataFrame]:
    """Products (one current version per key), branch rows and customer rows - keys are dense 1..N."""
    return [star.product_attributes.agg(F.count(F.lit(1)).alias("total_products")),
            star.branches.agg(F.count("branch_key").alias("total_branches")),
            star.customer_attributes.agg(F.count(F.lit(1)).alias("total_customers"))]


def dimension_counts(star: Star) -> DataFrame:
    return _one_row(*_dimension_counts(star))


def kpi_report(star: Star) -> DataFrame:
    """Seven headline measures as (measure_name, measure_value) rows."""
    f = star.silver.sales.agg(F.sum("sls_sales").alias("total_sales"), F.sum("sls_quantity").alias("total_quantity"),
                              iavg("sls_price").alias("Average Price"),
                              F.count_distinct("sls_ord_num").alias("Total Orders"))
    names = {"total_products": "Total Products", "total_branches": "Total Branches",
             "total_customers": "Total Customers"}
    parts = [f] + [p.select(*[F.col(c).alias(names[c]) for c in p.columns]) for p in _dimension_counts(star)]
    rows = None
    for p in parts:
        long = p.unpivot([], [F.col(f"`{c}`").cast("bigint").alias(c) for c in p.columns], "measure_name",
                         "measure_value")
        rows = long if rows is None else rows.unionByName(long)
    return rows


# ------------------------------------------------------------ magnitude
def _count_by(df: DataFrame, by: str, measure: str, name: str) -> DataFrame:
    return df.groupBy(by).agg(F.count(measure).alias(name)).orderBy(_desc(name), _asc(by))


def customers_by_city(star: Star) -> DataFrame:
    return _count_by(star.customer_attributes, "city", F.lit(1), "total_customers")


def customers_by_gender(star: Star) -> DataFrame:
    return _count_by(star.customer_attributes, "gender", F.lit(1), "total_customers")


def products_by_category(star: Star) -> DataFrame:
    return _count_by(star.product_attributes, "category_name", F.lit(1), "total_products")


def avg_cost_by_category(star: Star) -> DataFrame:
    return (star.product_attributes.groupBy("category_name").agg(iavg("cost").alias("avg_cost"))
            .orderBy(_desc("avg_cost"), _asc("category_name")))


def revenue_by_category(star: Star) -> DataFrame:
    by_prod = sales_by_product(star, F.sum("sls_sales").alias("_s"))
    return (by_prod.groupBy("category_name").agg(F.sum("_s").alias("total_sales"))
            .orderBy(_desc("total_sales"), _asc("category_name")))


def revenue_by_branch(star: Star) -> DataFrame:
    by_branch = sales_by_branch(star, F.sum("sls_sales").alias("_s"))
    return (by_branch.groupBy("branch_name").agg(F.sum("_s").alias("total_sales"))
            .orderBy(_desc("total_sales"), _asc("branch_name")))


def revenue_by_customer(star: Star) -> DataFrame:
    by_cust = sales_by_customer(star, F.sum("sls_sales").alias("_s"), keyed=True)
    return (by_cust.groupBy("customer_key", "first_name", "last_name").agg(F.sum("_s").alias("total_sales"))
            .orderBy(_desc("total_sales"), _asc("customer_key")))


def revenue_by_region(star: Star) -> DataFrame:
    """Revenue per customer city; an inner join, so lines with no known customer drop out."""
    by_cust = sales_by_customer(star, F.sum("sls_sales").alias("_s"), how="inner")
    return (by_cust.groupBy("city").agg(F.sum("_s").alias("total_revenue"))
            .orderBy(_desc("total_revenue"), _asc("city")))


# ------------------------------------------------------------ change over time
def _by_month(star: Star, approx: bool = False, total: bool = False) -> DataFrame:
    """``(month, total_sales, total_quantity, total_orders, total_customers)`` of dated lines, one row per month.

    With ``total`` there is another row without a month, whose distinct counts are recomputed. Subtotals are taken
    over sums and distinct pairs, so no sales line is copied for them or looked up.
    """
    lines = star.silver.sales.where(F.col("sls_order_dt").isNotNull()).withColumn("month", month_start("sls_order_dt"))
    who, sums = buyers(star, lines, "month"), [F.sum("sls_sales").alias("total_sales"), F.sum("sls_quantity").alias("total_quantity")]
    if total:
        sums = lines.groupBy("month").agg(*sums).rollup("month").agg(F.sum("total_sales").alias("total_sales"), F.sum("total_quantity").alias("total_quantity"))
        orders = lines.select("month", "sls_ord_num").distinct().rollup("month").agg(distinct_orders())
        parts = [sums, orders, who.rollup("month").agg(F.count_distinct("customer_ref").alias("total_customers"))]
    else:
        parts = [lines.groupBy("month").agg(*sums, distinct_orders(approx)),
                 who.groupBy("month").agg(F.count("*").cast("double" if approx else "bigint").alias("total_customers"))]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    columns = ("total_sales", "total_quantity", "total_orders", "total_customers")
    return stacked.groupBy("month").agg(*(F.max(c).alias(c) for c in columns)).fillna(0, ["total_orders", "total_customers"])


def monthly_trend(star: Star, approx: bool = False) -> DataFrame:
    rows = _by_month(star, approx)
    return (rows.select(F.year("month").cast("bigint").alias("order_year"), F.month("month").cast("bigint").alias("order_month"), *rows.columns[1:])
            .orderBy("order_year", "order_month"))


def monthly_rollup(star: Star) -> DataFrame:
    """Monthly measures plus a ``Total`` row whose distinct counts are recomputed over all months."""
    rows = _by_month(star, total=True)
    label = F.coalesce(F.date_format("month", "yyyy-MM-dd"), F.lit("Total"))
    return rows.orderBy(F.col("month").asc_nulls_last()).select(label.alias("order_date"), *rows.columns[1:])


def monthly_labelled(star: Star) -> DataFrame:
    rows = _by_month(star)
    return rows.select(F.date_format("month", "yyyy-MMM").alias("order_date"), *rows.columns[1:]).orderBy("order_date")


def cumulative_sales(star: Star) -> DataFrame:
    """Per month: sales, running total, and an expanding truncated average of monthly average prices."""
    s = star.silver.sales.where(F.col("sls_order_dt").isNotNull())
    monthly = s.groupBy(month_start("sls_order_dt").alias("order_date")).agg(
        F.sum("sls_sales").alias("total_sales"), iavg("sls_price").alias("_avg_price"))
    w = Window.orderBy("order_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select("order_date", "total_sales",
                          F.sum("total_sales").over(w).alias("running_total_sales"),
                          iavg_over("_avg_price", w).alias("moving_average_price")).orderBy("order_date")


def order_value_mom(star: Star) -> DataFrame:
    s = star.silver.sales.where(F.col("sls_order_dt").isNotNull())
    monthly = s.groupBy(month_start("sls_order_dt").alias("order_month")).agg(
        F.sum("sls_sales").alias("total_sales"), F.count_distinct("sls_ord_num").alias("total_orders"))
    aov = idiv("total_sales", "total_orders")
    prev = F.lag("avg_order_value").over(Window.orderBy("order_month"))
    return (monthly.withColumn("avg_order_value", aov)
            .select("order_month", "total_sales", "total_orders", "avg_order_value",
                    prev.alias("prev_avg_order_value"))
            .withColumn("mom_change", F.col("avg_order_value") - F.col("prev_avg_order_value"))
            .orderBy("order_month"))


# ------------------------------------------------------------ performance (year over year, month over month)
def _performance(rows: DataFrame, period: str, entity: list[str], partition: str, prev_name: str) -> DataFrame:
    """Compare each period's sales with the entity's own average and its previous period with sales."""
    whole = Window.partitionBy(partition)
    ordered = Window.partitionBy(partition).orderBy(period)
    avg = iavg_over("current_sales", whole)
    prev = F.lag("current_sales").over(ordered)
    out = rows.select(period, *entity, "current_sales", avg.alias("avg_sales"), prev.alias(f"pr_{prev_name}_sales"))
    diff_avg = F.col("current_sales") - F.col("avg_sales")
    diff_prev = F.col("current_sales") - F.col(f"pr_{prev_name}_sales")
    return out.select(
        period, *entity, "current_sales", "avg_sales", diff_avg.alias("diff_avg"),
        F.when(diff_avg > 0, "Above Avg").when(diff_avg < 0, "Below Avg").otherwise("Avg").alias("avg_change"),
        f"pr_{prev_name}_sales", diff_prev.alias(f"diff_pr_{prev_name}_sales"),
        F.when(diff_prev > 0, "Increase").when(diff_prev < 0, "Decrease").otherwise("No Change")
        .alias(f"pr_{prev_name}_change"))


def branch_yoy(star: Star) -> DataFrame:
    year = F.year("sls_order_dt").cast("bigint").alias("order_year")
    rows = (sales_by_branch(star, F.sum("sls_sales").alias("_s"), dated_only=True, extra_keys=[year])
            .groupBy("order_year", "branch_name").agg(F.sum("_s").alias("current_sales")))
    return _performance(rows, "order_year", ["branch_name"], "branch_name", "year").orderBy(
        _asc("branch_name"), "order_year")


def product_yoy(star: Star) -> DataFrame:
    year = F.year("sls_order_dt").cast("bigint").alias("order_year")
    rows = (sales_by_product(star, F.sum("sls_sales").alias("_s"), dated_only=True, extra_keys=[year], keyed=True)
            .groupBy("order_year", "product_key", "product_name").agg(F.sum("_s").alias("current_sales")))
    return _performance(rows, "order_year", ["product_key", "product_name"], "product_key", "year").orderBy(
        _asc("product_name"), "order_year", _asc("product_key"))


def branch_performance_mom(star: Star) -> DataFrame:
    month = month_start("sls_order_dt").alias("order_month")
    rows = (sales_by_branch(star, F.sum("sls_sales").alias("_s"), dated_only=True, extra_keys=[month])
            .groupBy("order_month", "branch_name").agg(F.sum("_s").alias("current_sales")))
    return _performance(rows, "order_month", ["branch_name"], "branch_name", "month").orderBy(
        _asc("branch_name"), "order_month")


def product_performance_mom(star: Star) -> DataFrame:
    month = month_start("sls_order_dt").alias("order_month")
    rows = (sales_by_product(star, F.sum("sls_sales").alias("_s"), dated_only=True, extra_keys=[month],
                             keyed=True)
            .groupBy("order_month", "product_key", "product_name").agg(F.sum("_s").alias("current_sales")))
    return _performance(rows, "order_month", ["product_key", "product_name"], "product_key", "month").orderBy(
        _asc("product_name"), "order_month", _asc("product_key"))


# ------------------------------------------------------------ part to whole
def _share(rows: DataFrame, by: str, part: str) -> DataFrame:
    overall = F.sum(part).over(Window.partitionBy())
    return (rows.select(by, part, overall.alias("overall_sales"))
            .select(by, part, "overall_sales", percent_text(part, "overall_sales").alias("percentage_of_total"))
            .orderBy(_desc(part), _asc(by)))


def branch_share(star: Star) -> DataFrame:
    rows = (sales_by_branch(star, F.sum("sls_sales").alias("_s"))
            .groupBy("branch_name").agg(F.sum("_s").alias("branch_sales")))
    return _share(rows, "branch_name", "branch_sales")


def category_share(star: Star) -> DataFrame:
    rows = (sales_by_product(star, F.sum("sls_sales").alias("_s"))
            .groupBy("category_name").agg(F.sum("_s").alias("category_sales")))
    return _share(rows, "category_name", "category_sales")


# ------------------------------------------------------------ segmentation
COST_BANDS = [(1000, "Below 1000", "lt"), (5000, "1000-5000", "le"), (15000, "5000-15000", "le"),
              (50000, "15000-50000", "le")]


def cost_band(cost: Column) -> Column:
    """Cost band, first match wins: < 1000, <= 5000, <= 15000, <= 50000, else above 50000."""
    expr = None
    for bound, label, op in COST_BANDS:
        cond = cost < bound if op == "lt" else cost <= bound
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise("Above 50000")


def product_cost_segments(star: Star) -> DataFrame:
    p = star.product_attributes.where(F.col("cost").isNotNull())
    return (p.groupBy(cost_band(F.col("cost")).alias("cost_range")).agg(F.count(F.lit(1)).alias("total_products"))
            .orderBy(_desc("total_products"), _asc("cost_range")))


SEGMENTS = ("New", "Regular", "VIP")


def customer_segment(spend: Column, lifespan: Column) -> Column:
    """VIP: spend > 120000, or lifespan > 12 and spend > 75000; Regular: lifespan > 6 and spend > 20000."""
    return (F.when((spend > 120000) | ((lifespan > 12) & (spend > 75000)), "VIP")
            .when((lifespan > 6) & (spend > 20000), "Regular").otherwise("New"))


def customer_segments(star: Star) -> DataFrame:
    """Customers per segment over all lines (undated included); the NULL customer is segmented, not counted."""
    per_id = star.silver.sales.groupBy("sls_cust_id").agg(
        F.sum("sls_sales").alias("spend"), F.min("sls_order_dt").alias("_first"), F.max("sls_order_dt").alias("_last"))
    ids = star.silver.customer_ids().select(F.col("cst_id").alias("customer_ref"))
    per_cust = per_id.join(ids, F.col("sls_cust_id") == F.col("customer_ref"), "left").groupBy("customer_ref").agg(
        F.sum("spend").alias("spend"), F.min("_first").alias("_first"), F.max("_last").alias("_last"))
    seg = customer_segment(F.col("spend"), months("_first", "_last"))
    return (per_cust.groupBy(seg.alias("customer_segment")).agg(F.count("customer_ref").alias("total_customers"))
            .orderBy(_desc("total_customers"), _asc("customer_segment")))


def repeat_rate_by_region(star: Star) -> DataFrame:
    """Per city: buyers, buyers with two or more distinct orders, and their ratio."""
    per_id = sales_by_customer(star, F.count_distinct("sls_ord_num").alias("_orders"), how="inner")
    return per_id.groupBy("city").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(F.col("_orders") >= 2).alias("repeat_buyers"),
    ).withColumn("repeat_rate", F.col("repeat_buyers") / F.col("buyers")).orderBy(_asc("city"))


def category_margin(star: Star) -> DataFrame:
    """Revenue, cost of goods (unit cost x quantity) and margin per category, for products with a cost."""
    by_prod = sales_by_product(star, F.sum("sls_sales").alias("_s"), F.sum("sls_quantity").alias("_q"))
    known = by_prod.where(F.col("product_ref").isNotNull() & F.col("cost").isNotNull())
    out = known.groupBy("category_name").agg(F.sum("_s").alias("revenue"),
                                             F.sum(F.col("cost") * F.col("_q")).alias("cost"))
    return out.withColumn("margin", F.col("revenue") - F.col("cost")).orderBy(_desc("margin"), _asc("category_name"))


# ------------------------------------------------------------ ranking
def _product_totals(star: Star) -> DataFrame:
    return (sales_by_product(star, F.sum("sls_sales").alias("_s"), keyed=True)
            .groupBy("product_key", "product_name").agg(F.sum("_s").alias("total_sales")))


def top_products(star: Star, n: int = 5) -> DataFrame:
    return _product_totals(star).orderBy(_desc("total_sales"), _asc("product_key")).limit(n)


def bottom_products(star: Star, n: int = 5) -> DataFrame:
    return _product_totals(star).orderBy(_asc("total_sales"), _asc("product_key")).limit(n)


def top_products_ranked(star: Star, n: int = 5) -> DataFrame:
    """Dense rank by revenue; ties add rows.

    The ``n`` highest totals are found first and numbered; products are then looked up among those ``n`` rows.
    """
    totals = _product_totals(star)
    highest = totals.select(F.col("total_sales").alias("_total")).distinct().orderBy(_desc("_total")).limit(n)
    ranks = highest.withColumn("product_rank", F.row_number().over(Window.orderBy(_desc("_total"))).cast("bigint"))
    return (totals.join(F.broadcast(ranks), F.col("total_sales").eqNullSafe(F.col("_total"))).drop("_total")
            .orderBy("product_rank", _asc("product_key")))


def top_branches(star: Star, n: int = 3) -> DataFrame:
    """Branches with the most sales lines (lines, not distinct orders)."""
    rows = (sales_by_branch(star, F.count(F.lit(1)).alias("_n"))
            .groupBy("branch_name").agg(F.sum("_n").cast("bigint").alias("total_orders")))
    return rows.orderBy(_desc("total_orders"), _asc("branch_name")).limit(n)


def top_customers(star: Star, n: int = 10) -> DataFrame:
    rows = (sales_by_customer(star, F.sum("sls_sales").alias("_s"), keyed=True)
            .groupBy("customer_key", "first_name", "last_name").agg(F.sum("_s").alias("total_revenue"))
            .where(F.col("customer_key").isNotNull()))
    return rows.orderBy(_desc("total_revenue"), _asc("customer_key")).limit(n)


def least_active_customers(star: Star, n: int = 5) -> DataFrame:
    """Customers with the fewest distinct orders; lines with no known customer form one NULL group."""
    orders = star.silver.sales.select("sls_cust_id", "sls_ord_num").distinct()
    ids = star.silver.customer_ids().select(F.col("cst_id").alias("customer_ref"))
    per = orders.join(ids, F.col("sls_cust_id") == F.col("customer_ref"), "left").groupBy("customer_ref").agg(distinct_orders())
    names = star.customers.select("customer_id", "customer_key", "first_name", "last_name")
    rows = per.join(names, F.col("customer_ref") == F.col("customer_id"), "left").select(
        "customer_key", "first_name", "last_name", "total_orders")
    return rows.orderBy(_asc("total_orders"), _asc("customer_key")).limit(n)


def top_branch_per_month(star: Star) -> DataFrame:
    """The highest-revenue branch of each month; ties all kept, NULL totals never win over a number."""
    s = star.silver.sales.where(F.col("sls_order_dt").isNotNull())
    monthly = s.groupBy(month_start("sls_order_dt").alias("order_month"),
                        F.col("sls_store_id").alias("branch_key")).agg(F.sum("sls_sales").alias("total_sales"))
    rank = F.rank().over(Window.partitionBy("order_month").orderBy(_desc("total_sales")))
    best = monthly.withColumn("_r", rank).where(F.col("_r") == 1).drop("_r")
    names = star.branches.select(F.col("branch_key").alias("_bk"), "branch_name")
    return (best.join(names, F.col("branch_key") == F.col("_bk"), "left")
            .select("order_month", "branch_key", "branch_name", "total_sales")
            .orderBy("order_month", _asc("branch_key")))


# ------------------------------------------------------------ data quality
def sales_quality_by_drop(star: Star, raw_sales: DataFrame) -> DataFrame:
    """Per drop: sales lines, and how many had their amount or price repaired, an unreadable order
    date, or a product, customer or branch that matches nothing.

    One pass over the raw lines with the cleansing expressions side by side,
    existence lookups against the key sets, and a partial aggregation per drop.
    """
    a, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    lines = raw_sales.select(
        F.col(BATCH_COL), F.col("dwh_added_time"),
        (~a.eqNullSafe(repaired_amount(a, q, p))).alias("_amt"),
        (~p.eqNullSafe(repaired_price(a, q, p))).alias("_prc"),
        yyyymmdd_to_date("sls_order_dt").isNull().alias("_date"),
        match_key(F.trim("sls_prd_key")).alias("_pk"), F.col("sls_cust_id"), F.col("sls_store_id"))
    s = star.silver
    ids = s.customer_ids().select(F.col("cst_id").alias("_cid"))
    refs = s.current_product_numbers()
    branches = s.branches.where(F.col("branch_id").isNotNull()).select(F.col("branch_id").alias("_bid"))
    checked = (lines.join(refs, F.col("_pk") == F.col("product_ref"), "left")
               .join(ids, F.col("sls_cust_id") == F.col("_cid"), "left")
               .join(branches, F.col("sls_store_id") == F.col("_bid"), "left"))
    return (checked.groupBy(BATCH_COL).agg(
        F.min("dwh_added_time").alias("_arrival"), F.count(F.lit(1)).alias("lines"),
        F.count_if("_amt").alias("amount_repaired"), F.count_if("_prc").alias("price_repaired"),
        F.count_if("_date").alias("order_date_missing"),
        F.count_if(F.col("product_ref").isNull()).alias("unknown_product"),
        F.count_if(F.col("_cid").isNull()).alias("unknown_customer"),
        F.count_if(F.col("_bid").isNull()).alias("unknown_branch"))
        .orderBy("_arrival").drop("_arrival"))


def late_arriving_sales(raw_sales: DataFrame) -> DataFrame:
    """Per drop after the first: lines ordered before the month the drop covers, and how late.

    A drop covers the calendar month before its arrival month (the first
    drop carries all history and is not judged). ``late_lines`` have an
    order month earlier than the covered month; ``max_months_late`` is the
    largest calendar-month gap. Drop arrivals are one small aggregation; the
    lines are then counted per drop with a partial aggregation.
    """
    s = raw_sales.select(BATCH_COL, "dwh_added_time", yyyymmdd_to_date("sls_order_dt").alias("_d"))
    drops = s.groupBy(BATCH_COL).agg(F.min("dwh_added_time").alias("_arrival"))
    first = drops.agg(F.min("_arrival").alias("_first"))
    judged = (drops.join(F.broadcast(first), F.col("_arrival") > F.col("_first"), "inner")
              .select(F.col(BATCH_COL).alias("_b"), "_arrival",
                      F.add_months(month_start(F.col("_arrival").cast("date")), -1).alias("covered_month")))
    per = s.join(F.broadcast(judged), F.col(BATCH_COL) == F.col("_b"), "inner")
    gap = months(month_start("_d"), "covered_month")
    return (per.groupBy(BATCH_COL, "covered_month").agg(
        F.min("_arrival").alias("_arrival"), F.count(F.lit(1)).alias("lines"), F.count("_d").alias("dated_lines"),
        F.count_if(gap > 0).alias("late_lines"), F.max(F.when(gap > 0, gap)).alias("max_months_late"))
        .orderBy("_arrival").select(F.col(BATCH_COL).alias("batch_name"), "covered_month", "lines", "dated_lines",
                                    "late_lines", "max_months_late"))
