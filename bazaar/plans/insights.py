"""Jobs on margins over time, product life, customer data gaps, retention, segments, baskets, the sales cube, demand and reconciliation.

Lines are reduced before they are compared: to one row per customer and month, per order and product,
or per combination of dimension values. Only the price history join of ``historical_margin`` works on single lines.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import as_date, month_start, months
from ..functions.cleanse import match_key, repaired_amount, yyyymmdd_to_date
from ..operators.history import version_on_date
from ..operators.keys import parts_of
from ..operators.subsets import distinct_per_subset
from ..session import new_workspace
from ..sources.specs import ARRIVAL_COL, BATCH_COL
from .analytics import SEGMENTS, customer_segment
from .star import Star


def _total(c: Column | str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def historical_margin(star: Star) -> DataFrame:
    """Sales, cost and margin per month and category, at the product cost valid on each order date.

    Lines without a known cost, quantity or amount count in ``total_sales`` only.
    """
    s = star.silver
    lines = s.sales.where(F.col("sls_order_dt").isNotNull()).select("sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_sales", "sls_quantity")
    lines = version_on_date(lines, s.products, "sls_prd_key", "sls_order_dt", ["prd_cost"])
    cost = F.col("prd_cost") * F.col("sls_quantity")
    costed = cost.isNotNull() & F.col("sls_sales").isNotNull()
    per = lines.groupBy(month_start("sls_order_dt").alias("order_month"), match_key(F.substring("sls_prd_key", 1, 7)).alias("_k")).agg(
        F.sum("sls_sales").alias("_total"), F.sum(F.when(costed, F.col("sls_sales"))).alias("_costed"), F.sum(F.when(costed, cost)).alias("_cost"))
    names = s.categories.select(match_key("ID").alias("_ck"), F.col("CAT").alias("category_name"))
    return (per.join(names, F.col("_k") == F.col("_ck"), "left").groupBy("order_month", "category_name")
            .agg(_total("_total").alias("total_sales"), _total("_costed").alias("costed_sales"), _total("_cost").alias("cost"))
            .withColumn("margin", F.col("costed_sales") - F.col("cost")).orderBy("order_month", F.col("category_name").asc_nulls_first()))


def product_lifecycle(versions: DataFrame, sales: DataFrame) -> DataFrame:
    """Per product: first start, the source's end date of its last version, and its sales up to and after that end.

    ``versions`` are cleansed product rows that still carry their source end date.
    """
    last = F.max(F.struct("prd_start_dt", "prd_id", "prd_nm", "prd_end_dt"))
    products = versions.groupBy(match_key("prd_key").alias("_k")).agg(
        F.min("prd_key").alias("product_number"), F.min("prd_start_dt").alias("first_start_date"), last.alias("_last"))
    # One row per product and day, so that the end date is compared with days and not with single lines.
    daily = sales.groupBy(match_key("sls_prd_key").alias("_sk"), "sls_order_dt").agg(F.sum("sls_sales").alias("_sales"))
    end = F.col("_last.prd_end_dt")
    return (products.join(daily, F.col("_k") == F.col("_sk"), "left").groupBy("_k", "product_number", "first_start_date", "_last").agg(
        F.max("sls_order_dt").alias("last_sale_date"), _total("_sales").alias("total_sales"),
        F.coalesce(F.sum(F.when(F.col("sls_order_dt") > end, F.col("_sales"))), F.lit(0)).alias("sales_after_end"))
        .select("product_number", F.col("_last.prd_nm").alias("product_name"), "first_start_date", end.alias("end_date"),
                end.isNotNull().alias("discontinued"), "last_sale_date", "total_sales", "sales_after_end")
        .orderBy(F.col("product_number").asc_nulls_first()))


def customer_source_exceptions(star: Star) -> DataFrame:
    """Customer references without a counterpart in another source, and customers whose gender differs between sources."""
    s = star.silver
    c = s.customers.select("cst_id", match_key("cst_key").alias("_number"), "cst_gndr")
    d = s.demographics.select(match_key("CID").alias("_cid"), "GEN")
    r = s.regions.select("CID")
    known, sexes = F.col("cst_id") == F.col("CID"), ("Male", "Female")
    sold = s.sales.groupBy("sls_cust_id").agg(F.count("*").alias("_n"))

    def found(rows: DataFrame, issue: str, reference: str, n: Column | None = None) -> DataFrame:
        return rows.groupBy(F.col(reference).cast("string").alias("reference")).agg(
            F.sum(F.lit(1) if n is None else n).cast("bigint").alias("records")).select(F.lit(issue).alias("issue"), "reference", "records")

    differs = c.join(d, F.col("_number") == F.col("_cid")).where(
        F.col("cst_gndr").isin(*sexes) & F.col("GEN").isin(*sexes) & (F.col("cst_gndr") != F.col("GEN")))
    parts = [
        found(c.join(d, F.col("_number") == F.col("_cid"), "left_anti"), "no demographics", "cst_id"),
        found(c.join(r, known, "left_anti"), "no region", "cst_id"),
        found(differs, "gender differs", "cst_id"),
        found(d.join(c, F.col("_number") == F.col("_cid"), "left_anti"), "demographics only", "_cid"),
        found(r.join(c, known, "left_anti"), "region only", "CID"),
        found(sold.join(c, F.col("sls_cust_id") == F.col("cst_id"), "left_anti"), "sales only", "sls_cust_id", F.col("_n"))]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.union(part)
    return rows.orderBy("issue", F.col("reference").asc_nulls_first())


def customer_retention_cohorts(star: Star) -> DataFrame:
    """Per city and month of first purchase: the customers who buy again in each later month, up to the last month with sales."""
    active = (star.silver.sales.where(F.col("sls_order_dt").isNotNull())
              .groupBy("sls_cust_id", month_start("sls_order_dt").alias("_month")).agg(F.lit(1).alias("_one"))
              .join(star.customer_attributes.select("customer_id", "city"), F.col("sls_cust_id") == F.col("customer_id")))
    first = F.min("_month").over(Window.partitionBy("customer_id"))
    counts = (active.withColumn("cohort_month", first).groupBy("city", "cohort_month", months("cohort_month", "_month").alias("months_since"))
              .agg(F.count("*").alias("active_customers")))
    # From here on there is one row per city, cohort and month at most.
    latest = F.max(F.add_months("cohort_month", F.col("months_since").cast("int"))).over(Window.partitionBy())
    cohorts = (counts.withColumn("_latest", latest).where("months_since = 0")
               .select("city", "cohort_month", F.explode(F.sequence(F.lit(0).cast("bigint"), months("cohort_month", "_latest"))).alias("months_since"),
                       F.col("active_customers").alias("cohort_size")))
    same = F.col("k.city").eqNullSafe(F.col("n.city")) & (F.col("k.cohort_month") == F.col("n.cohort_month")) & (
        F.col("k.months_since") == F.col("n.months_since"))
    buyers = F.coalesce("active_customers", F.lit(0).cast("bigint"))
    return (cohorts.alias("k").join(counts.alias("n"), same, "left").select(
        "k.city", "k.cohort_month", "k.months_since", "cohort_size", buyers.alias("active_customers"), (buyers / F.col("cohort_size")).alias("retention_rate"))
        .orderBy(F.col("city").asc_nulls_first(), "cohort_month", "months_since"))


def products_bought_together(star: Star, least_orders: int = 10) -> DataFrame:
    """Pairs of products in at least ``least_orders`` common orders whose lift is above 1.

    An order is its set of products. Orders with equal sets are one basket with a weight, and a product in fewer
    than ``least_orders`` orders can be in no such pair, so it leaves the baskets before pairs are made.
    """
    items = (star.fact(["product"]).where("order_number IS NOT NULL AND product_key IS NOT NULL")
             .select("order_number", "product_key").distinct())
    per_product = items.groupBy("product_key").agg(F.count("*").alias("orders"))
    frequent = items.join(per_product.where(F.col("orders") >= least_orders).select("product_key"), "product_key")
    baskets = (frequent.groupBy("order_number").agg(F.array_sort(F.collect_list("product_key")).alias("_items"))
               .where(F.size("_items") > 1).groupBy("_items").agg(F.count("*").alias("_n")))
    rest = F.slice("_items", F.col("_i") + 2, F.size("_items"))
    pairs = (baskets.select("_items", "_n", F.posexplode("_items").alias("_i", "product_a"))
             .select("product_a", F.explode(rest).alias("product_b"), "_n")
             .groupBy("product_a", "product_b").agg(F.sum("_n").alias("orders_together")).where(F.col("orders_together") >= least_orders))
    orders = items.agg(F.count_distinct("order_number").alias("_orders"))  # one row
    names = star.products.select("product_key", "product_name").join(per_product, "product_key")
    for side in ("a", "b"):
        pairs = pairs.join(names.select(F.col("product_key").alias(f"product_{side}"), F.col("product_name").alias(f"name_{side}"),
                                        F.col("orders").alias(f"orders_{side}")), f"product_{side}")
    lift = F.col("orders_together").cast("double") * F.col("_orders") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return (pairs.withColumn("_orders", orders.scalar()).withColumn("lift", lift).where("lift > 1")
            .select("product_a", "product_b", "name_a", "name_b", "orders_together", "orders_a", "orders_b", "lift").orderBy("product_a", "product_b"))


def sales_cube(star: Star) -> DataFrame:
    """Sales by month, branch, category and customer city with every subtotal; ``all_*`` marks a dimension summed over.

    Distinct orders and customers are counted anew for each row. Only the amounts, which add up, are first reduced to
    one row per combination of dimension values.
    """
    dims = {"order_month": "all_months", "branch_name": "all_branches", "category_name": "all_categories", "city": "all_cities"}
    products = star.product_attributes.select(match_key("product_number").alias("_pk"), "category_name")
    customers = star.customer_attributes.select("customer_id", "city")
    branches = star.branches.select("branch_key", "branch_name")
    lines = (star.silver.sales.select("sls_ord_num", "sls_cust_id", "sls_store_id", match_key("sls_prd_key").alias("_k"),
                          month_start("sls_order_dt").alias("order_month"), "sls_sales", "sls_quantity")
             .join(products, F.col("_k") == F.col("_pk"), "left").join(branches, F.col("sls_store_id") == F.col("branch_key"), "left")
             .groupBy("sls_ord_num", "sls_cust_id", "order_month", "branch_name", "category_name")
             .agg(F.sum("sls_sales").alias("_sales"), F.sum("sls_quantity").alias("_quantity")))
    spark, path = lines.sparkSession, new_workspace(lines.sparkSession, "cube")
    lines.join(customers, F.col("sls_cust_id") == F.col("customer_id"), "left").drop("sls_cust_id").write.parquet(path)  # read three times
    rows = spark.read.parquet(path)
    n = parts_of(rows)
    sums = (rows.groupBy(*dims).agg(F.sum("_sales").alias("_sales"), F.sum("_quantity").alias("_quantity")).cube(*dims)
            .agg(F.grouping_id().alias("grouping"), F.sum("_sales").alias("total_sales"), F.sum("_quantity").alias("total_quantity")))
    parts = [sums, *(distinct_per_subset(rows, key, list(dims), name, n) for key, name in (("sls_ord_num", "total_orders"), ("customer_id", "total_customers")))]
    measures = ["total_sales", "total_quantity", "total_orders", "total_customers"]
    cube = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).groupBy(*dims, "grouping").agg(*[F.sum(m).alias(m) for m in measures])
    flags = [(F.col("grouping").bitwiseAND(8 >> i) != 0).alias(flag) for i, flag in enumerate(dims.values())]
    return cube.select(*dims, *flags, *measures[:2], *[F.coalesce(m, F.lit(0)).cast("bigint").alias(m) for m in measures[2:]])


def demand_forecast(star: Star, start: dt.date, horizon: int = 3) -> DataFrame:
    """Quantity per product for each of ``horizon`` months from ``start`` on, next to what was sold.

    Products sold in the year before ``start`` are forecast from lines ordered before it: the mean monthly
    quantity of the last half year, moved by how all sales together stood in that month of the year before
    compared with the half year that led up to ``start`` a year earlier.
    """
    month, begin = F.col("order_month"), as_date(start)
    monthly = (star.silver.sales.where(F.col("sls_order_dt").between(F.add_months(begin, -24), F.date_sub(F.add_months(begin, horizon), 1)))
               .groupBy(match_key("sls_prd_key").alias("_k"), month_start("sls_order_dt").alias("order_month"))
               .agg(F.coalesce(F.sum("sls_quantity"), F.lit(0)).alias("quantity")))

    def within(first: int, last: int) -> Column:
        return (month >= F.add_months(begin, first)) & (month < F.add_months(begin, last))

    recent = F.coalesce(F.sum(F.when(within(-6, 0), F.col("quantity"))), F.lit(0)) / 6
    actual = [F.coalesce(F.sum(F.when(within(i, i + 1), F.col("quantity"))), F.lit(0)) for i in range(horizon)]
    products = monthly.groupBy("_k").agg(recent.alias("_recent"), F.array(*actual).alias("_actual"), F.max(within(-12, 0)).alias("_sold")).where("_sold")
    before = F.sum(F.when(within(-18, -12), F.col("quantity"))) / 6
    season = monthly.agg(F.array(*[F.coalesce(F.sum(F.when(within(i - 12, i - 11), F.col("quantity"))) / F.nullif(before, F.lit(0)), F.lit(1.0))
                                   for i in range(horizon)]).alias("_season"))  # one row
    numbers = star.product_attributes.select(match_key("product_number").alias("_pk"), "product_number")
    return (products.join(numbers, F.col("_k") == F.col("_pk")).withColumn("_season", season.scalar())
            .select("product_number", "_recent", "_season", F.posexplode("_actual").alias("_i", "actual_quantity"))
            .select("product_number", F.add_months(begin, F.col("_i")).alias("order_month"),
                    F.greatest(F.lit(0.0), F.col("_recent") * F.element_at("_season", F.col("_i") + 1)).alias("forecast_quantity"),
                    F.col("actual_quantity").cast("bigint").alias("actual_quantity")).orderBy("product_number", "order_month"))


def segment_migration(star: Star) -> DataFrame:
    """Customers by the segment they held at the end of the previous quarter with sales and at the end of this one.

    A segment changes only in a quarter with a purchase, so only those are worked out for each customer. The others
    stay where they were: their number is what a segment held before the quarter, less its buyers of the quarter.
    """
    s = star.silver
    # A customer's lines meet once, for the sums, the lookup and the window, in tasks whose size does not grow with the table.
    lines = s.sales.where("sls_order_dt IS NOT NULL AND sls_cust_id IS NOT NULL").select("sls_cust_id", "sls_order_dt", "sls_sales")
    lines = lines.repartition(parts_of(s.sales), "sls_cust_id")
    per = lines.groupBy("sls_cust_id", F.trunc("sls_order_dt", "quarter").alias("quarter_start")).agg(
        F.sum("sls_sales").alias("_spend"), F.min("sls_order_dt").alias("_first"), F.max("sls_order_dt").alias("_last"))
    per = per.join(s.customer_ids(), F.col("sls_cust_id") == F.col("cst_id"), "left_semi")
    by_quarter = Window.partitionBy("sls_cust_id").orderBy("quarter_start")
    segment = customer_segment(F.sum("_spend").over(by_quarter), months(F.min("_first").over(by_quarter), F.col("_last")))
    buyers = (per.withColumn("to_segment", segment).withColumn("from_segment", F.lag("to_segment").over(by_quarter))
              .groupBy("quarter_start", "from_segment", "to_segment").agg(F.count("*").alias("customers")))

    change = F.explode(F.array(F.struct(F.col("to_segment").alias("segment"), F.col("customers").alias("joined"), F.lit(0).alias("left")),
                               F.struct(F.col("from_segment").alias("segment"), F.lit(0).alias("joined"), F.col("customers").alias("left"))))
    known = F.explode(F.array(*map(F.lit, SEGMENTS))).alias("segment")
    changes = buyers.select("quarter_start", change.alias("c")).select("quarter_start", "c.*").where("segment IS NOT NULL")
    changes = changes.unionByName(buyers.select("quarter_start").distinct().select("quarter_start", known, F.lit(0).alias("joined"), F.lit(0).alias("left")))
    earlier = Window.partitionBy("segment").orderBy("quarter_start").rowsBetween(Window.unboundedPreceding, -1)
    held = F.coalesce(F.sum(F.col("joined") - F.col("left")).over(earlier), F.lit(0))
    idle = changes.groupBy("quarter_start", "segment").agg(F.sum("joined").alias("joined"), F.sum("left").alias("left")).select(
        "quarter_start", F.col("segment").alias("from_segment"), F.col("segment").alias("to_segment"), (held - F.col("left")).alias("customers"))
    return (buyers.unionByName(idle).groupBy("quarter_start", "from_segment", "to_segment").agg(F.sum("customers").alias("customers"))
            .where("customers > 0").orderBy("quarter_start", F.col("from_segment").asc_nulls_first(), "to_segment"))


def revenue_reconciliation(star: Star, raw_sales: DataFrame) -> DataFrame:
    """How the sales of each drop's source lines become those of the fact and of the product and customer reports.

    ``repaired`` is what cleansing adds to the source's amounts. Lines without an order date or a known customer are in
    no report, and the customer report also leaves out customers without a birth date. Lines are summed per drop and
    customer before customers are looked up.
    """
    amount = repaired_amount(F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price"))
    dated = yyyymmdd_to_date("sls_order_dt").isNotNull()
    per = raw_sales.groupBy(F.col(BATCH_COL).alias("batch_name"), "sls_cust_id").agg(
        F.min(ARRIVAL_COL).alias("_arrival"), F.sum("sls_sales").alias("_source"), F.sum(amount).alias("_fact"), F.sum(F.when(dated, amount)).alias("_dated"))
    known = star.customer_attributes.where("customer_id IS NOT NULL").select("customer_id", F.col("birthdate").isNull().alias("_ageless"))
    per = per.join(known, F.col("sls_cust_id") == F.col("customer_id"), "left")
    sums = per.groupBy("batch_name").agg(
        F.min("_arrival").alias("_arrival"), _total("_source").alias("source_sales"), _total("_fact").alias("fact_sales"), _total("_dated").alias("_dated"),
        _total(F.when(F.col("customer_id").isNull(), F.col("_dated"))).alias("no_customer"),
        _total(F.when(F.col("_ageless"), F.col("_dated"))).alias("no_birthdate"))
    report = F.col("_dated") - F.col("no_customer")
    return sums.orderBy("_arrival", "batch_name").select(
        "batch_name", "source_sales", (F.col("fact_sales") - F.col("source_sales")).alias("repaired"), "fact_sales",
        (F.col("fact_sales") - F.col("_dated")).alias("undated"), "no_customer", report.alias("product_report"), "no_birthdate",
        (report - F.col("no_birthdate")).alias("customer_report"))
