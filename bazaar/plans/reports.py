"""Customer, product and branch reports: one row per entity with lifetime metrics.

Each report groups the sales lines once per entity, by the business key
checked against the dimension, joins the numbered dimension to those
per-entity rows, then derives segments and ratios with plain column
expressions. ``as_of`` replaces the wall clock so reports are
reproducible.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.arith import idiv, round_half_up
from ..functions.calendar import as_date, months, years
from ..functions.cleanse import match_key
from .analytics import customer_segment
from .star import Star


def age_group(age) -> F.Column:
    return (F.when(age < 20, "Under 20").when(age <= 29, "20-29").when(age <= 39, "30-39")
            .when(age <= 49, "40-49").otherwise("50 and above"))


def product_segment(sales) -> F.Column:
    return F.when(sales > 700000, "High-Performer").when(sales >= 250000, "Mid-Range").otherwise("Low-Performer")


def report_customers(star: Star, as_of: dt.date) -> DataFrame:
    """Per buying customer with a known birth date: orders, spend, age group, segment, recency.

    Lines are aggregated per customer id first, and to distinct pairs of customer and product for
    the count of known products; the dimensions are joined to those rows only.
    """
    ref = as_date(as_of)
    lines = star.silver.sales.where(F.col("sls_order_dt").isNotNull() & F.col("sls_cust_id").isNotNull())
    known = (lines.select("sls_cust_id", match_key("sls_prd_key").alias("product_ref")).distinct()
             .join(star.silver.current_product_numbers(), "product_ref", "left_semi")
             .groupBy("sls_cust_id").agg(F.count("*").alias("_products")))
    per = lines.groupBy("sls_cust_id").agg(
        F.count_distinct("sls_ord_num").alias("total_orders"), F.sum("sls_sales").alias("total_sales"),
        F.sum("sls_quantity").alias("total_quantity"),
        F.min("sls_order_dt").alias("_first"), F.max("sls_order_dt").alias("last_order_date"))
    per = per.join(known, "sls_cust_id", "left").withColumn("total_products", F.coalesce("_products", F.lit(0).cast("bigint")))
    c = star.customers.where(F.col("birthdate").isNotNull()).select(
        "customer_id", "customer_key", "customer_number",
        F.concat(F.coalesce("first_name", F.lit("")), F.lit(" "), F.coalesce("last_name", F.lit("")))
        .alias("customer_name"), years("birthdate", ref).alias("age"))
    per = per.join(c, F.col("sls_cust_id") == F.col("customer_id"), "inner")
    per = per.withColumn("lifespan", months("_first", "last_order_date"))
    sales = F.col("total_sales")
    return per.select(
        "customer_key", "customer_number", "customer_name", "age", age_group(F.col("age")).alias("age_group"),
        customer_segment(sales, F.col("lifespan")).alias("customer_segment"), "last_order_date",
        months("last_order_date", ref).alias("recency"), "total_orders", "total_sales", "total_quantity",
        "total_products", "lifespan",
        F.when(sales == 0, F.lit(0).cast("bigint")).otherwise(idiv(sales, "total_orders")).alias("avg_order_value"),
        F.when(F.col("lifespan") == 0, sales).otherwise(idiv(sales, "lifespan")).alias("avg_monthly_spend"),
    ).orderBy("customer_key")


def report_products(star: Star, as_of: dt.date) -> DataFrame:
    """Per sold product (plus one row for lines with no product): sales, segment, recency, averages."""
    ref = as_date(as_of)
    lines = star.lines(products=True).where(F.col("sls_order_dt").isNotNull() & F.col("customer_ref").isNotNull())
    per = lines.groupBy("product_ref").agg(
        F.min("sls_order_dt").alias("_first"), F.max("sls_order_dt").alias("last_sale_date"),
        F.count_distinct("sls_ord_num").alias("total_orders"), F.sum("sls_sales").alias("total_sales"),
        F.sum("sls_quantity").alias("total_quantity"), F.count_distinct("customer_ref").alias("total_customers"),
        F.avg(F.col("sls_sales") / F.nullif(F.col("sls_quantity"), F.lit(0))).alias("_asp"))
    p = star.products.select(match_key("product_number").alias("_pk"), "product_key", "product_name",
                             "category_name", "sub_category", "cost")
    per = per.join(p, F.col("product_ref") == F.col("_pk"), "left")
    per = per.withColumn("lifespan", months("_first", "last_sale_date"))
    sales, orders, life = F.col("total_sales"), F.col("total_orders"), F.col("lifespan")
    return per.select(
        "product_key", "product_name", "category_name", "sub_category", "cost", "last_sale_date",
        months("last_sale_date", ref).alias("recency_in_months"), product_segment(sales).alias("product_segment"),
        "lifespan", "total_orders", "total_sales", "total_quantity", "total_customers",
        round_half_up("_asp", 1).alias("avg_selling_price"),
        F.when(orders == 0, F.lit(0.0)).otherwise(sales / orders).cast("double").alias("avg_order_revenue"),
        F.when(life == 0, sales.cast("double")).otherwise(sales / life).cast("double").alias("avg_monthly_revenue"),
    ).orderBy(F.col("product_key").asc_nulls_first())


def report_branches(star: Star, as_of: dt.date) -> DataFrame:
    """Per branch, sold or not: age, distinct orders, revenue, and monthly, per-order and yearly averages."""
    ref = as_date(as_of)
    s = star.silver.sales.where(F.col("sls_order_dt").isNotNull())
    per = s.groupBy(F.col("sls_store_id").alias("_bid")).agg(
        F.count_distinct("sls_ord_num").alias("_orders"), F.sum("sls_sales").alias("_sales"))
    b = star.branches.join(per, F.col("branch_key") == F.col("_bid"), "left")
    life_y = years("open_date", ref)
    span_m = months("open_date", ref)
    orders = F.coalesce(F.col("_orders"), F.lit(0)).cast("bigint")
    sales = F.coalesce(F.col("_sales"), F.lit(0)).cast("bigint")
    out = b.select("branch_key", "branch_name", "city", "open_date", life_y.alias("lifespan_year"),
                   orders.alias("total_orders"), sales.alias("total_sales"), span_m.alias("_span"))
    o, t, ly, sp = F.col("total_orders"), F.col("total_sales"), F.col("lifespan_year"), F.col("_span")
    return out.select(
        "branch_key", "branch_name", "city", "open_date", "lifespan_year", "total_orders", "total_sales",
        F.when(sp == 0, o).otherwise(idiv(o, sp)).alias("avg_orders_per_month"),
        F.when(o == 0, F.lit(0).cast("bigint")).otherwise(idiv(t, o)).alias("avg_order_price"),
        F.when(ly == 0, t).otherwise(idiv(t, ly)).alias("avg_yearly_revenue"),
    ).orderBy(F.col("branch_key").asc_nulls_first())

