"""Earlier states of the warehouse: reports as they stood after a past drop, and what each drop changed.

Silver runs are never rewritten, so the load log alone tells which of them made up a table at any time.
Reading the past writes nothing and leaves the current state as it is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import month_start
from ..functions.cleanse import match_key
from .star import Star
from .warehouse import Warehouse

CUSTOMER_COLUMNS = ["customer_number", "first_name", "last_name", "city", "marital_status", "gender", "birthdate", "create_date"]


def category_sales_by_month(star: Star) -> DataFrame:
    """Lines and sales per order month and category; both are NULL where the date or the category is unknown.

    Lines are summed per month and product before products are looked up.
    """
    per = star.silver.sales.groupBy(month_start("sls_order_dt").alias("order_month"), match_key("sls_prd_key").alias("_k")).agg(
        F.count("*").alias("_lines"), F.sum("sls_sales").alias("_sales"))
    products = star.product_attributes.select(match_key("product_number").alias("_pk"), "category_name")
    return per.join(products, F.col("_k") == F.col("_pk"), "left").groupBy("order_month", "category_name").agg(
        F.sum("_lines").alias("total_lines"), F.sum("_sales").alias("total_sales"))


def category_sales_as_of_drops(warehouse: Warehouse) -> DataFrame:
    """``category_sales_by_month`` as it stood after each promoted drop."""
    states = [category_sales_by_month(warehouse.star(as_of=drop)).select(F.lit(drop).alias("as_of_drop"), "*") for drop in warehouse.silver.drops()]
    return reduce(DataFrame.unionByName, states)


def customer_changes(before: DataFrame | None, after: DataFrame) -> DataFrame:
    """Customers of ``after`` that ``before`` lacks (``new``) or has with another value in some column (``changed``).

    Both are customer dimensions; NULL equals only NULL, and rows without an id are left out.
    """
    rows = after.where("customer_id IS NOT NULL").select("customer_id", F.struct(*CUSTOMER_COLUMNS).alias("row"))
    if before is None:
        found = rows.withColumn("change", F.lit("new"))
    else:
        old = before.select(F.col("customer_id").alias("_id"), F.struct(*CUSTOMER_COLUMNS).alias("_old"))
        found = rows.join(old, F.col("customer_id") == F.col("_id"), "left").where("_id IS NULL OR NOT (row <=> _old)").withColumn(
            "change", F.when(F.col("_id").isNull(), "new").otherwise("changed"))
    return found.select("customer_id", "change", "row.*")


def write_customer_changes(warehouse: Warehouse, path: str) -> DataFrame:
    """Bring the change feed at ``path`` up to date and return it.

    The feed has one folder ``batch_name=<drop>`` for each promoted drop, so a consumer can read the changes of one
    drop alone. Taking each customer's row from the latest drop gives the current customer dimension. Drops that are
    in the feed already are not written again; a drop without changes has no folder. Start a new feed after a drop
    was withdrawn, because the later ones then change something else.
    """
    spark, drops = warehouse.spark, warehouse.silver.drops()
    schema = customer_changes(None, warehouse.star().customer_attributes).schema.add("batch_name", "string")
    spark.createDataFrame([], schema).write.mode("append").parquet(path)
    feed = spark.read.schema(schema).parquet(path)
    written = {row[0] for row in feed.select("batch_name").distinct().collect()}
    for before, drop in zip([None, *drops], drops):
        if drop not in written:
            old = None if before is None else warehouse.star(as_of=before).customer_attributes
            changes = customer_changes(old, warehouse.star(as_of=drop).customer_attributes).withColumn("batch_name", F.lit(drop))
            changes.write.partitionBy("batch_name").mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path).select("batch_name", "customer_id", "change", *CUSTOMER_COLUMNS)
