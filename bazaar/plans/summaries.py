"""Monthly sales summaries with count sketches, kept beside the sales lines and extended drop by drop.

Distinct orders and customers of several drops cannot be added up, but sketches of them can be merged.
Each sales run is summarised once; reports then merge a few rows per run and month, however many lines
there are.

A customer counts once it exists in silver. Most do when their sales are promoted and go into the
sketch. The ids of the others are kept as rows and looked up whenever a report is read, so a customer
who arrives after the first purchase counts from then on.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.calendar import month_start
from .pipeline import RUN_COL
from .warehouse import Warehouse

# Sketches of 2^14 registers estimate counts with a relative standard error of about 0.7%.
REGISTERS = 14

TOTALS = {"lines": "count(sls_ord_num)", "sales": "sum(sls_sales)", "quantity": "sum(sls_quantity)", "price": "sum(sls_price)",
          "priced": "count(sls_price)"}
MONTHS_DDL = (f"{RUN_COL} STRING, month DATE, {', '.join(f'{c} BIGINT' for c in TOTALS)}, orders BINARY, customers BINARY, "
              "customers_run STRING, attempt STRING")
WAITING_DDL = f"{RUN_COL} STRING, month DATE, cst_id BIGINT, attempt STRING"


def _estimate(sketch: str) -> Column:
    return F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(sketch)), F.lit(0)).cast("double")


class SalesSummaries:
    """The summaries of one warehouse's sales, stored under its root."""

    def __init__(self, warehouse: Warehouse):
        self.silver = warehouse.silver
        self.spark = warehouse.spark
        self.months_path = f"{warehouse.root}/summaries/months"
        self.waiting_path = f"{warehouse.root}/summaries/waiting_customers"

    def _stored(self, path: str, ddl: str) -> DataFrame:
        schema = StructType.fromDDL(ddl)
        self.spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
        return self.spark.read.schema(schema).parquet(path)

    def _valid(self) -> dict[str, str]:
        """The attempt that summarised each visible sales run.

        A summary is void once the customers that it was checked against were withdrawn.
        """
        sales = set(self.silver.visible_runs("store_sales"))
        customers = {"none", *(e[RUN_COL] for e in self.silver.log.committed("store_customers"))}
        found = self._stored(self.months_path, MONTHS_DDL).select(RUN_COL, "customers_run", "attempt").distinct().collect()
        return {r[RUN_COL]: r["attempt"] for r in found if r[RUN_COL] in sales and r["customers_run"] in customers}

    def refresh(self) -> list[str]:
        """Summarise the sales runs that have no valid summary yet, and return them; no other lines are read.

        The summary rows are one file written last, so an interrupted refresh leaves nothing visible.
        """
        done = self._valid()
        new = [run for run in self.silver.visible_runs("store_sales") if run not in done]
        if not new:
            return []
        attempt = uuid.uuid4().hex
        lines = self.silver.rows_of_runs("store_sales", new).withColumn("month", month_start("sls_order_dt"))
        buyers = (lines.where("sls_cust_id IS NOT NULL").select(RUN_COL, "month", "sls_cust_id").distinct()
                  .join(self.silver.snapshot().customer_ids(), F.col("sls_cust_id") == F.col("cst_id"), "left"))
        waiting = buyers.where("cst_id IS NULL").select(RUN_COL, "month", F.col("sls_cust_id").alias("cst_id"), F.lit(attempt).alias("attempt"))
        waiting.write.mode("append").parquet(self.waiting_path)

        totals = lines.groupBy(RUN_COL, "month").agg(*(F.expr(total).alias(c) for c, total in TOTALS.items()),
                                                     F.hll_sketch_agg("sls_ord_num", REGISTERS).alias("orders"))
        known = buyers.where("cst_id IS NOT NULL").groupBy(F.col(RUN_COL).alias("_run"), F.col("month").alias("_month")).agg(
            F.hll_sketch_agg("cst_id", REGISTERS).alias("customers"))
        checked = (self.silver.visible_runs("store_customers") or ["none"])[-1]
        rows = totals.join(known, (F.col(RUN_COL) == F.col("_run")) & F.col("month").eqNullSafe(F.col("_month")), "left").select(
            RUN_COL, "month", *TOTALS, "orders", "customers", F.lit(checked).alias("customers_run"), F.lit(attempt).alias("attempt"))
        rows.repartition(1).write.mode("append").parquet(self.months_path)  # a row per run and month
        return new

    def _rows(self) -> DataFrame:
        """Summary rows of all visible sales; customers who were missing at first add sketches of their own."""
        self.refresh()
        valid = self._valid()
        counts = F.col(RUN_COL).isin(list(valid)) & F.col("attempt").isin(list(set(valid.values())))
        months = self._stored(self.months_path, MONTHS_DDL).where(counts)
        waiting = self._stored(self.waiting_path, WAITING_DDL).where(counts)
        arrived = waiting.join(self.silver.snapshot().customer_ids(), "cst_id", "left_semi").groupBy("month").agg(
            F.hll_sketch_agg("cst_id", REGISTERS).alias("customers"))
        return months.select("month", *TOTALS, "orders", "customers").unionByName(arrived, allowMissingColumns=True)

    def monthly_trend(self) -> DataFrame:
        """Sales and quantity of each order month, exact, with estimated numbers of orders and customers."""
        by_month = self._rows().where("month IS NOT NULL").groupBy("month").agg(
            F.sum("sales").alias("total_sales"), F.sum("quantity").alias("total_quantity"),
            _estimate("orders").alias("total_orders"), _estimate("customers").alias("total_customers"))
        return by_month.select(F.year("month").cast("bigint").alias("order_year"), F.month("month").cast("bigint").alias("order_month"),
                               *by_month.columns[1:]).orderBy("order_year", "order_month")

    def sales_measures(self) -> DataFrame:
        """Headline measures over all lines, undated ones included; only the distinct counts are estimates."""
        return self._rows().agg(
            F.sum("sales").alias("total_sales"), F.sum("quantity").alias("total_quantity"), F.expr("sum(price) div nullif(sum(priced), 0)").alias("avg_price"),
            F.coalesce(F.sum("lines"), F.lit(0)).alias("total_order_lines"), _estimate("orders").alias("total_orders"),
            _estimate("customers").alias("total_customers"))
