"""Published gold views: they equal the gold jobs, follow silver without publishing, and keep their names."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bazaar import jobs
from bazaar.plans.star import Star
from bazaar.plans.warehouse import Warehouse
from bazaar.sources.specs import BY_NAME
from bazaar.sources.tables import RawTables
from bazaar.streaming.sales_stream import promote_sales_on_arrival

DAY = dt.datetime(2025, 10, 1)


def same_rows(a, b) -> bool:
    return a.columns == b.columns and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_views_equal_the_gold_jobs(spark, data_dir, tmp_path, folder):
    wh = Warehouse(spark, str(tmp_path / "wh"), fresh=True)
    wh.replay(RawTables(spark, str(data_dir / folder)), one_at_a_time=False)
    wh.publish()
    star = Star(wh.silver.snapshot())
    for name in ("dim_products", "dim_branches", "dim_customers"):
        view = spark.table(f"gold.{name}")
        assert same_rows(view, star.view(name)), name
    measures = ["order_number", "branch_key", "order_date", "sales_amount", "quantity", "price"]
    fact, lines = spark.table("gold.fact_sales"), star.view("fact_sales")
    assert fact.columns == lines.columns and same_rows(fact.select(measures), lines.select(measures))
    keys = [F.sum("product_key"), F.sum("customer_key"), F.count("product_key"), F.count("customer_key")]
    assert fact.agg(*keys).first() == lines.agg(*keys).first()


def sale(number: int, batch: str) -> tuple:
    return (f"SO{number}", "ACC_CBL-1", 7, 1, 20251003, 20251004, 20251010, 20, 2, 10, batch, DAY)


def test_views_follow_drops_without_being_published_again(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"), fresh=True)
    wh.publish()
    assert spark.table("gold.fact_sales").count() == spark.table("gold.dim_customers").count() == 0
    for number, batch in enumerate(("first", "second", "third")):
        wh.bronze.import_tagged("store_sales", spark.createDataFrame([sale(number, batch)], BY_NAME["store_sales"].bronze_ddl), batch, DAY)
        if number != 1:
            wh.silver.load()
        else:
            promote_sales_on_arrival(spark, wh.root, str(tmp_path / "stream")).awaitTermination()
            wh = Warehouse(spark, wh.root)
            assert spark.table("silver.store_sales").count() == 2
        assert spark.table("gold.fact_sales").count() == number + 1
    branch = spark.createDataFrame([(1, "Main", "Cairo", None, "first", DAY)], BY_NAME["store_branches"].bronze_ddl)
    wh.bronze.import_tagged("store_branches", branch, "first", DAY)
    wh.silver.load()
    assert [r.branch_name for r in spark.table("gold.dim_branches").collect()] == ["Main"]
    wh.silver.withdraw("second", DAY)
    assert sorted(r.order_number for r in spark.table("gold.fact_sales").collect()) == ["SO0", "SO2"]


def test_publishing_again_keeps_tables_in_place(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"), fresh=True)
    wh.publish(product_history=True)
    spark.sql("ALTER TABLE silver.store_sales SET TBLPROPERTIES ('note' = 'kept')")
    wh.bronze.import_tagged("store_sales", spark.createDataFrame([sale(1, "first")], BY_NAME["store_sales"].bronze_ddl), "first", DAY)
    wh.load()
    assert spark.table("silver.store_sales").count() == spark.table("bronze.store_sales").count() == 1
    assert ("note", "kept") in {tuple(r) for r in spark.sql("SHOW TBLPROPERTIES silver.store_sales").collect()}
    assert spark.catalog.tableExists("gold.dim_product_history")
    other = Warehouse(spark, str(tmp_path / "other"), fresh=True)
    assert len(other.publish().collect()) == 20 and spark.table("silver.store_sales").count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_product_history_has_one_version_a_day(spark, data_dir, folder):
    raw = str(data_dir / folder)
    history = jobs.gold_dim_product_history(spark, raw).cache()
    products = jobs.gold_dim_products(spark, raw)
    current = history.where("end_date IS NULL").drop("version", "end_date")
    assert same_rows(current, products.where("start_date IS NOT NULL").select(current.columns))
    rows = sorted(history.collect(), key=lambda r: (r.product_key, r.version))
    for before, after in zip(rows, rows[1:], strict=False):
        if after.product_key == before.product_key:
            assert after.version == before.version + 1 and before.end_date < after.start_date
        else:
            assert after.version == 1
    lines = jobs.sales_point_in_time(spark, raw).where("prd_start_dt IS NOT NULL").alias("s")
    found = lines.join(history.alias("h"), F.expr("upper(rtrim(s.sls_prd_key)) = upper(rtrim(h.product_number)) AND s.sls_order_dt >= h.start_date "
                                                  "AND (h.end_date IS NULL OR s.sls_order_dt <= h.end_date)"))
    assert found.count() == lines.count() == found.where("s.prd_cost <=> h.cost").count()
