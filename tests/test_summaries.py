"""Stored sales summaries against exact reports, as drops arrive, customers come late and drops are withdrawn."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from bazaar.plans import analytics
from bazaar.operators import keys
from bazaar.plans.pipeline import RUN_COL
from bazaar.plans.summaries import SalesSummaries
from bazaar.plans.warehouse import Warehouse
from bazaar.sources.specs import BATCH_COL
from bazaar.sources.tables import RawTables

SALES = "ORDER,PRODUCT,CUSTOMER,BRANCH,DATE,SHIP,DUE,AMOUNT,QUANTITY,PRICE\n"
CUSTOMERS = "ID,KEY,FIRST,LAST,MARITAL,GENDER,CREATED\n"


def same(estimates, exact) -> bool:
    """Exact sums, and distinct counts within 5%."""
    rows = list(zip(estimates.collect(), exact.collect(), strict=True))
    return bool(rows) and all(
        abs(a[c] - b[c]) <= 0.05 * b[c] if c in ("total_orders", "total_customers") else a[c] == b[c] for a, b in rows for c in b.asDict())


def agree(warehouse) -> bool:
    kept, star = SalesSummaries(warehouse), warehouse.star()
    return same(kept.monthly_trend(), analytics.monthly_trend(star)) and same(kept.sales_measures(), analytics.sales_measures(star))


def test_each_run_is_read_once(spark, data_dir, tmp_path):
    raw = RawTables(spark, str(data_dir / "sf0.001"))
    warehouse = Warehouse(spark, str(tmp_path), fresh=True)
    warehouse.replay(raw, ["store_customers", "store_sales"])
    kept, runs = SalesSummaries(warehouse), warehouse.silver.visible_runs("store_sales")
    assert kept.refresh() == runs and kept.refresh() == []
    assert not any("store_sales" in file for file in kept.monthly_trend().inputFiles())
    assert agree(warehouse)


def test_late_customers_and_withdrawn_drops(spark, tmp_path):
    """Made-up drops: customer 8 buys in the first and is delivered in the second."""
    def drop(name: str, customers: str, sales: str, arrival: dt.datetime) -> None:
        folder = tmp_path / "drops" / name / "ERP_System"
        folder.mkdir(parents=True)
        (folder / "store_customers.csv").write_text(CUSTOMERS + customers)
        (folder / "store_sales.csv").write_text(SALES + sales)
        warehouse.bronze.ingest_drop(str(tmp_path / "drops"), name, name, arrival)
        warehouse.silver.load(now=arrival)

    def buyers() -> float:
        return round(SalesSummaries(warehouse).sales_measures().first().total_customers)

    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), fresh=True)
    assert SalesSummaries(warehouse).monthly_trend().count() == 0 and buyers() == 0
    drop("first", "7,EG7,Ann,Lee,S,F,2025-01-01\n", "A,P,7,1,20250103,,,20,2,10\nB,P,8,1,20250104,,,30,3,10\nC,P,,1,0,,,5,1,5\n", dt.datetime(2025, 2, 1))
    assert buyers() == 1 and agree(warehouse)
    drop("second", "8,EG8,Bo,Li,M,M,2025-02-01\n", "B,P,8,1,20250204,,,10,1,10\n", dt.datetime(2025, 3, 1))
    assert buyers() == 2 and agree(warehouse)
    warehouse.silver.withdraw("second", dt.datetime(2025, 3, 2))
    warehouse.bronze.withdraw("second")
    assert buyers() == 1 and agree(warehouse)


def test_sales_files_cover_few_dates(spark, data_dir, tmp_path):
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")
    try:
        warehouse = Warehouse(spark, str(tmp_path), fresh=True)
        warehouse.replay(RawTables(spark, str(data_dir / "sf0.001")), ["store_sales"])
    finally:
        spark.conf.unset(merging)
    runs = warehouse.silver.visible_runs("store_sales")
    rows = warehouse.silver.rows_of_runs("store_sales", runs).where("sls_order_dt IS NOT NULL")
    spans = rows.groupBy(RUN_COL, F.input_file_name().alias("file")).agg(F.min("sls_order_dt").alias("first"), F.max("sls_order_dt").alias("last")).collect()
    assert len(spans) > len(runs)
    for run in runs:
        ordered = sorted((s["first"], s["last"]) for s in spans if s[RUN_COL] == run)
        assert all(a[1] <= b[0] for a, b in zip(ordered, ordered[1:]))
    assert warehouse.silver.table("store_sales").groupBy(BATCH_COL).count().count() == len(runs)


def test_files_of_sales_are_sized_by_lines(spark, data_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(keys, "PART_ROWS", 1000)
    warehouse = Warehouse(spark, str(tmp_path), fresh=True)
    warehouse.replay(RawTables(spark, str(data_dir / "sf0.001")), ["store_sales"])
    lines = warehouse.silver.rows_of_runs("store_sales", warehouse.silver.visible_runs("store_sales"))
    sizes = [r["count"] for r in lines.groupBy(F.input_file_name()).count().collect()]
    assert max(sizes) < 2000 < sum(sizes)
