"""The sales stream: a restart from the checkpoint neither skips nor repeats a landed drop."""

from __future__ import annotations

import datetime as dt
import glob
import os

from bazaar.functions.cleanse import clean_sales
from bazaar.sources.specs import BY_NAME, silver_columns
from bazaar.plans.warehouse import Warehouse
from bazaar.streaming.sales_stream import promote_sales_on_arrival, read_silver_sales, start_sales_to_silver

# Made-up raw sales lines in three drops, including a repeated line and dirty values.
DROPS = [
    ("initial_load", [("SO1", " P-1 ", 1, 1, 20250105, 20250106, 20250110, 20, 2, 10),
                      ("SO1", " P-1 ", 1, 1, 20250105, 20250106, 20250110, 20, 2, 10)]),
    ("monthly_2025-10", [("SO2", "P-2", None, 99, 0, 20251003, 20251010, None, 3, 7)]),
    ("monthly_2025-11", [("SO3", "P-1", 2, 1, 20251131, 20251102, 20251110, -5, 2, -100)]),
]


def land(spark, root, i, batch, rows):
    arrival = dt.datetime(2025, 10 + i, 1, 2, 0)
    df = spark.createDataFrame([r + (batch, arrival) for r in rows], BY_NAME["store_sales"].bronze_ddl)
    staged = f"{root}/staging/{i}"
    df.coalesce(1).write.parquet(staged)
    os.replace(sorted(glob.glob(f"{staged}/part-*.parquet"))[0], f"{root}/landing/drop-{i:02d}.parquet")
    return df


def test_restart_from_checkpoint(spark, tmp_path):
    root = str(tmp_path)
    os.makedirs(f"{root}/landing")
    landed = [land(spark, root, 0, *DROPS[0]), land(spark, root, 1, *DROPS[1])]
    start_sales_to_silver(spark, f"{root}/landing", f"{root}/sink", f"{root}/ckpt").awaitTermination()
    assert read_silver_sales(spark, f"{root}/sink").count() == 3
    landed.append(land(spark, root, 2, *DROPS[2]))
    start_sales_to_silver(spark, f"{root}/landing", f"{root}/sink", f"{root}/ckpt").awaitTermination()
    got = read_silver_sales(spark, f"{root}/sink")
    want = landed[0].unionByName(landed[1]).unionByName(landed[2])
    want = clean_sales(want).select(*silver_columns("store_sales"), "dwh_batch_name")
    assert got.count() == 4
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    late = got.where("sls_ord_num = 'SO3'").first()
    assert late.sls_order_dt is None and (late.sls_sales, late.sls_price) == (200, -2)


def test_batch_runs_and_the_stream_share_one_table(spark, tmp_path):
    wh, checkpoint = Warehouse(spark, str(tmp_path / "wh"), fresh=True), str(tmp_path / "ckpt")
    for i, (batch, rows) in enumerate(DROPS):
        arrival = dt.datetime(2025, 10 + i, 1, 2, 0)
        tagged = spark.createDataFrame([r + (batch, arrival) for r in rows], BY_NAME["store_sales"].bronze_ddl)
        wh.bronze.import_tagged("store_sales", tagged, batch, arrival)
        if i == 0:
            wh.silver.load(tables=["store_sales"])
        else:  # started anew for each drop
            promote_sales_on_arrival(spark, wh.root, checkpoint).awaitTermination()
    silver = Warehouse(spark, wh.root).silver
    assert silver.load(tables=["store_sales"]) == []
    assert {r[0]: r[1] for r in silver.table("store_sales").groupBy("dwh_batch_name").count().collect()} == {
        "initial_load": 2, "monthly_2025-10": 1, "monthly_2025-11": 1}
    assert silver.log.read().where("status = 'commit_load'").count() == 3
