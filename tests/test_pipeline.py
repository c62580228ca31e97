"""Load scenarios on small CSV drops written by the test: reruns, missing and corrupt files,
stops between write and commit, silver retries, publishing and replay equivalence."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from bazaar.plans.pipeline import Silver
from bazaar.plans.silver import SilverSnapshot
from bazaar.plans.warehouse import Warehouse
from bazaar.sources.ingest import OPEN_FILES, Bronze
from bazaar.sources.logs import LoadFailed
from bazaar.sources.specs import BY_NAME, SOURCES
from bazaar.sources.tables import RawTables

T0 = dt.datetime(2025, 10, 1, 2, 0)
T1 = dt.datetime(2025, 11, 1, 2, 0)

# Made-up source rows for the test, with padding, odd case and a repeated row.
DROP0 = {
    ("CRM_System", "category_reference"): "ID,CAT,SUBCAT,WARRANTY\nACC_CBL ,Accessories,Cables,No\nACC_CBL ,Accessories,Cables,No\n",
    ("ERP_System", "store_branches"): "branch_id,branch_name,city,open_date\n1, Main ,Cairo,2020-01-01\n2,East,Giza,\n",
    ("ERP_System", "store_customers"): ("cst_id,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gndr,cst_create_date\n"
                                        "7,EG00000007, Ann ,Lee,s,f,2025-10-10\n8,EG00000008,Bo,Li,M,m,\n"),
    ("ERP_System", "store_products"): ("prd_id,prd_key,prd_nm,prd_cost,prd_line,prd_start_dt,prd_end_dt\n"
                                       "1,ACC_CBL-1, Cable ,10,A,2025-01-01,\n"),
    ("ERP_System", "store_sales"): ("sls_ord_num,sls_prd_key,sls_cust_id,sls_store_id,sls_order_dt,sls_ship_dt,sls_due_dt,"
                                    "sls_sales,sls_quantity,sls_price\nSO1,ACC_CBL-1,7,1,20251003,20251004,20251010,20,2,10\n"
                                    "SO1,ACC_CBL-1,7,1,20251003,20251004,20251010,20,2,10\n"),
}
DROP1 = {
    ("CRM_System", "category_reference"): "ID,CAT,SUBCAT,WARRANTY\nacc_cbl,Accessories,Cables,Yes\n",
    ("ERP_System", "store_customers"): ("cst_id,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gndr,cst_create_date\n"
                                        "7,EG00000007,Ann,Lee,married,f,2025-10-09\n8,EG00000008,Bo,Li,S,m,2025-11-01\n"),
    ("ERP_System", "store_products"): ("prd_id,prd_key,prd_nm,prd_cost,prd_line,prd_start_dt,prd_end_dt\n"
                                       "2,ACC_CBL-1,Cable,12,A,2025-06-01,\n"),
    ("ERP_System", "store_sales"): ("sls_ord_num,sls_prd_key,sls_cust_id,sls_store_id,sls_order_dt,sls_ship_dt,sls_due_dt,"
                                    "sls_sales,sls_quantity,sls_price\nSO2,acc_cbl-1 ,8,2,20251103,0,20251110,,3,12\n"),
}


def write_drop(root: Path, folder: str, files: dict):
    for (system, name), text in files.items():
        d = root / folder / system
        d.mkdir(parents=True, exist_ok=True)
        (d / f"{name}.csv").write_text(text.replace("\n", "\r\n"), encoding="utf-8")


@pytest.fixture()
def drops(tmp_path):
    write_drop(tmp_path / "drops", "d0", DROP0)
    write_drop(tmp_path / "drops", "d1", DROP1)
    return tmp_path


def counts(bronze):
    return {s.name: bronze.table(s.name).count() for s in SOURCES}


def test_ingest_rerun_and_missing_files(spark, drops):
    bronze = Bronze(spark, str(drops / "wh"), fresh=True)
    res = bronze.ingest_drop(str(drops / "drops"), "d0", "initial_load", T0)
    assert {r.table_name: r.status for r in res}["customer_region"] == "skipped_no_file"
    assert {r.table_name: r.row_affected for r in res}["store_sales"] == 2
    first, events = counts(bronze), bronze.log.read().count()
    again = bronze.ingest_drop(str(drops / "drops"), "d0", "initial_load", T0)
    assert {r.status for r in again} == {"already_loaded", "skipped_no_file"}
    assert counts(bronze) == first
    assert Bronze(spark, str(drops / "wh")).log.read().count() == events + 2
    row = bronze.table("store_branches").where("branch_id = 1").first()
    assert row.branch_name == " Main " and row.dwh_added_time == T0 and row.dwh_batch_name == "initial_load"


def test_corrupt_file_fails_then_retries(spark, drops):
    bad = dict(DROP0)
    bad[("ERP_System", "store_branches")] = "branch_id,branch_name,city,open_date\nx1,Main,Cairo,2020-01-01\n"
    write_drop(drops / "bad", "d0", bad)
    bronze = Bronze(spark, str(drops / "wh"), fresh=True)
    with pytest.raises(LoadFailed, match="store_branches") as failure:
        bronze.ingest_drop(str(drops / "bad"), "d0", "initial_load", T0)
    res = {r.table_name: r.status for r in failure.value.results}
    assert bronze.log.read().where("status = 'failed' AND error IS NOT NULL").count() == 1
    assert res["store_branches"] == "failed" and res["store_sales"] == "commit_load"
    assert bronze.table("store_branches").count() == 0
    res = {r.table_name: r.status for r in bronze.ingest_drop(str(drops / "drops"), "d0", "initial_load", T0)}
    assert res["store_branches"] == "commit_load" and res["store_sales"] == "already_loaded"
    assert bronze.table("store_branches").count() == 2


class StopBeforeCommit(Bronze):
    def _commit(self, name, batch, arrival, rows, path, attempt):
        if name == "store_sales":
            raise RuntimeError("stopped before commit")
        super()._commit(name, batch, arrival, rows, path, attempt)


def test_stop_between_write_and_commit_leaves_nothing_visible(spark, drops):
    root = str(drops / "wh")
    broken = StopBeforeCommit(spark, root, fresh=True)
    with pytest.raises(LoadFailed, match="stopped before commit") as failure:
        broken.ingest_drop(str(drops / "drops"), "d0", "initial_load", T0)
    res = {r.table_name: r.status for r in failure.value.results}
    assert res["store_sales"] == "failed"
    bronze = Bronze(spark, root)
    assert bronze.table("store_sales").count() == 0
    bronze.ingest_drop(str(drops / "drops"), "d0", "initial_load", T0)
    assert bronze.table("store_sales").count() == 2


def load_two(spark, root, drops_root, together=False, catch_up=False):
    wh = Warehouse(spark, root, fresh=True)
    wh.bronze.ingest_drop(drops_root, "d0", "initial_load", T0)
    if not together:
        wh.silver.load(now=T0)
    wh.bronze.ingest_drop(drops_root, "d1", "monthly_2025-10", T1)
    wh.silver.load(now=T1, catch_up=catch_up)
    return wh


def test_silver_rules_and_counts(spark, drops):
    wh = load_two(spark, str(drops / "wh"), str(drops / "drops"))
    cats = wh.silver.table("category_ref").collect()
    assert [(r.ID, r.WARRANTY, r.dwh_batch_name) for r in cats] == [("acc_cbl", "Yes", "monthly_2025-10")]
    cust = {r.cst_id: r for r in wh.silver.table("store_customers").collect()}
    assert cust[7].cst_marital_status == "Single" and cust[7].cst_firstname == "Ann"
    assert cust[8].cst_create_date is None and cust[8].cst_marital_status == "Married"
    hist = sorted((r.prd_id, r.prd_end_dt) for r in wh.silver.table("store_products").collect())
    assert hist == [(1, dt.date(2025, 5, 31)), (2, None)]
    sales = wh.silver.table("store_sales").collect()
    assert len(sales) == 3 and {r.sls_sales for r in sales if r.sls_ord_num == "SO2"} == {36}
    log = {(r.table_name, r.batch_name): (r.rows_inserted, r.rows_updated) for r in wh.silver.log.last_status().collect()}
    assert log[("category_ref", "monthly_2025-10")] == (0, 1)
    assert log[("store_customers", "monthly_2025-10")] == (0, 0)
    assert log[("store_products", "monthly_2025-10")] == (1, 1)
    assert log[("store_sales", "initial_load")] == (2, 0)
    events = wh.silver.log.read().count()
    assert wh.silver.load(now=T1) == [] and wh.silver.log.read().count() == events


def test_together_matches_one_by_one_except_guarded_customers(spark, drops):
    one = load_two(spark, str(drops / "wh1"), str(drops / "drops"))
    both = load_two(spark, str(drops / "wh2"), str(drops / "drops"), together=True, catch_up=True)
    for name in ("category_ref", "store_branches", "store_products", "store_sales"):
        a = one.silver.table(name).drop("dwh_batch_name")
        b = both.silver.table(name).drop("dwh_batch_name")
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    # Caught up in one run, the dated row of the later drop wins over the undated first one.
    assert both.silver.table("store_customers").where("cst_id = 8").first().cst_create_date == dt.date(2025, 11, 1)


def test_waiting_drops_are_promoted_in_order(spark, drops):
    one = load_two(spark, str(drops / "wh1"), str(drops / "drops"))
    late = load_two(spark, str(drops / "wh2"), str(drops / "drops"), together=True)
    for spec in SOURCES:
        a, b = one.silver.table(spec.name), late.silver.table(spec.name)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, spec.name


def test_quotes_in_fields(spark, drops):
    files = {("ERP_System", "store_branches"):
             'branch_id,branch_name,city,open_date\n1,"27"" TV",Cairo,2020-01-01\n2,"The ""Big"" Store, East",Giza,\n'}
    write_drop(drops / "quoted", "d0", files)
    bronze = Bronze(spark, str(drops / "wh"), fresh=True)
    bronze.ingest_drop(str(drops / "quoted"), "d0", "initial_load", T0)
    assert {r.branch_name for r in bronze.table("store_branches").collect()} == {'27" TV', 'The "Big" Store, East'}


def test_replay_raises_when_a_feed_fails(spark, data_dir, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"), fresh=True)
    wh.bronze = wh.silver.bronze = StopBeforeCommit(spark, str(tmp_path / "wh"), fresh=True)
    with pytest.raises(LoadFailed, match="store_sales"):
        wh.replay(RawTables(spark, str(data_dir / "sf0.001")), tables=["store_branches", "store_sales"])


class FailOnce(Silver):
    fired = False

    def _commit(self, events):
        if events[0]["table_name"] == "store_customers" and not FailOnce.fired:
            FailOnce.fired = True
            raise RuntimeError("failed before commit")
        super()._commit(events)


def test_silver_failure_keeps_visible_data_and_pending(spark, drops):
    root = str(drops / "wh")
    wh = Warehouse(spark, root, fresh=True)
    wh.bronze.ingest_drop(str(drops / "drops"), "d0", "initial_load", T0)
    wh.silver.load(now=T0)
    before = wh.silver.table("store_customers").collect()
    wh.bronze.ingest_drop(str(drops / "drops"), "d1", "monthly_2025-10", T1)
    failing = FailOnce(spark, root, wh.bronze)
    with pytest.raises(LoadFailed, match="store_customers: failed before commit") as failure:
        failing.load(now=T1)
    results = {r.table_name: r.status for r in failure.value.results}
    assert results["store_customers"] == "failed" and results["store_sales"] == "commit_load"
    fresh = Silver(spark, root, wh.bronze)
    assert sorted(map(tuple, fresh.table("store_customers").collect()), key=str) == sorted(map(tuple, before), key=str)
    assert fresh.pending("store_customers") == ["monthly_2025-10"]
    retry = {r.table_name: r.status for r in fresh.load(now=T1)}
    assert retry == {"store_customers": "commit_load"}
    assert fresh.table("store_sales").count() == 3


@pytest.fixture()
def few_feeds(drops):
    """The two drops with customers, products and sales only."""
    for folder, files in (("d0", DROP0), ("d1", DROP1)):
        write_drop(drops / "few", folder, {k: v for k, v in files.items() if k[1] in ("store_customers", "store_products", "store_sales")})
    return str(drops / "few")


def test_withdrawn_drop_leaves_no_trace_in_the_tables(spark, few_feeds):
    wh = load_two(spark, few_feeds + "/wh", few_feeds)
    wh.withdraw("initial_load", T1)
    customers = {r.cst_id: (r.cst_create_date, r.cst_marital_status) for r in wh.silver.table("store_customers").collect()}
    assert customers == {7: (dt.date(2025, 10, 9), "Married"), 8: (dt.date(2025, 11, 1), "Single")}
    assert [(r.prd_id, r.prd_end_dt) for r in wh.silver.table("store_products").collect()] == [(2, None)]
    assert [r.sls_ord_num for r in wh.silver.table("store_sales").collect()] == ["SO2"]
    assert wh.bronze.table("store_sales").count() == 1 and spark.table("gold.fact_sales").count() == 1
    status = {(r.table_name, r.batch_name): r.status for r in wh.silver.log.last_status().collect()}
    assert status[("store_sales", "initial_load")] == "withdrawn" and status[("store_products", "monthly_2025-10")] == "commit_load"
    # The drop can come again under its name.
    again = Warehouse(spark, wh.root)
    again.bronze.ingest_drop(few_feeds, "d0", "initial_load", T0)
    again.silver.load(now=T1, tables=["store_sales"])
    assert again.silver.table("store_sales").count() == 3


def test_withdrawn_drop_of_a_joint_run_keeps_the_other(spark, few_feeds):
    wh = load_two(spark, few_feeds + "/wh", few_feeds, together=True, catch_up=True)
    wh.silver.withdraw("monthly_2025-10", T1)
    wh.bronze.withdraw("monthly_2025-10")
    wh.silver.load(now=T1)
    assert {r.cst_id: r.cst_create_date for r in wh.silver.table("store_customers").collect()} == {7: dt.date(2025, 10, 10), 8: None}
    assert wh.silver.table("store_sales").count() == 2


def test_publish_and_inventory(spark, drops):
    wh = load_two(spark, str(drops / "wh"), str(drops / "drops"))
    published = {(r.layer, r.name, r.kind) for r in wh.publish().collect()}
    assert len(published) == 20 and ("gold", "fact_sales", "view") in published
    assert ("bronze", "load_log", "table") in published
    inv = {(r.table_schema, r.table_name): r.row_count for r in wh.inventory().collect()}
    assert len(inv) == 18
    assert inv[("bronze", "store_sales")] == 3 and inv[("silver", "store_sales")] == 3
    assert inv[("gold", "fact_sales")] == 3 and inv[("gold", "dim_products")] == 1
    assert spark.table("gold.fact_sales").where(F.col("product_key").isNull()).count() == 0


def test_replay_equals_full_refresh(spark, data_dir, tmp_path):
    raw = RawTables(spark, str(data_dir / "sf0.001"))
    wh = Warehouse(spark, str(tmp_path / "wh"), fresh=True)
    wh.replay(raw)
    ref = SilverSnapshot.rebuild(raw)
    for s in SOURCES:
        a, b = wh.silver.table(s.name), ref[s.name]
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, s.name


def test_discontinued_products_leave_the_dimension_if_source_ends_are_kept(spark, tmp_path):
    first, later = dt.datetime(2025, 10, 1), dt.datetime(2025, 11, 1)
    ddl = BY_NAME["store_products"].bronze_ddl
    rows = [(1, "ACC_CBL-1", "a", 5, "A", dt.date(2025, 1, 1), dt.date(2025, 9, 1), "one", first),
            (2, "ACC_CBL-2", "b", 5, "A", dt.date(2025, 1, 1), None, "one", first)]
    back = [(3, "ACC_CBL-1", "a", 6, "A", dt.date(2025, 10, 1), None, "two", later)]
    for keep, current in ((True, [2]), (False, [1, 2])):
        wh = Warehouse(spark, str(tmp_path / f"wh{keep}"), fresh=True, keep_source_end=keep)
        wh.bronze.import_tagged("store_products", spark.createDataFrame(rows, ddl), "one", first)
        wh.silver.load(tables=["store_products"])
        assert sorted(r.product_id for r in wh.star().product_attributes.collect()) == current
        wh.bronze.import_tagged("store_products", spark.createDataFrame(back, ddl), "two", later)
        wh.silver.load(tables=["store_products"])
        assert sorted(r.product_id for r in wh.star().product_attributes.collect()) == [2, 3]


def test_replay_writes_each_raw_table_once_split_by_drop(spark, tmp_path, monkeypatch):
    ddl, days = BY_NAME["store_branches"].bronze_ddl, [dt.datetime(2025, m, 1) for m in (10, 11, 12)]
    names = ["first: a/b", "zweite é", "third"]
    rows = [(i, f"branch {i}", "Cairo", None, names[i % 3], days[i % 3]) for i in range(9)]
    spark.createDataFrame(rows, ddl).write.parquet(str(tmp_path / "raw/store_branches.parquet"))
    wh, written = Warehouse(spark, str(tmp_path / "wh"), fresh=True), []
    land = Bronze.land_history
    monkeypatch.setattr(Bronze, "land_history", lambda self, name, *rest: written.append(name) or land(self, name, *rest))
    for _ in range(2):  # a second replay finds everything committed
        wh.replay(RawTables(spark, str(tmp_path / "raw")), ["store_branches"])
    assert written == ["store_branches"] * 2 and len(list((tmp_path / "wh/bronze/store_branches").glob("drop_name=*/attempt_id=*"))) == 3
    assert sorted(map(tuple, wh.bronze.table("store_branches").collect()), key=str) == sorted(rows, key=str)
    assert [r.branch_id for r in wh.bronze.table("store_branches", [names[0]]).orderBy("branch_id").collect()] == [0, 3, 6]
    assert {(e["batch_name"], e["row_affected"]) for e in wh.bronze.log.committed()} == {(n, 3) for n in names}
    # A drop that comes alone lies beside the others.
    extra = spark.createDataFrame([(99, "new", "Giza", None, names[0] + "?", days[0])], ddl)
    assert wh.bronze.import_tagged("store_branches", extra, names[0] + "?", days[0]).row_affected == 1
    wh.publish()
    assert spark.table("bronze.store_branches").where(F.col("drop_name") == F.col("dwh_batch_name")).count() == 10
    wh.bronze.withdraw(names[1])
    wh.publish()
    assert spark.table("bronze.store_branches").count() == 7


def test_history_is_split_by_drop_without_sorting(spark, tmp_path, monkeypatch):
    rows = spark.createDataFrame([("A", "B", "C", "No", drop, T0) for drop in ("one", "two")], BY_NAME["category_ref"].bronze_ddl)
    open_files, write = [], type(rows.write).parquet

    def parquet(writer, path, *args, **options):
        if path.endswith("/category_ref"):
            open_files.append(int(spark.conf.get(OPEN_FILES)))
        return write(writer, path, *args, **options)

    monkeypatch.setattr(type(rows.write), "parquet", parquet)
    bronze = Bronze(spark, str(tmp_path), fresh=True)
    bronze.commit_landed(bronze.land_history("category_ref", rows, {"one": T0, "two": T1}))
    assert bronze.table("category_ref").count() == 2
    assert open_files and min(open_files) >= 2
    assert int(spark.conf.get(OPEN_FILES)) == 0
