"""Cleansing rules on hand-made rows, including blanks, padding, odd case and impossible dates."""

from __future__ import annotations

import datetime as dt

from bazaar.functions import cleanse as C


def one_col(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr(df.columns[0])).collect()]


def test_sales_repair_cases(spark):
    # (raw amount, quantity, raw price) -> (amount, price)
    cases = [
        ((200, 2, 100), (200, 100)), ((None, 2, 100), (200, 100)), ((-5, 2, 100), (200, 100)),
        ((250, 2, 100), (200, 100)), ((205, 2, None), (205, 102)), ((205, 2, 0), (205, 102)),
        ((200, 2, -100), (200, 100)), ((250, 2, -100), (200, 125)), ((-7, 2, -100), (200, -3)),
        ((None, 2, 0), (0, None)), ((None, 2, None), (None, None)), ((200, 0, None), (200, None)),
    ]
    rows = [("SO1", " K ", 1, 1, 20250101, 20250102, 20250103, a, q, p) for (a, q, p), _ in cases]
    df = spark.createDataFrame(rows, "sls_ord_num string, sls_prd_key string, sls_cust_id long, "
                                     "sls_store_id long, sls_order_dt long, sls_ship_dt long, sls_due_dt long, "
                                     "sls_sales long, sls_quantity long, sls_price long")
    got = [(r.sls_sales, r.sls_price) for r in C.clean_sales(df).collect()]
    assert got == [want for _, want in cases]
    assert C.clean_sales(df).first().sls_prd_key == "K"


def test_dates(spark):
    got = one_col(spark, [20251031, 0, 2025103, 20250230, 20250231, None, -2025101, 99991231], "d long",
                  C.yyyymmdd_to_date)
    assert got == [dt.date(2025, 10, 31), None, None, None, None, None, None, dt.date(9999, 12, 31)]


def test_old_prefix_and_gender(spark):
    assert one_col(spark, ["OLDEG01", "oldEG01", "EG01", "OldOLDEG01", None, " OLDEG01"], "s string",
                   C.strip_old_prefix) == ["EG01", "EG01", "EG01", "OLDEG01", None, " OLDEG01"]
    assert one_col(spark, ["female", " M ", "x", None, "", " f", "MALE"], "s string", C.gender) == \
        ["Female", "Male", "n/a", "n/a", "n/a", "Female", "Male"]
    assert one_col(spark, ["S", " single", "married", "m", "x", None], "s string", C.marital_status) == \
        ["Single", "Single", "Married", "Married", "n/a", "n/a"]


def test_region_ids_and_names(spark):
    assert one_col(spark, ["EG-00042", "EG-x", " eg-20856 ", "EG-24399x", None, "EG-"], "s string",
                   C.region_customer_id) == [42, None, 20856, None, None, None]
    names = ["Cairo", "CAI", "cairo ", "GZ", "ALX", "alex", "QALYOUBIA", "EL-SHARQIA", "MANSOURA GOV",
             " Monufia", "Gharbia", "Port Said", "  ", None, "Cairo Gov"]
    assert one_col(spark, names, "s string", C.region_name) == [
        "Cairo", "Cairo", "Cairo", "Giza", "Alexandria", "Alexandria", "Qalyubia", "Sharqia", "Dakahlia",
        "Monufia", "Gharbia", "n/a", "n/a", "n/a", "n/a"]


def test_product_rules(spark):
    assert one_col(spark, ["M", "c", "G ", " D", "A", "X", None], "s string", C.product_line) == \
        ["Mobile Devices", "Computers", "Gaming", "n/a", "Accessories", "n/a", "n/a"]
    df = spark.createDataFrame([(1, " COM_LAP-1001 ", " Laptop ", 0, "C", None, None),
                                (2, "AB", "x", -3, "m", None, None), (3, None, None, 5, None, None, None)],
                               "prd_id long, prd_key string, prd_nm string, prd_cost long, prd_line string, "
                               "prd_start_dt date, prd_end_dt date")
    rows = C.clean_products(df).collect()
    assert [(r.prd_key, r.general_prd_key, r.prd_nm, r.prd_cost) for r in rows] == [
        ("COM_LAP-1001", "COM_LAP", "Laptop", None), ("AB", "AB", "x", None), (None, None, None, 5)]
