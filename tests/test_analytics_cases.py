"""Reports on a tiny hand-built star: segments, bands, rollups, running and year-over-year figures."""

from __future__ import annotations

import datetime as dt

from pyspark.sql.types import StructType

from bazaar.plans import analytics as A
from bazaar.plans import reports as R
from bazaar.plans.silver import SilverSnapshot
from bazaar.plans.star import Star
from bazaar.sources.specs import BATCH_COL, SILVER_DDL

D = dt.date


def frame(spark, name, rows):
    schema = StructType.fromDDL(f"{SILVER_DDL[name]}, {BATCH_COL} STRING")
    return spark.createDataFrame([tuple(r) + ("b0",) for r in rows], schema)


def star_of(spark, sales, customers=(), products=(), branches=(), categories=()):
    frames = {
        "category_ref": frame(spark, "category_ref", categories),
        "customer_demographics": frame(spark, "customer_demographics", []),
        "customer_region": frame(spark, "customer_region", []),
        "store_branches": frame(spark, "store_branches", branches),
        "store_customers": frame(spark, "store_customers", customers),
        "store_products": frame(spark, "store_products", products),
        "store_sales": frame(spark, "store_sales", sales),
    }
    return Star(SilverSnapshot.from_frames(frames))


def sale(order, prd, cust, store, day, amount, qty=1, price=None):
    return (order, prd, cust, store, day, day, day, amount, qty, price if price is not None else amount)


def cust(i):
    return (i, f"EG{i:08d}", f"F{i}", f"L{i}", "Single", "Male", D(2020, 1, 1))


def test_rollup_total_recounts_distinct(spark):
    s = star_of(spark, [sale("SO1", "P", 1, 1, D(2025, 1, 5), 10), sale("SO2", "P", 1, 1, D(2025, 2, 5), 20)],
                customers=[cust(1)])
    rows = [tuple(r) for r in A.monthly_rollup(s).collect()]
    assert rows == [("2025-01-01", 10, 1, 1, 1), ("2025-02-01", 20, 1, 1, 1), ("Total", 30, 2, 2, 1)]


def test_cost_bands(spark):
    costs = [999, 1000, 5000, 15000, 50000, 50001, None]
    products = [(i, f"ACC_CBL-{i}", "ACC_CBL", f"n{i}", c, "Accessories", D(2020, 1, i + 1), None)
                for i, c in enumerate(costs)]
    s = star_of(spark, [], products=products)
    got = {r.cost_range: r.total_products for r in A.product_cost_segments(s).collect()}
    assert got == {"Below 1000": 1, "1000-5000": 2, "5000-15000": 1, "15000-50000": 1, "Above 50000": 1}


def test_customer_segments(spark):
    # (spend, lifespan in months) per customer -> VIP, New, VIP, Regular, Regular, New
    cases = [(120001, 0), (120000, 0), (75001, 13), (75001, 12), (20001, 7), (20000, 7)]
    sales = []
    for i, (spend, life) in enumerate(cases, start=1):
        sales.append(sale(f"SO{i}a", "P", i, 1, D(2024, 1, 15), spend - 1))
        sales.append(sale(f"SO{i}b", "P", i, 1, D(2024 + (1 + life - 1) // 12, (life % 12) + 1, 1), 1))
    sales.append(sale("SOx", "P", None, 1, D(2024, 1, 1), 500000))
    s = star_of(spark, sales, customers=[cust(i) for i in range(1, 7)])
    got = {r.customer_segment: r.total_customers for r in A.customer_segments(s).collect()}
    assert got == {"VIP": 2, "Regular": 2, "New": 2}


def test_cumulative_and_yoy(spark):
    s = star_of(spark, [sale("SO1", "P", 1, 1, D(2022, 1, 1), 10, price=10),
                        sale("SO2", "P", 1, 1, D(2022, 1, 2), 0, price=11),
                        sale("SO3", "P", 1, 1, D(2022, 2, 1), 1, price=13)],
                branches=[(1, "Main", "Cairo", D(2020, 1, 1))])
    assert [r.moving_average_price for r in A.cumulative_sales(s).collect()] == [10, 11]
    y = star_of(spark, [sale("SO1", "P", 1, 1, D(2022, 3, 1), 10), sale("SO2", "P", 1, 1, D(2024, 3, 1), 11)],
                branches=[(1, "Main", "Cairo", D(2020, 1, 1))])
    rows = [(r.order_year, r.avg_sales, r.avg_change, r.pr_year_change) for r in A.branch_yoy(y).collect()]
    assert rows == [(2022, 10, "Avg", "No Change"), (2024, 10, "Above Avg", "Increase")]


def test_shares(spark):
    s = star_of(spark, [sale("SO1", "P", 1, 1, D(2022, 1, 1), 1), sale("SO2", "P", 1, 2, D(2022, 1, 1), 2),
                        sale("SO3", "P", 1, 3, D(2022, 1, 1), 5)],
                branches=[(1, "A", "c", None), (2, "B", "c", None), (3, "C", "c", None)])
    got = {r.branch_name: r.percentage_of_total for r in A.branch_share(s).collect()}
    assert got == {"A": "12.5%", "B": "25%", "C": "62.5%"}


def test_product_segments_and_report(spark):
    sales = [sale(f"SO{i}", f"ACC_CBL-{i}", 1, 1, D(2025, 1, 1), amt) for i, amt in
             enumerate([700001, 700000, 250000, 249999])]
    products = [(i, f"ACC_CBL-{i}", "ACC_CBL", f"n{i}", 5, "Accessories", D(2020, 1, 1), None) for i in range(4)]
    s = star_of(spark, sales + [sale("SO9", "NOPE", 1, 1, D(2025, 1, 1), 3)], customers=[cust(1)],
                products=products)
    got = {r.product_name: r.product_segment for r in R.report_products(s, D(2026, 1, 15)).collect()}
    assert got == {"n0": "High-Performer", "n1": "Mid-Range", "n2": "Mid-Range", "n3": "Low-Performer",
                   None: "Low-Performer"}


def test_report_branches_includes_unsold(spark):
    s = star_of(spark, [sale("SO1", "P", 1, 1, D(2025, 1, 1), 100), sale("SO1", "P", 1, 1, None, 50)],
                branches=[(1, "A", "c", D(2025, 1, 20)), (2, "B", "c", D(2026, 1, 2)), (3, "C", "c", None)])
    rows = {r.branch_key: r for r in R.report_branches(s, D(2026, 1, 15)).collect()}
    assert (rows[1].total_orders, rows[1].total_sales, rows[1].avg_orders_per_month, rows[1].avg_order_price) == \
        (1, 100, 0, 100)
    assert (rows[2].total_orders, rows[2].avg_orders_per_month, rows[2].lifespan_year,
            rows[2].avg_yearly_revenue) == (0, 0, 0, 0)
    assert rows[3].lifespan_year is None and rows[3].avg_yearly_revenue is None
