"""Hand-computed cases of the retention, basket, cube, margin, life cycle and forecast jobs."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from bazaar import jobs
from bazaar.operators import keys
from bazaar.operators.subsets import distinct_per_subset
from bazaar.plans import insights as I
from tests.test_analytics_cases import cust, sale, star_of

D = dt.date


def product(i, cost=5, start=D(2020, 1, 1), end=None, version=0):
    return (10 * i + version, f"ACC_CBL-{i}", "ACC_CBL", f"n{i}", cost, "Accessories", start, end)


def test_margin_takes_the_cost_of_the_order_date(spark):
    versions = [product(1, 5, D(2020, 1, 1), D(2024, 12, 31)), product(1, 8, D(2025, 1, 1), version=1)]
    sales = [sale("SO1", "ACC_CBL-1", 1, 1, D(2024, 12, 31), 20, qty=2), sale("SO2", "acc_cbl-1 ", 1, 1, D(2025, 1, 1), 20, qty=2),
             sale("SO3", "ACC_CBL-9", 1, 1, D(2025, 1, 2), 7), sale("SO4", "ACC_CBL-1", 1, 1, None, 99)]
    star = star_of(spark, sales, products=versions, categories=[("ACC_CBL", "Accessories", "Cables", "No")])
    assert [tuple(r) for r in I.historical_margin(star).collect()] == [
        (D(2024, 12, 1), "Accessories", 20, 20, 10, 10), (D(2025, 1, 1), "Accessories", 27, 20, 16, 4)]


def test_pairs_need_common_orders_and_lift(spark):
    # 100 orders: 20 hold product 1, 25 hold product 2 and 10 hold both.
    sales = [sale(f"SO{i}", "ACC_CBL-1", 1, 1, D(2025, 1, 1), 1) for i in range(20)]
    sales += [sale(f"SO{i}", "ACC_CBL-2", 1, 1, D(2025, 1, 1), 1) for i in range(10, 35)]
    sales += [sale(f"SO{i}", "ACC_CBL-3", 1, 1, D(2025, 1, 1), 1) for i in range(35, 100)] + sales[12:13]
    star = star_of(spark, sales, products=[product(i) for i in (1, 2, 3)])
    assert [tuple(r) for r in I.products_bought_together(star).collect()] == [(1, 2, "n1", "n2", 10, 20, 25, 2.0)]
    assert I.products_bought_together(star, least_orders=11).isEmpty()


def test_retention_shows_months_without_buyers(spark):
    sales = [sale("SO1", "P", 1, 1, D(2025, 1, 5), 1), sale("SO2", "P", 2, 1, D(2025, 1, 9), 1), sale("SO3", "P", 1, 1, D(2025, 3, 1), 1),
             sale("SO3", "P", 1, 1, D(2025, 3, 1), 1), sale("SO4", "P", 9, 1, D(2025, 8, 1), 1)]
    rows = I.customer_retention_cohorts(star_of(spark, sales, customers=[cust(1), cust(2)])).collect()
    assert [tuple(r)[2:] for r in rows] == [(0, 2, 2, 1.0), (1, 2, 0, 0.0), (2, 2, 1, 0.5)]


def test_cube_counts_orders_anew(spark):
    sales = [sale("SO1", "P", 1, 1, D(2025, 1, 5), 3), sale("SO1", "P", 1, 2, D(2025, 1, 5), 4), sale("SO2", "P", None, 2, None, None)]
    star = star_of(spark, sales, customers=[cust(1)], branches=[(1, "A", "c", None), (2, "B", "c", None)])
    cube = I.sales_cube(star)
    everything = cube.where("all_months AND all_branches AND all_categories AND all_cities").collect()
    assert [tuple(r)[8:] for r in everything] == [(7, 3, 2, 1)]
    by_branch = cube.where("all_months AND NOT all_branches AND all_categories AND all_cities").orderBy("branch_name").collect()
    assert [(r.branch_name, r.total_sales, r.total_orders) for r in by_branch] == [("A", 3, 1), ("B", 4, 2)]
    assert cube.groupBy("all_months", "all_branches", "all_categories", "all_cities").agg(F.sum("total_sales").alias("s")).where("s <> 7").isEmpty()


def test_distinct_counts_of_subsets_match_a_cube(spark):
    rng = random.Random(4)
    rows = [tuple(rng.choice([None, *range(n)]) for n in (60, 3, 4, 5)) for _ in range(900)]
    df = spark.createDataFrame(rows, "key INT, a INT, b INT, c INT").withColumn("b", F.col("b").cast("string"))
    expected = df.cube("a", "b", "c").agg(F.grouping_id().alias("grouping"), F.count_distinct("key").alias("n")).where("n > 0")
    got = distinct_per_subset(df, "key", ["a", "b", "c"], "n", 7)
    assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))
    assert distinct_per_subset(df.where("key IS NULL"), "key", ["a"], "n", 2).isEmpty()


def test_cube_does_not_multiply_lines(spark):
    sales = [sale(f"SO{i}", "P", 1, 1, D(2025, 1, 5), 3) for i in range(50)]
    plan = I.sales_cube(star_of(spark, sales, customers=[cust(1)]))._jdf.queryExecution().optimizedPlan().toString()
    expanded = [line for line in plan.splitlines() if "Expand" in line]
    assert expanded and not any("sls_ord_num" in line or "customer_id" in line for line in expanded)


def test_segments_deal_customers_to_parts_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(keys, "PART_ROWS", 10)
    sales = [sale(f"SO{i}", "P", i % 9, 1, D(2025, 1 + i % 6, 5), 3) for i in range(95)]
    moves = I.segment_migration(star_of(spark, sales, customers=[cust(i) for i in range(9)]))
    assert "RepartitionByExpression [sls_cust_id" in (plan := moves._jdf.queryExecution().optimizedPlan().toString()) and "], 10" in plan
    assert [(r.quarter_start, r.customers) for r in moves.collect()] == [(D(2025, 1, 1), 9), (D(2025, 4, 1), 9)]


def test_life_cycle_splits_sales_at_the_end_date(spark):
    star = star_of(spark, [sale("SO1", "ACC_CBL-1", 1, 1, D(2025, 1, 1), 3), sale("SO2", "ACC_CBL-1", 1, 1, D(2025, 1, 2), 4),
                           sale("SO3", "ACC_CBL-1", 1, 1, None, 5)], products=[product(1, end=D(2025, 1, 1)), product(2)])
    rows = I.product_lifecycle(star.silver.products, star.silver.sales).collect()
    assert [tuple(r)[3:] for r in rows] == [(D(2025, 1, 1), True, D(2025, 1, 2), 12, 4), (None, False, None, 0, 0)]


def test_forecast_learns_from_the_past_only(spark):
    begin, past = D(2025, 10, 1), [sale("SO1", "ACC_CBL-1", 1, 1, D(2025, m, 3), 1, qty=6) for m in range(4, 10)]
    later = [sale("SO2", "ACC_CBL-1", 1, 1, D(2025, 11, 3), 1, qty=50), sale("SO3", "ACC_CBL-2", 1, 1, D(2025, 11, 3), 1)]
    products = [product(1), product(2)]
    rows = I.demand_forecast(star_of(spark, past + later, products=products), begin).collect()
    assert [tuple(r)[1:] for r in rows] == [(D(2025, 10, 1), 6.0, 0), (D(2025, 11, 1), 6.0, 50), (D(2025, 12, 1), 6.0, 0)]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_forecast_beats_last_years_quantities(spark, data_dir, folder):
    path = str(data_dir / folder)
    found = jobs.demand_forecast(spark, path)
    past = jobs.star_of(spark, path).silver.sales.groupBy(
        F.upper("sls_prd_key").alias("number"), F.add_months(F.trunc("sls_order_dt", "month"), 12).alias("month")).agg(F.sum("sls_quantity").alias("q"))
    both = found.join(past, (F.upper("product_number") == F.col("number")) & (F.col("order_month") == F.col("month")), "left")
    error = both.agg(F.sum(F.abs(F.col("forecast_quantity") - F.col("actual_quantity"))).alias("ours"),
                     F.sum(F.abs(F.coalesce("q", F.lit(0)) - F.col("actual_quantity"))).alias("naive"), F.count("*").alias("n")).first()
    assert error.n > 0 and error.ours < error.naive, error
