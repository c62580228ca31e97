"""Plan shape: no Python UDFs, pruned scans, partial aggregation before shuffles, and windows
only over aggregated rows."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from bazaar import jobs

WINDOW_JOBS = ["cumulative_sales", "branch_yoy", "product_yoy", "branch_share", "category_share",
               "order_value_mom", "top_products_ranked", "top_branch_per_month", "branch_performance_mom",
               "product_performance_mom"]
PLAIN_JOBS = ["revenue_by_category", "revenue_by_branch", "monthly_trend", "customer_segments", "report_customers",
              "report_products", "report_branches", "sales_measures", "kpi_report", "category_margin",
              "repeat_rate_by_region", "sales_point_in_time", "gold_fact_sales", "sales_quality_by_drop"]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def tree_and_details(text: str):
    tree, _, details = text.partition("\n\n")
    scans = {}
    for block in details.split("\n\n"):
        m = re.match(r"\((\d+)\) Scan parquet", block.strip())
        if m:
            loc = re.search(r"Location: \S+ \[(.*?)\]", block)
            schema = re.search(r"ReadSchema: (.*)", block)
            scans[m.group(1)] = (loc.group(1) if loc else "", schema.group(1) if schema else "")
    return tree.splitlines(), scans


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.01")


@pytest.mark.parametrize("name", WINDOW_JOBS + PLAIN_JOBS)
def test_no_python_evaluation(spark, folder, name):
    text = plan_text(getattr(jobs, name)(spark, folder))
    assert not re.search(r"PythonUDF|BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas", text)


@pytest.mark.parametrize("name", WINDOW_JOBS)
def test_windows_sit_on_aggregates(spark, folder, name):
    lines, scans = tree_and_details(plan_text(getattr(jobs, name)(spark, folder)))
    for i, line in enumerate(lines):
        if re.search(r"\bWindow(GroupLimit)? ", line):
            depth = len(line) - len(line.lstrip(" :+-"))
            below = []
            for nxt in lines[i + 1:]:
                if len(nxt) - len(nxt.lstrip(" :+-")) <= depth:
                    break
                below.append(nxt)
            sales_scans = [ln for ln in below if (m := re.search(r"Scan parquet\s+\((\d+)\)", ln))
                           and "store_sales" in scans.get(m.group(1), ("", ""))[0]]
            if sales_scans:
                assert any(re.search(r"(Hash|Sort|ObjectHash)Aggregate", ln) for ln in below), name


def test_scans_read_only_needed_columns(spark, folder):
    _, scans = tree_and_details(plan_text(jobs.order_date_range(spark, folder)))
    assert [s for _, s in scans.values()] == ["struct<sls_order_dt:bigint>"]
    _, scans = tree_and_details(plan_text(jobs.revenue_by_branch(spark, folder)))
    sales = [s for loc, s in scans.values() if "store_sales" in loc]
    assert sales and all(s.count(":") <= 4 for s in sales)


def test_dedup_combines_before_shuffle(spark, folder):
    text = plan_text(jobs.silver_of(spark, folder).categories)
    tree = text.partition("\n\n")[0]
    assert "Exchange" in tree
    assert re.search(r"partial_max\(struct", text)
