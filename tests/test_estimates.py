"""Reports with estimated order counts stay close to the exact ones, and the column profile counts what the rows hold."""

from __future__ import annotations

from bazaar import jobs
from bazaar.plans.catalog import profile_columns


def close(estimates, exact) -> bool:
    return len(estimates) == len(exact) and all(
        (a is None) == (b is None) and (a is None or abs(a - b) <= 0.05 * abs(b)) for x, y in zip(estimates, exact, strict=True) for a, b in zip(x, y, strict=True))


def test_estimated_reports_are_close(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    assert close(jobs.monthly_trend_approx(spark, folder).collect(), jobs.monthly_trend(spark, folder).collect())
    assert close(jobs.sales_measures_approx(spark, folder).collect(), jobs.sales_measures(spark, folder).collect())


def test_column_profile_of_known_rows(spark):
    rows = spark.createDataFrame([(1, "ab"), (None, None), (3, "größe")], "id LONG, name STRING")
    found = [tuple(r) for r in profile_columns({"t": rows}).collect()]
    assert len(found) == 2 and all("t" in r for r in found)
    id_row, name_row = (next(r for r in found if c in r) for c in ("id", "name"))
    assert 1 in id_row[2:] and 1 in name_row[2:] and 5 in name_row
