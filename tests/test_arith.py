"""Boundary-counting calendar differences, truncating division and percentage text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from bazaar.functions.arith import idiv, percent_text, round_half_up
from bazaar.functions.calendar import months, years


def test_months_and_years(spark):
    df = spark.createDataFrame([(dt.date(2025, 1, 31), dt.date(2025, 2, 1)), (dt.date(2025, 1, 1), dt.date(2025, 1, 31)),
                                (dt.date(2000, 12, 31), dt.date(2020, 1, 1)), (dt.date(2027, 1, 11), dt.date(2026, 1, 15))],
                               "a date, b date")
    got = [(r[0], r[1]) for r in df.select(months("a", "b"), years("a", "b")).collect()]
    assert got == [(1, 0), (0, 0), (229, 20), (-12, -1)]


def test_idiv_truncates_and_guards(spark):
    df = spark.createDataFrame([(7, 2), (-7, 2), (5, 0), (None, 3), (3, None)], "a long, b long")
    assert [r[0] for r in df.select(idiv("a", "b")).collect()] == [3, -3, None, None, None]


def test_percent_text(spark):
    df = spark.createDataFrame([(1, 8), (2, 8), (5, 8), (1, 3), (2, 3), (0, 5), (1, 1), (1, 200000), (None, 5),
                                (5, 0)], "p long, w long")
    got = [r[0] for r in df.select(percent_text("p", "w")).collect()]
    assert got == ["12.5%", "25%", "62.5%", "33.33%", "66.67%", "0%", "100%", "0%", None, None]


def test_round_half_up(spark):
    df = spark.createDataFrame([(1.05,), (2.25,), (-1.05,), (16367.35,), (None,)], "x double")
    assert [r[0] for r in df.select(round_half_up(F.col("x"), 1)).collect()] == [1.1, 2.3, -1.1, 16367.4, None]


def test_percentages_are_rounded_once(spark):
    df = spark.createDataFrame([(246899999, 2000000000), (-246899999, 2000000000), (12345, 1000000), (-12345, 1000000),
                                (0, 5), (5, 0), (None, 5)], "p BIGINT, w BIGINT")
    assert [r[0] for r in df.select(percent_text("p", "w")).collect()] == [
        "12.34%", "-12.34%", "1.23%", "-1.23%", "0%", None, None]
