"""Deduplication, upsert, product history, dense keys and point-in-time lookup on hand-made rows."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from bazaar.operators.dedup import dedup_keep_ties, latest_per_key
from bazaar.operators.history import changed_versions, close_intervals, version_on_date
from bazaar.operators.keys import dense_keys
from bazaar.operators.upsert import not_older, scd1_upsert

T1 = dt.datetime(2025, 10, 1, 2, 0)
T2 = dt.datetime(2025, 11, 1, 2, 0)
NOW = dt.datetime(2026, 1, 1, 0, 0)


def test_keep_ties_versus_latest(spark):
    rows = [("K", "a", "b1", T1), ("K", "b", "b1", T1), ("K", "b", "b1", T1), ("J", "x", "b0", T1),
            ("J", "y", "b2", T2), (None, "n1", "b1", T1), (None, "n2", "b2", T2)]
    df = spark.createDataFrame(rows, "k string, v string, dwh_batch_name string, dwh_added_time timestamp_ntz")
    ties = sorted((tuple(r)[:2] for r in dedup_keep_ties(df, F.col("k")).collect()), key=str)
    assert ties == sorted([(None, "n2"), ("J", "y"), ("K", "a"), ("K", "b"), ("K", "b")], key=str)
    latest = latest_per_key(df, F.col("k"), ["k", "v", "dwh_batch_name"], null_keys_per_drop=True)
    assert sorted((tuple(r) for r in latest.collect()), key=str) == sorted(
        [("K", "b", "b1"), ("J", "y", "b2"), (None, "n1", "b1"), (None, "n2", "b2")], key=str)


def _target(spark, rows):
    return spark.createDataFrame(rows, "k long, d date, v string, dwh_batch_name string, "
                                       "dwh_create_date timestamp_ntz, dwh_update_date timestamp_ntz")


def test_upsert_null_overwrites_and_counts(spark):
    target = _target(spark, [(1, dt.date(2025, 10, 10), "old", "b0", T1, None), (2, None, "keep", "b0", T1, None)])
    incoming = spark.createDataFrame([(1, None, None, "b1"), (3, dt.date(2025, 1, 1), "new", "b1"),
                                      (None, None, "nokey", "b1")],
                                     "k long, d date, v string, dwh_batch_name string")
    out = scd1_upsert(target, incoming, lambda: F.col("k"), ["k", "d", "v", "dwh_batch_name"], NOW)
    rows = {(r.k, r.v): r for r in out.collect()}
    assert rows[(1, None)]._action == "update" and rows[(1, None)].dwh_create_date == T1
    assert rows[(1, None)].dwh_update_date == NOW and rows[(1, None)].d is None
    assert rows[(2, "keep")]._action == "keep"
    assert rows[(3, "new")]._action == "insert" and rows[(None, "nokey")]._action == "insert"
    assert len(rows) == 4


def test_guarded_upsert(spark):
    stored = dt.date(2025, 10, 10)
    for incoming_date, expected in [(dt.date(2025, 10, 9), "reject"), (stored, "update"),
                                    (dt.date(2025, 10, 11), "update"), (None, "reject")]:
        target = _target(spark, [(1, stored, "old", "b0", T1, None)])
        incoming = spark.createDataFrame([(1, incoming_date, "new", "b1")],
                                         "k long, d date, v string, dwh_batch_name string")
        out = scd1_upsert(target, incoming, lambda: F.col("k"), ["k", "d", "v", "dwh_batch_name"], NOW,
                          not_older("d")).collect()
        assert [r._action for r in out] == [expected]
        assert out[0].v == ("new" if expected == "update" else "old")
    undated = _target(spark, [(1, None, "old", "b0", T1, None)])
    incoming = spark.createDataFrame([(1, dt.date(2030, 1, 1), "new", "b1")], "k long, d date, v string, dwh_batch_name string")
    out = scd1_upsert(undated, incoming, lambda: F.col("k"), ["k", "d", "v", "dwh_batch_name"], NOW, not_older("d"))
    assert [r._action for r in out.collect()] == ["reject"]


def _versions(spark, rows):
    return spark.createDataFrame(rows, "prd_id long, prd_key string, prd_start_dt date, prd_end_dt date, "
                                       "dwh_added_time timestamp_ntz")


def test_history_intervals(spark):
    v = _versions(spark, [(1, "P-1", dt.date(2025, 1, 1), None, T1), (2, "p-1", dt.date(2025, 6, 1), None, T1),
                          (3, "P-1", dt.date(2025, 3, 1), dt.date(2099, 1, 1), T2),
                          (4, "Q-1", dt.date(2025, 5, 5), None, T1), (5, "Q-1", dt.date(2025, 5, 5), None, T1),
                          (6, "R-1", None, None, T1), (7, "R-1", dt.date(2025, 1, 1), None, T1)])
    got = {r.prd_id: r.prd_end_dt for r in close_intervals(v).collect()}
    assert got == {1: dt.date(2025, 2, 28), 3: dt.date(2025, 5, 31), 2: None,
                   4: dt.date(2025, 5, 4), 5: None, 6: dt.date(2024, 12, 31), 7: None}


def test_history_can_keep_a_source_end_on_the_last_version(spark):
    v = _versions(spark, [(1, "P-1", dt.date(2025, 1, 1), dt.date(2025, 3, 3), T1),
                          (2, "P-1", dt.date(2025, 6, 1), dt.date(2025, 9, 30), T1)])
    got = {r.prd_id: r.prd_end_dt for r in close_intervals(v, keep_source_end=True).collect()}
    assert got == {1: dt.date(2025, 5, 31), 2: dt.date(2025, 9, 30)}
    assert {r.prd_id: r.prd_end_dt for r in close_intervals(v).collect()}[2] is None


def test_changed_versions_count_each_repeated_one(spark):
    """A repeated version was followed by its twin; now another version starts on the same day."""
    day, eve = dt.date(2025, 1, 5), dt.date(2025, 1, 4)
    before = _versions(spark, [(1, "P-1", day, eve, T1), (1, "P-1", day, None, T1), (2, "P-1", day, None, T2), (3, "Q-1", day, None, T1)])
    after = close_intervals(before)
    assert sorted((r.prd_id, r.prd_end_dt) for r in after.where("prd_key = 'P-1' AND prd_id = 1").collect()) == [(1, eve), (1, eve)]
    assert changed_versions(before, after, ["prd_id", "prd_key", "prd_start_dt", "prd_end_dt"]) == 1
    assert changed_versions(after, close_intervals(after), after.columns) == 0


def test_point_in_time_never_fans_out(spark):
    hist = close_intervals(_versions(spark, [(1, "P-1", dt.date(2025, 1, 1), None, T1),
                                             (2, "P-1", dt.date(2025, 6, 1), None, T1),
                                             (3, "P-1", dt.date(2025, 6, 1), None, T2)]))
    hist = hist.withColumn("prd_cost", F.col("prd_id") * 10)
    lines = spark.createDataFrame([("a", "p-1 ", dt.date(2025, 3, 1)), ("b", "P-1", dt.date(2025, 6, 1)),
                                   ("b", "P-1", dt.date(2025, 6, 1)), ("c", "P-1", dt.date(2024, 1, 1)),
                                   ("d", "P-1", None), ("e", None, dt.date(2025, 3, 1))],
                                  "n string, k string, d date")
    out = version_on_date(lines, hist, "k", "d", ["prd_id", "prd_cost"]).collect()
    assert sorted(((r.n, r.prd_id) for r in out), key=str) == sorted(
        [("a", 1), ("b", 3), ("b", 3), ("c", None), ("d", None), ("e", None)], key=str)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(-50, 50)), st.integers(0, 3)), min_size=1, max_size=60))
def test_dense_keys_match_global_row_number(spark, rows):
    df = spark.createDataFrame([(k, t, i) for i, (k, t) in enumerate(rows)], "k long, t long, i long")
    order = [F.col("k").asc_nulls_first(), F.col("t").asc_nulls_first(), F.col("i").asc_nulls_first()]
    got = {r.i: r.key for r in dense_keys(df, order, "key", num_partitions=4).collect()}
    want = {r.i: r.rn for r in df.select("i", F.row_number().over(Window.orderBy(*order)).alias("rn")).collect()}
    assert got == want


def test_salted_lookup_equals_plain_join(spark):
    from bazaar.operators.joins import salted_lookup
    # Made-up lines: one hot key on most rows, NULL keys, and keys with no match.
    rows = [(i, "HOT" if i % 3 else ("K%d" % (i % 7) if i % 5 else None), f"SO{i // 2}") for i in range(300)]
    big = spark.createDataFrame(rows, "i long, k string, o string")
    lookup = spark.createDataFrame([("HOT", 1), ("K1", 2), ("K3", 3), ("K9", 4)], "lk string, v long")
    for how in ("left", "inner", "left_semi", "left_anti"):
        plain = big.join(lookup, F.col("k") == F.col("lk"), how)
        salted = salted_lookup(big, lookup, F.col("k"), "lk", how=how, salt_from=["o"], buckets=5)
        assert sorted(map(tuple, salted.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str), how
    with_nulls = salted_lookup(big, spark.createDataFrame([(None, 9)], "lk string, v long"), F.col("k"), "lk",
                               how="left_semi", null_safe=True)
    assert with_nulls.count() == big.where(F.col("k").isNull()).count()


def test_only_frequent_keys_are_split(spark):
    from bazaar.operators.joins import hot_keys
    # Made-up keys: one on half of the rows, one on a tenth, the others rare.
    keys = ["HOT"] * 500 + ["WARM"] * 100 + [f"K{i}" for i in range(400)]
    rows = spark.createDataFrame([(k,) for k in keys], "k string")
    assert {tuple(r) for r in hot_keys(rows, F.col("k"), 20).collect()} == {("HOT", 10), ("WARM", 2)}
    assert hot_keys(rows.limit(0), F.col("k")).isEmpty()


def test_only_the_last_version_stays_open_without_start_dates(spark):
    v = close_intervals(_versions(spark, [(1, "P-1", None, None, T1), (2, "P-1", None, None, T1),
                                          (3, "P-1", dt.date(2025, 3, 1), None, T1), (4, "P-2", None, None, T1),
                                          (5, "P-2", None, None, T1)]))
    assert {r.prd_id for r in v.where("prd_end_dt IS NULL").collect()} == {3, 5}
