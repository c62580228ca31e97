"""Past states of a warehouse against full rebuilds from the drops up to then, and the customer change feed."""

from __future__ import annotations

from functools import reduce

import pytest
from pyspark.sql import functions as F

from bazaar.plans.past import CUSTOMER_COLUMNS, category_sales_as_of_drops, category_sales_by_month, write_customer_changes
from bazaar.plans.silver import SilverSnapshot
from bazaar.plans.star import Star
from bazaar.plans.warehouse import Warehouse
from bazaar.sources.specs import ARRIVAL_COL, BATCH_COL, SOURCES
from bazaar.sources.tables import RawTables


class Until:
    """Raw tables without the drops that came later."""

    def __init__(self, raw, drops):
        self.raw, self.drops = raw, drops

    def __getitem__(self, name):
        return self.raw[name].where(F.col(BATCH_COL).isin(self.drops))


@pytest.fixture(scope="module")
def loaded(spark, data_dir, tmp_path_factory):
    raw = RawTables(spark, str(data_dir / "sf0.001"))
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("past")), fresh=True)
    warehouse.replay(raw)
    arrivals = reduce(lambda a, b: a.union(b), [raw[s.name].select(ARRIVAL_COL, BATCH_COL) for s in SOURCES])
    order = [r[0] for r in arrivals.groupBy(BATCH_COL).agg(F.min(ARRIVAL_COL).alias("a")).orderBy("a").collect()]
    return raw, warehouse, order


def test_past_gold_equals_a_rebuild_of_the_drops_until_then(loaded):
    raw, warehouse, order = loaded
    assert warehouse.silver.drops() == order
    got = {}
    for r in category_sales_as_of_drops(warehouse).collect():
        got.setdefault(r.as_of_drop, set()).add(tuple(r)[1:])
    assert list(got) == order
    for i, drop in enumerate(order):
        rebuilt = Star(SilverSnapshot.rebuild(Until(raw, order[: i + 1])))
        assert got[drop] == {tuple(r) for r in category_sales_by_month(rebuilt).collect()}, drop
    fact = warehouse.star(as_of=order[0]).view("fact_sales")
    assert fact.count() == raw["store_sales"].where(F.col(BATCH_COL) == order[0]).count() < warehouse.star().view("fact_sales").count()
    with pytest.raises(ValueError, match="never"):
        warehouse.star(as_of="never")


def test_change_feed_rebuilds_the_dimension(spark, loaded, tmp_path):
    _, warehouse, order = loaded
    feed = write_customer_changes(warehouse, str(tmp_path / "feed"))
    rows = feed.collect()
    seen, latest = set(), {}
    for r in sorted(rows, key=lambda r: order.index(r.batch_name)):
        assert r.change == ("changed" if r.customer_id in seen else "new")
        values = tuple(r[c] for c in CUSTOMER_COLUMNS)
        assert latest.get(r.customer_id) != values
        seen.add(r.customer_id)
        latest[r.customer_id] = values
    now = warehouse.star().customer_attributes.where("customer_id IS NOT NULL").collect()
    assert latest == {r.customer_id: tuple(r[c] for c in CUSTOMER_COLUMNS) for r in now}
    assert len({r.batch_name for r in rows}) > 1 and write_customer_changes(warehouse, str(tmp_path / "feed")).count() == len(rows)
    assert spark.read.parquet(f"{tmp_path}/feed/batch_name={order[0]}").count() == sum(r.batch_name == order[0] for r in rows)


def test_drops_promoted_together_have_no_state_between(spark, loaded, tmp_path):
    raw, _, order = loaded
    warehouse = Warehouse(spark, str(tmp_path), fresh=True)
    warehouse.replay(raw, ["store_branches", "category_ref"], one_at_a_time=False)
    shared = [b for b in order if b in warehouse.silver.drops()]
    assert warehouse.silver.table("category_ref", as_of=shared[-1]).count() == warehouse.silver.table("category_ref").count()
    if len(shared) > 1:
        with pytest.raises(ValueError, match="together"):
            warehouse.star(as_of=shared[0])
