"""A warehouse: bronze and silver layers under one root, published to the catalog with gold views.

``publish()`` registers every layer under the ``bronze``, ``silver`` and
``gold`` namespaces:

* bronze tables are external Parquet tables partitioned by drop and load
  attempt, silver ones by run; only committed partitions are in the catalog, so a
  query by name sees exactly what the load logs had committed at the last
  ``publish()`` or ``load()``;
* the two load logs are plain external tables;
* the gold objects are views that pick the committed runs from the silver load
  log when they are read (``gold_views``), so they always show the current
  silver state, whoever loaded it.

Publishing again changes tables in place: a reader finds every name at any time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import utc_now
from ..sources.ingest import ATTEMPT_COL, DROP_COL, Bronze, partition_values
from ..sources.specs import ARRIVAL_COL, BATCH_COL, BRONZE_LOG_DDL, SILVER_LOG_DDL, SOURCES
from ..sources.tables import RawTables
from .gold_views import HISTORY_VIEW, gold_view_sql
from .pipeline import RUN_COL, LoadResult, Silver, stored_ddl
from .star import Star

LAYERS = ("bronze", "silver", "gold")
ROOT_PROPERTY = "warehouse.root"


def _quote(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Warehouse:
    """Bronze and silver layers rooted at one folder, plus publishing to the catalog."""

    def __init__(self, spark: SparkSession, root: str, fresh: bool = False, keep_source_end: bool = False):
        """``fresh``: the root is a new, empty folder (skips reading logs that cannot exist yet).

        ``keep_source_end``: products that the source discontinued leave the product dimension (see ``Silver``);
        every load of one warehouse needs the same choice.
        """
        self.spark = spark
        self.root = root.rstrip("/")
        self.bronze = Bronze(spark, self.root, fresh)
        self.silver = Silver(spark, self.root, self.bronze, fresh, keep_source_end)

    def replay(self, raw: RawTables, tables: list[str] | None = None, one_at_a_time: bool = True) -> None:
        """Load a tagged raw history through bronze and silver, drop by drop in arrival order.

        Each raw table is read once and written split by drop; the drops then become visible one after the other.
        With ``one_at_a_time`` each drop is promoted to silver as it becomes visible
        (the monthly routine); otherwise one silver run catches up on all of them. Raises ``LoadFailed`` after the
        drop in which a feed failed.
        """
        names = tables or [s.name for s in SOURCES]
        arrivals = [raw[n].select(F.lit(n).alias("t"), BATCH_COL, ARRIVAL_COL).distinct() for n in names]
        stacked = arrivals[0]
        for a in arrivals[1:]:
            stacked = stacked.unionByName(a)
        drops: dict[str, dict] = {}
        for t, b, a in stacked.collect():
            d = drops.setdefault(b, {"arrival": a, "feeds": {}})
            d["arrival"] = min(d["arrival"], a)
            d["feeds"][t] = a
        landed = [event for name in names for event in self.bronze.land_history(
            name, raw[name], {b: d["feeds"][name] for b, d in drops.items() if name in d["feeds"]})]
        for batch, d in sorted(drops.items(), key=lambda kv: kv[1]["arrival"]):
            self.bronze.commit_landed([event for event in landed if event["batch_name"] == batch])
            if one_at_a_time:
                self.silver.load(now=d["arrival"], tables=names)
        if not one_at_a_time and drops:
            self.silver.load(now=max(d["arrival"] for d in drops.values()), tables=names, catch_up=True)

    def load(self, now: dt.datetime | None = None) -> list[LoadResult]:
        """Promote every pending drop to silver and publish, so that queries by name see the new rows.

        What was promoted is published even if a feed failed.
        """
        try:
            return self.silver.load(now=now)
        finally:
            self.publish()

    def withdraw(self, batch: str, now: dt.datetime | None = None) -> list[LoadResult]:
        """Take a drop out of all layers as if it had never arrived, and promote the later drops anew.

        Values that the drop had overwritten return, and rows that it had kept out count. The logs
        keep its events, and its files stay on disk unread. If the work is interrupted, call it again:
        the drop is then either still there or gone, and whatever is pending is promoted.
        """
        self.silver.withdraw(batch, now or utc_now())
        self.bronze.withdraw(batch)
        return self.load(now)

    def star(self, as_of: str | None = None) -> Star:
        """Gold views over the currently visible silver tables, or over those that a past drop left behind."""
        return Star(self.silver.snapshot(as_of))

    # ---------------------------------------------------------------- catalog
    def _external_table(self, qualified: str, ddl: str, location: str, visible: list[dict[str, str]] | None = None) -> None:
        """Create a table over ``location``, or bring the one of this warehouse up to date without dropping it.

        A partitioned table shows the partitions in ``visible``.
        """
        sql = self.spark.sql
        columns = [DROP_COL, ATTEMPT_COL] if qualified.startswith("bronze.") else [RUN_COL]
        if not self._is_published(qualified):
            sql(f"DROP TABLE IF EXISTS {qualified}")
            parts = "" if visible is None else f"PARTITIONED BY ({', '.join(columns)})"
            cols = ddl if visible is None else ", ".join([ddl, *(f"{c} STRING" for c in columns)])
            sql(f"CREATE TABLE {qualified} ({cols}) USING parquet {parts} "
                f"LOCATION {_quote(location)} TBLPROPERTIES ({_quote(ROOT_PROPERTY)} = {_quote(self.root)})")
        if visible is not None:
            known = [partition_values(row[0]) for row in sql(f"SHOW PARTITIONS {qualified}").collect()]
            for change, between, specs in (("ADD IF NOT EXISTS", " ", [v for v in visible if v not in known]),
                                           ("DROP IF EXISTS", ", ", [v for v in known if v not in visible])):
                if specs:
                    parts = (", ".join(f"{c}={_quote(spec[c])}" for c in columns) for spec in specs)
                    sql(f"ALTER TABLE {qualified} {change} {between.join(f'PARTITION ({part})' for part in parts)}")
        sql(f"REFRESH TABLE {qualified}")

    def _is_published(self, qualified: str) -> bool:
        """Whether the catalog has this table of this warehouse."""
        if not self.spark.catalog.tableExists(qualified):
            return False
        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {qualified}").collect())
        return properties.get(ROOT_PROPERTY) == self.root

    def publish(self, product_history: bool = False) -> DataFrame:
        """Register all layers by name; returns the published objects (layer, name, kind).

        With ``product_history`` there is a fifth gold view, ``dim_product_history``: every price version of each product
        with its category and the dates on which it was valid, numbered in order. It stays when this warehouse is published again.
        """
        for layer in LAYERS:
            self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {layer}")
        for spec in SOURCES:
            attempts = self.bronze.committed_attempts(spec.name)
            self._external_table(f"bronze.{spec.name}", spec.bronze_ddl, self.bronze.table_path(spec.name),
                                 [{DROP_COL: drop, ATTEMPT_COL: attempt} for attempt, drop in attempts.items()])
            self._publish_silver(spec.name)
        self._external_table("bronze.load_log", BRONZE_LOG_DDL, self.bronze.log.path)
        self._external_table("silver.load_log", SILVER_LOG_DDL, self.silver.log.path)
        self._publish_gold(product_history)
        return self.published()

    def _publish_silver(self, name: str) -> None:
        self._external_table(f"silver.{name}", stored_ddl(name), self.silver.table_path(name),
                             [{RUN_COL: run} for run in self.silver.visible_runs(name)])

    def refresh_sales(self) -> None:
        """Show newly promoted sales in ``silver.store_sales`` too, if this warehouse is published."""
        if self._is_published("silver.store_sales"):
            self._publish_silver("store_sales")

    def _publish_gold(self, product_history: bool) -> None:
        self.silver.make_readable()
        queries = gold_view_sql(self.root)
        if not product_history and not self._is_published(f"gold.{HISTORY_VIEW}"):
            self.spark.sql(f"DROP VIEW IF EXISTS gold.{HISTORY_VIEW}")
            del queries[HISTORY_VIEW]
        for name, query in queries.items():
            self.spark.sql(f"CREATE OR REPLACE VIEW gold.{name} TBLPROPERTIES ({_quote(ROOT_PROPERTY)} = {_quote(self.root)}) AS {query}")

    def published(self) -> DataFrame:
        """The catalog's objects in the three layers: (layer, name, kind)."""
        rows = []
        for layer in LAYERS:
            for t in self.spark.catalog.listTables(layer):
                if t.namespace and t.namespace[-1] == layer:
                    rows.append((layer, t.name, "view" if t.tableType == "VIEW" else "table"))
        return self.spark.createDataFrame(sorted(rows), "layer STRING, name STRING, kind STRING")

    def inventory(self) -> DataFrame:
        """Exact row counts of every published data object (load logs excluded), in one job."""
        parts = []
        for layer, name, kind in self.published().collect():
            if name == "load_log":
                continue
            parts.append(self.spark.table(f"{layer}.{name}").agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(layer).alias("table_schema"), F.lit(name).alias("table_name"),
                F.lit("VIEW" if kind == "view" else "BASE TABLE").alias("table_type"), "row_count"))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
