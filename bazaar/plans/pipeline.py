"""Incremental silver loader: promote pending bronze drops, table by table, with an audit log.

For each feed the loader finds the drops committed in bronze but not yet in
silver (a set difference of the two logs), logs ``begin_load`` for each,
cleanses their rows and applies the feed's load rule:

* ``upsert``: latest arrival per key over the pending drops, then a type-1
  merge into the stored table (``operators.upsert``);
* ``guarded_upsert`` (customers): freshest create date per id, then a merge
  that never lets an older or undated row overwrite;
* ``history`` (products): every row appended as a version, and only the
  affected keys' intervals rebuilt - the rest of the history is carried over
  untouched;
* ``append`` (sales): cleansed lines appended under the run; earlier drops
  are never rewritten.

Upserted tables and the product history are written whole to a new
``run_id`` folder and sales to a new run partition; a ``commit_load`` event
(with the run's insert and update counts, one per pending drop) makes the
run visible. Drops are promoted one at a time in arrival order, unless the
caller asks to catch up on all of them at once. If anything fails, ``failed``
is logged with the reason, the visible data stays as it was, the feed's drops
stay pending and the next feed is loaded; at the end the load raises
``LoadFailed``. A feed with nothing pending is skipped, so a rerun writes and
logs nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.cleanse import CLEANSERS, match_key
from ..operators.dedup import freshest_per_key, latest_per_key
from ..operators.history import changed_versions, close_intervals
from ..operators.keys import parts_of
from ..operators.upsert import not_older, scd1_upsert
from ..session import utc_now
from ..sources.ingest import Bronze
from ..sources.logs import AuditLog, ntz, raise_failures
from ..sources.specs import (ARRIVAL_COL, BATCH_COL, CREATED_COL, SILVER_DDL, SILVER_LOG_DDL, SOURCES,
                             UPDATED_COL, silver_columns)
from .silver import SilverSnapshot, UPSERT_KEYS

RUN_COL = "run_id"


def pending_batches(bronze_log: DataFrame, silver_log: DataFrame) -> DataFrame:
    """``(table_name, batch_name)`` committed in bronze and not committed in silver.

    Only ``commit_load`` counts as promoted; names compare exactly. A
    distinct set difference, so no pair appears twice however many events exist.
    Withdrawn drops are not looked at; ``Silver.pending`` heeds them.
    """
    def done(log: DataFrame) -> DataFrame:
        return log.where(F.col("status") == "commit_load").select("table_name", "batch_name")

    return done(bronze_log).subtract(done(silver_log))


def stored_ddl(name: str) -> str:
    """Silver table as stored: business columns, drop of the last write, audit times (and arrival for history)."""
    extra = f", {ARRIVAL_COL} TIMESTAMP_NTZ" if name == "store_products" else ""
    return (f"{SILVER_DDL[name]}, {BATCH_COL} STRING, {CREATED_COL} TIMESTAMP_NTZ, "
            f"{UPDATED_COL} TIMESTAMP_NTZ{extra}")


@dataclass
class LoadResult:
    table_name: str
    batches: list[str]
    status: str
    rows_inserted: int
    rows_updated: int
    error: str | None = None


class Silver:
    """The silver layer of a warehouse: seven tables written per run, and a load log.

    With ``keep_source_end`` the last version of a product keeps the end date its source gave, so a
    discontinued product has no current version and leaves the product dimension.
    """

    def __init__(self, spark: SparkSession, root: str, bronze: Bronze, fresh: bool = False, keep_source_end: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.bronze = bronze
        self.keep_source_end = keep_source_end
        self.log = AuditLog(spark, f"{self.root}/silver/load_log", SILVER_LOG_DDL, fresh)

    def table_path(self, name: str) -> str:
        return f"{self.root}/silver/{name}"

    # ---------------------------------------------------------------- reading
    def _committed_runs(self, name: str) -> list[tuple[str, str]]:
        """``(run_id, batch)`` of the committed loads of one table, oldest first."""
        return [(e[RUN_COL], e["batch_name"]) for e in self.log.committed(name)]

    def visible_runs(self, name: str, as_of: str | None = None) -> list[str]:
        """The runs whose rows make up a table: every committed one of sales, the last one of other tables.

        With ``as_of`` those are the runs of that drop and of the ones that arrived before it.
        """
        runs = self._committed_runs(name)
        if as_of is not None:
            order = self.drops()
            if as_of not in order:
                raise ValueError(f"no drop {as_of!r} was promoted")
            later = {r for r, b in runs if order.index(b) > order.index(as_of)}
            if mixed := [b for r, b in runs if r in later and order.index(b) <= order.index(as_of)]:
                raise ValueError(f"{name} has no state as of {as_of!r}: {mixed} were promoted together with later drops")
            runs = [(r, b) for r, b in runs if r not in later]
        return sorted({r for r, _ in runs}) if name == "store_sales" else [r for r, _ in runs[-1:]]

    def drops(self) -> list[str]:
        """The promoted drops, in the order in which the first table of each arrived."""
        promoted = {e["batch_name"] for e in self.log.committed()}
        arrivals = sorted(((e["batch_time"], e["batch_name"]) for e in self.bronze.log.committed() if e["batch_name"] in promoted))
        return list(dict.fromkeys(batch for _, batch in arrivals))

    def make_readable(self) -> None:
        """Give tables and a log that were never written an empty file, so that they can be read by path."""
        for spec in SOURCES:
            empty = self.spark.createDataFrame([], StructType.fromDDL(stored_ddl(spec.name)))
            empty.write.mode("ignore").parquet(f"{self.table_path(spec.name)}/{RUN_COL}=none")
        self.spark.createDataFrame([], self.log.schema).write.mode("ignore").parquet(self.log.path)

    def table(self, name: str, with_audit: bool = False, as_of: str | None = None) -> DataFrame:
        """The visible rows of one silver table: the last committed run, or every committed sales run.

        With ``as_of``, a drop's name, the table is as it stood when that drop had been promoted and no later one had.
        """
        cols = silver_columns(name) + [BATCH_COL]
        if with_audit:
            cols += [CREATED_COL, UPDATED_COL] + ([ARRIVAL_COL] if name == "store_products" else [])
        return self.rows_of_runs(name, self.visible_runs(name, as_of)).select(*cols)

    def rows_of_runs(self, name: str, runs: list[str]) -> DataFrame:
        """What some runs wrote to one silver table, with all stored columns and the run."""
        schema = StructType.fromDDL(f"{stored_ddl(name)}, {RUN_COL} STRING")
        if not runs:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.table_path(name)).where(F.col(RUN_COL).isin(runs))

    def snapshot(self, as_of: str | None = None) -> SilverSnapshot:
        return SilverSnapshot.from_frames({s.name: self.table(s.name, as_of=as_of) for s in SOURCES})

    def pending(self, name: str) -> list[str]:
        """Drops of one table committed in bronze and not in silver (as in ``pending_batches``), by arrival; withdrawn ones count as absent."""
        promoted = {b for _, b in self._committed_runs(name)}
        return [b for _, b in self._arrivals(name) if b not in promoted]

    def _arrivals(self, name: str) -> list[tuple[dt.datetime, str]]:
        return sorted({(e["batch_time"], e["batch_name"]) for e in self.bronze.log.committed(name)})

    # ---------------------------------------------------------------- loading
    def load(self, now: dt.datetime | None = None, tables: list[str] | None = None,
             catch_up: bool = False) -> list[LoadResult]:
        """Promote every pending drop of every feed (or of ``tables``), one drop after the other.

        With ``catch_up`` all pending drops of a feed are merged in one run. A feed
        that fails keeps its later drops pending too, so their order holds on a retry.
        """
        now = now or utc_now()
        waiting = {s.name: self.pending(s.name) for s in SOURCES if tables is None or s.name in tables}
        if catch_up:
            steps = [waiting]
        else:
            order = dict.fromkeys(b for _, b in sorted(a for n in waiting for a in self._arrivals(n)))
            steps = [{n: [batch] for n, pending in waiting.items() if batch in pending} for batch in order]
        results: list[LoadResult] = []
        for step in steps:
            run_id = f"{now:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
            failed = {r.table_name for r in results if r.status == "failed"}
            results += [self.load_table(n, batches, run_id, now) for n, batches in step.items()
                        if batches and n not in failed]
        return raise_failures(results)

    def withdraw(self, batch: str, now: dt.datetime) -> None:
        """Return every table to its state before a drop; the drops promoted since then become pending again.

        Sales lines of other drops stay, unless they were promoted in one run with the drop.
        """
        events = []
        for spec in SOURCES:
            done = self.log.committed(spec.name)
            runs = [e[RUN_COL] for e in done]
            for run in {e[RUN_COL] for e in done if e["batch_name"] == batch}:
                since = [e for e in done if e[RUN_COL] == run] if spec.load == "append" else done[runs.index(run):]
                events += [{**e, "process_time": now, "rows_inserted": 0, "rows_updated": 0,
                            "status": "withdrawn" if e["batch_name"] == batch else "reverted"} for e in since]
        self.log.append(events)

    def load_table(self, name: str, batches: list[str], run_id: str, now: dt.datetime) -> LoadResult:
        def events(status, ins=0, upd=0, error=None):
            return [{"error": error, "run_id": run_id, "batch_name": b, "table_name": name, "process_time": now,
                     "rows_inserted": ins, "rows_updated": upd, "status": status} for b in batches]

        self.log.append(events("begin_load"))
        try:
            incoming = CLEANSERS[name](self.bronze.table(name, batches))
            inserted, updated = self._apply(name, incoming, run_id, now)
            self._commit(events("commit_load", inserted, updated))
        except Exception as error:
            self.log.append(events("failed", error=str(error)))
            return LoadResult(name, batches, "failed", 0, 0, str(error))
        return LoadResult(name, batches, "commit_load", inserted, updated)

    def _commit(self, events: list[dict]) -> None:
        self.log.append(events)

    def _write(self, df: DataFrame, name: str, run_id: str) -> None:
        """Write a run's rows to their own folder; they stay invisible until the run commits."""
        df.write.mode("errorifexists").parquet(f"{self.table_path(name)}/{RUN_COL}={run_id}")

    def _apply(self, name: str, incoming: DataFrame, run_id: str, now: dt.datetime) -> tuple[int, int]:
        rule = next(s.load for s in SOURCES if s.name == name)
        if rule == "append":
            return self._append_sales(incoming, run_id, now)
        if rule == "history":
            return self._append_history(incoming, run_id, now)
        columns = silver_columns(name) + [BATCH_COL]
        key = UPSERT_KEYS[name]
        if rule == "guarded_upsert":
            deduped = freshest_per_key(incoming, key(), "cst_create_date", columns, null_keys_per_drop=False)
            guard = not_older("cst_create_date")
        else:
            deduped = latest_per_key(incoming, key(), columns, null_keys_per_drop=False)
            guard = None
        merged = scd1_upsert(self.table(name, with_audit=True), deduped, key, columns, now, guard)
        counts = Observation(f"silver_{name}_{run_id}")
        observed = merged.observe(counts, F.count_if(F.col("_action") == "insert").alias("ins"),
                                  F.count_if(F.col("_action") == "update").alias("upd"))
        self._write(observed.drop("_action"), name, run_id)
        got = counts.get
        return int(got["ins"]), int(got["upd"])

    def _append_sales(self, incoming: DataFrame, run_id: str, now: dt.datetime) -> tuple[int, int]:
        """Append lines in files that each cover few order dates, so that a filter on the date skips most of them.

        The other sort columns only spread the lines of a frequent date over several files.
        """
        rows = incoming.select(*silver_columns("store_sales"), BATCH_COL, ntz(now).alias(CREATED_COL),
                               F.lit(None).cast("timestamp_ntz").alias(UPDATED_COL))
        parts = parts_of(incoming)
        order = ["sls_order_dt", "sls_ord_num", "sls_prd_key", "sls_cust_id"]
        ranged = rows.repartitionByRange(parts, *order) if parts > 1 else rows.repartitionByRange(*order)
        rows = ranged.sortWithinPartitions("sls_order_dt")
        counts = Observation(f"silver_sales_{run_id}")
        self._write(rows.observe(counts, F.count(F.lit(1)).alias("n")), "store_sales", run_id)
        return int(counts.get["n"]), 0

    def _append_history(self, incoming: DataFrame, run_id: str, now: dt.datetime) -> tuple[int, int]:
        """Append versions and rebuild the intervals of the keys they touch; count changed versions."""
        stored = self.table("store_products", with_audit=True)
        new = incoming.select(*silver_columns("store_products"), BATCH_COL, ntz(now).alias(CREATED_COL),
                              F.lit(None).cast("timestamp_ntz").alias(UPDATED_COL), ARRIVAL_COL)
        touched = new.select(match_key("prd_key").alias("_tk")).distinct()
        affected = stored.join(touched, match_key("prd_key").eqNullSafe(F.col("_tk")), "left_semi")
        untouched = stored.join(touched, match_key("prd_key").eqNullSafe(F.col("_tk")), "left_anti")
        before = affected.unionByName(new)
        rebuilt = close_intervals(before, keep_source_end=self.keep_source_end)
        first_close = F.col(UPDATED_COL).isNull() & F.col("prd_end_dt").isNotNull()
        rebuilt = rebuilt.withColumn(UPDATED_COL, F.when(first_close, ntz(now)).otherwise(F.col(UPDATED_COL)))
        version_cols = silver_columns("store_products") + [BATCH_COL]
        changed = changed_versions(before, rebuilt, version_cols)
        self._write(untouched.unionByName(rebuilt), "store_products", run_id)
        return new.count(), changed
