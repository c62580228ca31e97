"""Append-only audit logs: every load event is a row, and the log is also the control state.

A load is visible only once its ``commit_load`` event is in the log, so the
log decides what readers see: data written by an attempt that never
committed stays invisible, and a retry simply writes a new attempt. Events
are a handful of rows per load, created on the driver and appended as one
small Parquet file; ids grow with the clock, so no read is needed to number
them (one writer per warehouse is assumed).
"""

from __future__ import annotations

import datetime as dt
import itertools
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.errors import AnalysisException

# A drop that was withdrawn, and one that has to be promoted again because an earlier one was.
TAKEN_BACK = ("withdrawn", "reverted")

_seq = itertools.count()


def next_ids(n: int) -> list[int]:
    """``n`` increasing event ids: nanoseconds since the epoch plus a process-wide sequence."""
    base = time.time_ns()
    return [base + next(_seq) for _ in range(n)]


class LoadFailed(RuntimeError):
    """Some tables of a load failed; the others finished. ``results`` has the outcome of each."""

    def __init__(self, results: list):
        failed = [r for r in results if r.status == "failed"]
        super().__init__("; ".join(f"{r.table_name}: {r.error}" for r in failed))
        self.results = results


def raise_failures(results: list) -> list:
    """The results, unless one of them is a failure."""
    if any(r.status == "failed" for r in results):
        raise LoadFailed(results)
    return results


class AuditLog:
    """An append-only event table stored as Parquet under ``path``."""

    def __init__(self, spark: SparkSession, path: str, ddl: str, fresh: bool = False):
        """``fresh`` marks a log known to be empty (a new warehouse), so nothing is read until it is written."""
        self.spark, self.path, self.schema = spark, path, StructType.fromDDL(ddl)
        self._events: list[dict] | None = [] if fresh else None
        self._written = not fresh

    def append(self, events: list[dict]) -> None:
        if not events:
            return
        ids = next_ids(len(events))
        rows = [{f.name: e.get(f.name) for f in self.schema.fields} | {"load_id": i} for e, i in zip(events, ids)]
        tuples = [tuple(r[f.name] for f in self.schema.fields) for r in rows]
        self.spark.createDataFrame(tuples, self.schema).coalesce(1).write.mode("append").parquet(self.path)
        self._written = True
        if self._events is not None:
            self._events.extend(rows)

    def events(self) -> list[dict]:
        """All events as dictionaries, read once and then kept in step with this writer's appends.

        The log holds a few events per load, so it is small enough to hold
        on the driver; the loaders consult it many times per run.
        """
        if self._events is None:
            self._events = [r.asDict() for r in self.read().collect()]
        return self._events

    def committed(self, table: str | None = None) -> list[dict]:
        """The ``commit_load`` events (of one table) that no later event of their drop takes back, oldest first."""
        found: dict[tuple[str, str], list[dict]] = {}
        for event in sorted(self.events(), key=lambda e: e["load_id"]):
            drop = (event["table_name"], event["batch_name"])
            if event["status"] == "commit_load" and table in (None, event["table_name"]):
                found.setdefault(drop, []).append(event)
            elif event["status"] in TAKEN_BACK:
                found.pop(drop, None)
        return sorted((e for events in found.values() for e in events), key=lambda e: e["load_id"])

    def read(self) -> DataFrame:
        if not self._written:
            return self.spark.createDataFrame([], self.schema)
        try:
            return self.spark.read.schema(self.schema).parquet(self.path)
        except AnalysisException:
            return self.spark.createDataFrame([], self.schema)

    def last_status(self, keys=("table_name", "batch_name")) -> DataFrame:
        """The latest event per key (by event id)."""
        rest = [f.name for f in self.schema.fields if f.name not in keys and f.name != "load_id"]
        latest = self.read().groupBy(*keys).agg(F.max(F.struct("load_id", *rest)).alias("_e"))
        return latest.select(*keys, F.col("_e.load_id").alias("load_id"), *[F.col(f"_e.{c}").alias(c) for c in rest])


def ntz(value: dt.datetime):
    """A zone-less timestamp literal that ignores the session and machine zones."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
