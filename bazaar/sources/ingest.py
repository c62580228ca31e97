"""Bronze ingest: typed, audited, rerunnable loads of monthly CSV drops.

A drop is a folder ``<drops root>/<drop folder>/<system>/<file>.csv`` per
feed. For each feed of a drop the loader

1. logs ``skipped_no_file`` (0 rows, no path) when the file is absent - this
   check comes first, so a rerun logs it again;
2. does nothing at all when ``(table, drop)`` already has ``commit_load``;
3. logs ``begin_load``, reads the file with the feed's fixed schema by
   position (header skipped, spaces kept, empty fields NULL, any malformed
   row fails the file), tags every row with the drop name and arrival time
   and writes it to a new attempt folder under the folder of the drop, counting rows as they are written;
4. logs ``commit_load`` with the count, or ``failed`` and the reason if anything
   raised, and carries on with the next feed; after the last one it raises
   ``LoadFailed`` if a feed failed.

Readers see only attempts named by a ``commit_load`` event, so a stop at
any point leaves no partial drop visible and a retry never duplicates rows.
Each attempt is one Spark job: executors parse CSV splits and write Parquet
in a single stage, with no shuffle.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import setting, utc_now
from .logs import AuditLog, ntz, raise_failures
from .specs import ARRIVAL_COL, BATCH_COL, BRONZE_LOG_DDL, BY_NAME, SOURCES, SourceSpec

DROP_COL = "drop_name"
ATTEMPT_COL = "attempt_id"

# A task that writes several drops keeps a file open for each, up to this number, instead of sorting its rows by drop in memory.
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
MOST_OPEN = 8


def partition_folder(value: str) -> str:
    """The name of a partition's folder for a text, with the characters escaped that Spark escapes."""
    return re.sub(r"""["#%'*/:=?\\{\[\]^\x01-\x1f\x7f]""", lambda m: f"%{ord(m[0]):02X}", value)


def drop_file(drops_root: str, folder: str, spec: SourceSpec) -> str:
    return f"{drops_root.rstrip('/')}/{folder}/{spec.system}/{spec.file}.csv"


def read_drop_csv(spark: SparkSession, path: str, spec: SourceSpec) -> DataFrame:
    """A feed file with its fixed schema, bound by position; raises if the path does not exist.

    A quote inside a quoted field is written twice.
    """
    return (spark.read.schema(spec.schema)
            .option("header", True).option("enforceSchema", True).option("mode", "FAILFAST")
            .option("encoding", "UTF-8").option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False).option("escape", '"')
            .csv(path))


def tag_batch(df: DataFrame, batch: str, arrival: dt.datetime) -> DataFrame:
    """Add the drop name and arrival time to every raw row."""
    return df.withColumns({BATCH_COL: F.lit(batch), ARRIVAL_COL: ntz(arrival)})


def partition_values(folders: str) -> dict[str, str]:
    """The partition columns of a path such as ``drop_name=a/attempt_id=b``, as texts."""
    parts = (folder.split("=", 1) for folder in folders.split("/"))
    return {column: re.sub("%([0-9A-F]{2})", lambda m: chr(int(m[1], 16)), value) for column, value in parts}


@dataclass
class IngestResult:
    table_name: str
    batch_name: str
    status: str
    row_affected: int
    error: str | None = None


class Bronze:
    """The raw layer of a warehouse rooted at ``root``: seven tables and a load log."""

    def __init__(self, spark: SparkSession, root: str, fresh: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = AuditLog(spark, f"{self.root}/bronze/load_log", BRONZE_LOG_DDL, fresh)

    def table_path(self, name: str) -> str:
        return f"{self.root}/bronze/{name}"

    # ---------------------------------------------------------------- reading
    def committed_pairs(self) -> set[tuple[str, str]]:
        return {(e["table_name"], e["batch_name"]) for e in self.log.committed()}

    def committed_attempts(self, name: str, batches: list[str] | None = None) -> dict[str, str]:
        """The drop of each visible attempt."""
        return {e[ATTEMPT_COL]: e["batch_name"] for e in self.log.committed(name) if batches is None or e["batch_name"] in batches}

    def table(self, name: str, batches: list[str] | None = None) -> DataFrame:
        """The committed rows of one bronze table; of some drops only, it opens only their files."""
        spec = BY_NAME[name]
        schema = StructType.fromDDL(f"{spec.bronze_ddl}, {DROP_COL} STRING, {ATTEMPT_COL} STRING")
        attempts = self.committed_attempts(name, batches)
        if not attempts:
            return self.spark.createDataFrame([], schema).drop(DROP_COL, ATTEMPT_COL)
        df = self.spark.read.schema(schema).parquet(self.table_path(name))
        return df.where(F.col(ATTEMPT_COL).isin(sorted(attempts))).drop(DROP_COL, ATTEMPT_COL)

    # ---------------------------------------------------------------- loading
    def ingest_drop(self, drops_root: str, folder: str, batch: str,
                    arrival: dt.datetime | dict[str, dt.datetime] | None = None) -> list[IngestResult]:
        """Load all seven feeds of one drop, in the fixed feed order.

        ``arrival`` is the drop's arrival time (default now), or a time per
        feed name when the feeds of one drop arrived at different times.
        """
        default = arrival if isinstance(arrival, dt.datetime) else utc_now()
        per_feed = arrival if isinstance(arrival, dict) else {}
        committed = self.committed_pairs()
        skipped: list[dict] = []
        results = [self.ingest_file(drops_root, folder, spec, batch, per_feed.get(spec.name, default), committed,
                                    skipped) for spec in SOURCES]
        self.log.append(skipped)
        return raise_failures(results)

    def ingest_file(self, drops_root: str, folder: str, spec: SourceSpec, batch: str, arrival: dt.datetime,
                    committed: set[tuple[str, str]], skipped: list[dict]) -> IngestResult:
        """Load one feed file of a drop; a missing file is recorded in ``skipped`` for the caller to log."""
        path = drop_file(drops_root, folder, spec)
        event = {"batch_name": batch, "table_name": spec.name, "batch_time": arrival}
        try:
            raw = read_drop_csv(self.spark, path, spec)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            skipped.append({**event, "row_affected": 0, "file_path": None, "status": "skipped_no_file"})
            return IngestResult(spec.name, batch, "skipped_no_file", 0)
        if (spec.name, batch) in committed:
            return IngestResult(spec.name, batch, "already_loaded", 0)
        attempt = uuid.uuid4().hex
        self.log.append([{**event, "row_affected": 0, "file_path": path, "status": "begin_load",
                          ATTEMPT_COL: attempt}])
        try:
            rows = self._write_attempt(tag_batch(raw, batch, arrival), spec.name, batch, attempt)
            self._commit(spec.name, batch, arrival, rows, path, attempt)
        except Exception as error:
            self.log.append([{**event, "row_affected": 0, "file_path": path, "status": "failed",
                              ATTEMPT_COL: attempt, "error": str(error)}])
            return IngestResult(spec.name, batch, "failed", 0, str(error))
        return IngestResult(spec.name, batch, "commit_load", rows)

    def import_tagged(self, name: str, rows: DataFrame, batch: str, arrival: dt.datetime) -> IngestResult:
        """Land rows that already carry their drop tags (an archived raw extract) as one bronze load.

        Same protocol as a file load: skipped if committed, ``begin_load``,
        attempt write with a row count, then ``commit_load`` or ``failed``.
        """
        if (name, batch) in self.committed_pairs():
            return IngestResult(name, batch, "already_loaded", 0)
        attempt = uuid.uuid4().hex
        event = {"batch_name": batch, "table_name": name, "batch_time": arrival, "file_path": None,
                 ATTEMPT_COL: attempt}
        self.log.append([{**event, "row_affected": 0, "status": "begin_load"}])
        try:
            rows = self._write_attempt(rows.select(*BY_NAME[name].columns, BATCH_COL, ARRIVAL_COL), name, batch, attempt)
            self._commit(name, batch, arrival, rows, None, attempt)
        except Exception as error:
            self.log.append([{**event, "row_affected": 0, "status": "failed", "error": str(error)}])
            return IngestResult(name, batch, "failed", 0, str(error))
        return IngestResult(name, batch, "commit_load", rows)

    def land_history(self, name: str, rows: DataFrame, arrivals: dict[str, dt.datetime]) -> list[dict]:
        """Write the tagged rows of many drops in one pass, each drop to its own folder.

        Returns an event for each drop that was not committed before; its rows become visible when the event is given
        to ``commit_landed``. If the write fails, all of them are logged as ``failed`` and the error is raised.
        """
        committed = self.committed_pairs()
        events = [{"batch_name": b, "table_name": name, "batch_time": arrival, "file_path": None, ATTEMPT_COL: uuid.uuid4().hex}
                  for b, arrival in arrivals.items() if (name, b) not in committed]
        if not events:
            return []
        self.log.append([{**e, "row_affected": 0, "status": "begin_load"} for e in events])
        attempts = F.create_map(*[F.lit(value) for e in events for value in (e["batch_name"], e[ATTEMPT_COL])])
        placed = rows.where(F.col(BATCH_COL).isin([e["batch_name"] for e in events])).select(
            *BY_NAME[name].columns, BATCH_COL, ARRIVAL_COL, F.col(BATCH_COL).alias(DROP_COL), F.element_at(attempts, F.col(BATCH_COL)).alias(ATTEMPT_COL))
        counted = Observation(f"bronze_{name}_{uuid.uuid4().hex}")
        sizes = [F.count_if(F.col(BATCH_COL) == e["batch_name"]).alias(f"n{i}") for i, e in enumerate(events)]
        try:
            with setting(self.spark, OPEN_FILES, str(MOST_OPEN)):
                placed.observe(counted, *sizes).write.mode("append").partitionBy(DROP_COL, ATTEMPT_COL).parquet(self.table_path(name))
        except Exception as error:
            self.log.append([{**e, "row_affected": 0, "status": "failed", "error": str(error)} for e in events])
            raise
        return [{**e, "row_affected": int(counted.get[f"n{i}"])} for i, e in enumerate(events)]

    def commit_landed(self, events: list[dict]) -> list[IngestResult]:
        """Make landed drops visible; raises ``LoadFailed`` after the last one if any could not be committed."""
        results = []
        for e in events:
            name, batch, rows = e["table_name"], e["batch_name"], e["row_affected"]
            try:
                self._commit(name, batch, e["batch_time"], rows, None, e[ATTEMPT_COL])
                results.append(IngestResult(name, batch, "commit_load", rows))
            except Exception as error:
                self.log.append([{**e, "row_affected": 0, "status": "failed", "error": str(error)}])
                results.append(IngestResult(name, batch, "failed", 0, str(error)))
        return raise_failures(results)

    def withdraw(self, batch: str) -> None:
        """Take the rows of a drop out of every raw table; a corrected drop can then be loaded under its name."""
        self.log.append([{**e, "row_affected": 0, "status": "withdrawn"} for e in self.log.committed() if e["batch_name"] == batch])

    def _write_attempt(self, df: DataFrame, name: str, batch: str, attempt: str) -> int:
        counted = Observation(f"bronze_{name}_{attempt}")
        df.observe(counted, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(
            f"{self.table_path(name)}/{DROP_COL}={partition_folder(batch)}/{ATTEMPT_COL}={attempt}")
        return int(counted.get["rows"])

    def _commit(self, name: str, batch: str, arrival: dt.datetime, rows: int, path: str | None,
                attempt: str) -> None:
        self.log.append([{"batch_name": batch, "table_name": name, "batch_time": arrival, "row_affected": rows,
                          "file_path": path, "status": "commit_load", ATTEMPT_COL: attempt}])

    def audit_state(self) -> DataFrame:
        """The last event per (table, drop): its status and affected rows."""
        return self.log.last_status().select("table_name", "batch_name", "status", "row_affected")
