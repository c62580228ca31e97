"""Read raw (bronze-shaped) tables: one Parquet file or folder per feed, fixed schema.

Reading with the declared schema (never inferred) keeps types stable across
drops and lets Catalyst prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .specs import BY_NAME


def raw_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The raw rows of one feed, all drops, tagged with drop name and arrival time."""
    return spark.read.schema(BY_NAME[name].bronze_ddl).parquet(raw_path(folder, name))


class RawTables:
    """The seven raw feeds under one folder, read lazily by feed name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_raw(self.spark, self.folder, name)
        return self._frames[name]
