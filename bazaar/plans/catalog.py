"""Catalog jobs: column profiles of raw tables.

A profile is one aggregation pass per table - NULL counts for every column
and the longest text for string columns - unpivoted into one row per
column. It reads the data rather than declared metadata, so it reports
what actually arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def profile_table(name: str, df: DataFrame) -> DataFrame:
    """One row per column: position, type, NULL count and longest text (characters)."""
    aggs = []
    for f in df.schema.fields:
        aggs.append(F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"n_{f.name}"))
        if isinstance(f.dataType, StringType):
            aggs.append(F.max(F.char_length(F.col(f"`{f.name}`"))).cast("bigint").alias(f"l_{f.name}"))
        else:
            aggs.append(F.lit(None).cast("bigint").alias(f"l_{f.name}"))
    one = df.agg(*aggs)
    entries = [F.struct(F.lit(f.name).alias("column_name"), F.lit(i).cast("bigint").alias("ordinal_position"),
                        F.lit(f.dataType.simpleString()).alias("data_type"),
                        F.col(f"n_{f.name}").cast("bigint").alias("null_count"),
                        F.col(f"l_{f.name}").alias("max_length"))
               for i, f in enumerate(df.schema.fields, start=1)]
    return one.select(F.lit(name).alias("table_name"), F.explode(F.array(*entries)).alias("e")).select(
        "table_name", "e.*")


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Profiles of several tables, one row per (table, column)."""
    out = None
    for name, df in tables.items():
        p = profile_table(name, df)
        out = p if out is None else out.unionByName(p)
    return out
