"""Sharding of a table by extendible hashing.

A directory maps prefixes of a key's hash to shards. It starts as one shard; each shard
over the byte limit splits on the next bit of the hash, and all others stay as they are.
Sizes are summed once per ``BITS`` further bits, over the rows of oversized shards only;
the splits follow from the sums.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm.tables import stored

BITS = 16
HASH_BITS = 64


def shard_assignments(docs: DataFrame, limit: int = 64 << 20) -> DataFrame:
    """``(doc_id, bytes, shard, depth, shard_rows, shard_bytes)`` for every row of ``docs``.

    ``bytes`` is the length of ``text`` in UTF-8 (null: 0). ``shard`` is the row's hash prefix of
    ``depth`` bits, written as 0s and 1s (the only shard of a small table: an empty string). Every
    shard holds at most ``limit`` bytes unless all its rows share one ``doc_id``, which stay
    together; null ids count as one id.
    """
    rows = stored(docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("bytes"),
                              F.lpad(F.conv(F.hex(F.xxhash64("doc_id")), 16, 2), HASH_BITS, "0").alias("bits")), "sizes")
    found, depth = [], 0
    while True:
        upto = depth + BITS
        cells = stored(rows.groupBy(F.substring("bits", 1, upto).alias("cell")).agg(
            F.count("*").alias("rows"), F.sum("bytes").alias("bytes")), "cells")
        levels = cells.withColumn("depth", F.explode(F.sequence(F.lit(depth), F.lit(upto)))).withColumn(
            "shard", F.substring("cell", F.lit(1), F.col("depth")))
        sums = levels.groupBy("depth", "shard").agg(F.sum("rows").alias("shard_rows"), F.sum("bytes").alias("shard_bytes"))
        fits = (F.col("shard_bytes") <= limit) | (F.col("depth") == HASH_BITS)
        directory = stored(levels.select("cell", "depth", "shard").join(sums.where(fits), ["depth", "shard"]).groupBy("cell").agg(
            F.min(F.struct("depth", "shard", "shard_rows", "shard_bytes")).alias("at")).select("cell", "at.*"), "directory")
        cell = rows.withColumn("cell", F.substring("bits", 1, upto))
        found.append(cell.join(directory, "cell").select("doc_id", "bytes", "shard", "depth", "shard_rows", "shard_bytes"))
        if upto == HASH_BITS or cells.join(directory, "cell", "left_anti").isEmpty():
            return reduce(DataFrame.union, found)
        rows = stored(cell.join(directory, "cell", "left_anti").drop("cell"), "sizes")
        depth = upto


def write_shards(docs: DataFrame, path: str, limit: int = 64 << 20) -> None:
    """Write ``docs`` to ``path`` with one folder per shard; an existing folder is an error."""
    shards = shard_assignments(docs, limit).select(F.col("doc_id").alias("_id"), F.concat(F.lit("b"), "shard").alias("shard")).distinct()
    (docs.drop("shard").join(shards, docs["doc_id"].eqNullSafe(shards["_id"])).drop("_id")
     .repartition("shard").write.partitionBy("shard").parquet(path))
