"""Reading corpus tables and keeping intermediate ones where every executor finds them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.session import new_workspace, setting

FILTER_WORDS = 1 << 20
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The same rows, written under the shared folder and read back.

    Cuts the lineage: a lost executor costs a reread, not a recomputation, and
    several readers share one computation. Nothing reads the shuffle files of the write
    again, so they go at once and do not add up over the steps of a job.
    """
    path = new_workspace(df.sparkSession, purpose)
    with setting(df.sparkSession, DROP_SHUFFLES, "true"):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_for_merging(df: DataFrame, purpose: str) -> DataFrame:
    """``stored`` rows that are joined by sorting, however small their files look.

    Files of ids and hashes that compress well unpack to many times their size, too much to be collected and broadcast.
    """
    return stored(df, purpose).hint("merge")


def perhaps_in(rows: DataFrame, wanted: DataFrame, *keys: str, rest: bool = False) -> DataFrame:
    """``rows`` without most of those whose ``keys`` are not in ``wanted``, and with all others; with ``rest``, those left out.

    The hashes of the wanted keys set bits in a table of at most ``FILTER_WORDS`` rows, whatever their number, so
    that every task can hold it and rows that nothing wants are dropped before a shuffle.
    """
    code = F.xxhash64(*keys)
    word = F.pmod(code, F.lit(FILTER_WORDS)).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.shiftright(code, 40), F.lit(64)).cast("int"))
    known = wanted.select(word.alias("_word"), bit.alias("_bit")).groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    held = F.col("_bits").bitwiseAND(bit) != 0
    if rest:
        return rows.join(F.broadcast(known), word == F.col("_word"), "left").where(~F.coalesce(held, F.lit(False))).select(rows.columns)
    return rows.join(F.broadcast(known), word == F.col("_word")).where(held).select(rows.columns)
