"""Dense surrogate keys 1..N in a global sort order, without a single-partition window.

``row_number()`` over an un-partitioned window moves every row into one
task. Instead the rows are range-partitioned on the sort key and sorted
within each range; the ranged data is checkpointed (range bounds come from
a sample, so the layout must be fixed before it is read twice); each row's
position inside its partition comes from ``monotonically_increasing_id``;
and a tiny table of per-partition counts (one row per partition, so its
size is bounded by the partition count) supplies the offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


PART_ROWS = 500_000


def parts_of(df: DataFrame) -> int:
    """Into how many partitions to deal rows, so that the memory of a task that sorts or groups one does not grow with the table.

    Partitions sized by their shuffled bytes can hold many times as many rows where these compress well.
    """
    return max(1, -(-df.count() // PART_ROWS))


def dense_keys(df: DataFrame, order: Sequence[Column], key_name: str,
               num_partitions: int | None = None) -> DataFrame:
    """Add ``key_name`` numbering the rows 1..N by ``order`` (ascending sort orders, ties broken by the caller)."""
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    located = ranged.select("*", F.spark_partition_id().alias("_part"),
                            F.monotonically_increasing_id().alias("_pos"))
    sizes = located.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = located.join(F.broadcast(offsets), "_part")
    key = (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("bigint").alias(key_name)
    return numbered.select(key, *df.columns)
