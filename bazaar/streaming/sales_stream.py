"""Raw sales drops as a stream: cleanse each micro-batch and append it to silver sales.

The file source picks up raw sales files as they land (tagged Parquet, one
file or more per drop) and the Parquet file sink appends the cleansed lines.
Both sides are checkpointed: the source remembers which files it has read
and the sink commits each micro-batch's files in its metadata log, so a
query stopped at any point and restarted from the same checkpoint neither
skips nor repeats a drop. Cleansing is the same stateless projection as the
batch loader, so no state store is involved.

``promote_sales_on_arrival`` feeds the warehouse's own silver sales table instead: it follows the raw
layer's load log as a stream, and each new sales load is promoted through the silver load log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..functions.cleanse import clean_sales
from ..plans.warehouse import Warehouse
from ..sources.specs import BATCH_COL, BRONZE_LOG_DDL, BY_NAME, SILVER_DDL, silver_columns


def cleansed_sales_stream(spark: SparkSession, source: str, files_per_batch: int | None = 1) -> DataFrame:
    """A streaming DataFrame of cleansed sales lines from the tagged raw files under ``source``."""
    reader = spark.readStream.schema(BY_NAME["store_sales"].bronze_ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return clean_sales(reader.parquet(source)).select(*silver_columns("store_sales"), BATCH_COL)


def start_sales_to_silver(spark: SparkSession, source: str, sink: str, checkpoint: str,
                          files_per_batch: int | None = 1, available_now: bool = True) -> StreamingQuery:
    """Start (or resume from ``checkpoint``) the stream; with ``available_now`` it stops when caught up."""
    writer = (cleansed_sales_stream(spark, source, files_per_batch).writeStream.format("parquet")
              .outputMode("append").option("path", sink).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_silver_sales(spark: SparkSession, sink: str) -> DataFrame:
    """The committed output of the stream (only files listed in the sink's metadata log)."""
    return spark.read.schema(f"{SILVER_DDL['store_sales']}, {BATCH_COL} STRING").parquet(sink)


def promote_sales_on_arrival(spark: SparkSession, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Promote each sales drop of the warehouse at ``root`` to silver once the raw layer has committed it.

    The silver load log decides what is pending, so a drop is promoted once whether a batch run or the
    stream gets to it, and a stream that is stopped at any point and restarted neither skips nor repeats
    one. The gold views of a published warehouse show the drop at once. A failed promotion ends the query; the drop stays pending for the restart. Batch loads of sales
    and the stream must not run at the same time.
    """
    loads = (spark.readStream.schema(BRONZE_LOG_DDL).parquet(f"{root}/bronze/load_log")
             .where("status = 'commit_load' AND table_name = 'store_sales'"))

    def promote(arrived: DataFrame, _: int) -> None:
        if not arrived.isEmpty():
            warehouse = Warehouse(spark, root)
            warehouse.silver.load(tables=["store_sales"])
            warehouse.refresh_sales()

    writer = loads.writeStream.foreachBatch(promote).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
