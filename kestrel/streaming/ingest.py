"""Structured Streaming ingest of power exports and bank transfers.

Both jobs read appended Parquet files with a declared schema and keep a table
current with ``foreachBatch``; the streaming checkpoint records which files
each batch covered, so a restarted query replays an unfinished batch with the
same rows and the same batch id.

* Power: each batch keeps, per site and hour, the reading with the lowest
  ``file_row`` and writes it as one partition named by its batch id. A batch
  touches no other partition, so a stop at any point leaves all earlier batches
  whole, and the replay writes its own again. The hourly table is the merge of
  all partitions (:func:`hourly_power_table`); as the lowest ``file_row`` wins,
  any arrival order gives the same table.
* Transfers: repeats are dropped by ``transaction_id`` in the state store
  (no watermark, so no late row is ever dropped). Each batch writes its daily
  per-sender totals as one partition named by its batch id; a replay
  overwrites that partition instead of adding twice. The daily table is the
  sum over batch partitions (:func:`daily_transfer_totals`), which
  :func:`compact_transfer_totals` can fold into one snapshot.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kestrel.operators.series import dedup_first
from kestrel.plans.wind import in_period
from kestrel.functions.timefn import utc_from_date_time
from kestrel.session import checkpoint_dir
from kestrel.sources.tables import SCHEMAS

POWER_KEYS = ["site_id", "hour_utc"]
POWER_COLUMNS = ["site_id", "hour_utc", "price_area", "station_id", "actual"]
POWER_BATCHES = "site_id long, hour_utc timestamp, file_row long, price_area string, station_id long, actual double, batch_id long"


def _file_stream(spark: SparkSession, source_dir: str, table: str, glob: str | None,
                 max_files: int | None) -> DataFrame:
    """Read the folder's files; ``glob`` picks files, or folders whose files are all read, by their name in it."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if glob:
        source_dir = f"{source_dir.rstrip('/')}/{{{glob}}}"  # braces make it a pattern; Spark takes a plain path for a folder
    else:
        reader = reader.option("pathGlobFilter", "*.parquet")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source_dir)


# --------------------------------------------------------------------------- power

def start_power_ingest(spark: SparkSession, source_dir: str, batches_path: str, checkpoint_path: str,
                       glob: str | None = None, max_files: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Start the stream that adds each batch's first reading per site and hour under ``batches_path``."""
    stream = (_file_stream(spark, source_dir, "power_readings", glob, max_files)
              .withColumn("hour_utc", utc_from_date_time("reading_date", "reading_time"))
              .filter(F.col("hour_utc").isNotNull() & in_period("hour_utc"))
              .select(*POWER_KEYS, "file_row", "price_area", "station_id", "actual"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (dedup_first(batch, POWER_KEYS, "file_row").withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(batches_path))

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def hourly_power_table(spark: SparkSession, batches_path: str) -> DataFrame:
    """The reading with the lowest ``file_row`` of all batches, per site and hour."""
    batches = spark.read.schema(POWER_BATCHES).parquet(batches_path)
    return dedup_first(batches, POWER_KEYS, "file_row").select(*POWER_COLUMNS)


def compact_hourly_power(spark: SparkSession, batches_path: str, snapshot_path: str) -> None:
    """Write the hourly table as it stands to a new location, for readers that shouldn't merge batches."""
    hourly_power_table(spark, batches_path).write.mode("overwrite").parquet(snapshot_path)


def power_stream_ingest(spark: SparkSession, source_dir: str, work_dir: str | None = None,
                        glob: str = "power_readings.parquet") -> DataFrame:
    """Ingest the power export under ``source_dir`` as a stream to completion and return the table."""
    work = work_dir or os.path.join(checkpoint_dir(spark), f"power-ingest-{uuid.uuid4().hex}")
    q = start_power_ingest(spark, source_dir, os.path.join(work, "batches"), os.path.join(work, "stream"), glob=glob)
    q.awaitTermination()
    return hourly_power_table(spark, os.path.join(work, "batches"))


# --------------------------------------------------------------------------- transfers

def start_transfer_totals(spark: SparkSession, source_dir: str, deltas_path: str, checkpoint_path: str,
                          glob: str | None = None, max_files: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Start the stream that adds each batch's new transfers to per-sender daily totals."""
    stream = (_file_stream(spark, source_dir, "bank_transfers", glob, max_files)
              .dropDuplicates(["transaction_id"]))

    def write_delta(batch: DataFrame, batch_id: int) -> None:
        product = F.col("amount") * F.col("exchange_rate")
        delta = (batch.filter(F.col("account_from").isNotNull())
                 .groupBy("account_from", F.to_date("transaction_timestamp").alias("day"))
                 .agg(F.count(F.lit(1)).alias("transfers"), F.sum(product).cast("decimal(38,4)").alias("amount_dkk"),
                      F.count(product).alias("priced"))
                 .withColumn("batch_id", F.lit(batch_id)))
        (delta.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(deltas_path))

    writer = stream.writeStream.foreachBatch(write_delta).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def daily_transfer_totals(spark: SparkSession, deltas_path: str) -> DataFrame:
    """Per sender and day: distinct transfers and exact DKK total (null when no transfer is priced)."""
    d = spark.read.parquet(deltas_path)
    g = d.groupBy("account_from", "day").agg(F.sum("transfers").alias("transfers"),
                                             F.sum("amount_dkk").alias("_amt"), F.sum("priced").alias("_p"))
    return g.select("account_from", "day", F.col("transfers").cast("long"),
                    F.when(F.col("_p") > 0, F.col("_amt")).cast("decimal(38,4)").alias("amount_dkk"))


def compact_transfer_totals(spark: SparkSession, deltas_path: str, snapshot_path: str) -> None:
    """Fold the batch deltas into one snapshot table at a new location."""
    daily_transfer_totals(spark, deltas_path).write.mode("overwrite").parquet(snapshot_path)


def transfer_stream_totals(spark: SparkSession, source_dir: str, work_dir: str | None = None,
                           glob: str = "bank_transfers.parquet") -> DataFrame:
    """Ingest the transfers under ``source_dir`` as a stream to completion and return the daily totals."""
    work = work_dir or os.path.join(checkpoint_dir(spark), f"transfer-totals-{uuid.uuid4().hex}")
    q = start_transfer_totals(spark, source_dir, os.path.join(work, "deltas"), os.path.join(work, "stream"), glob=glob)
    q.awaitTermination()
    return daily_transfer_totals(spark, os.path.join(work, "deltas"))
