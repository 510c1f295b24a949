"""Streaming 15-minute speed summaries per traffic segment, late readings included.

Readings are typed as in the batch scan, exact repeats are dropped by a
streaming deduplication on every landed field, and tumbling windows of the
reading time are aggregated in update mode. There is deliberately no
watermark: no reading is discarded however late it lands, so the
deduplication and window state grow with the distinct readings and windows
(use the RocksDB state store for large state). Each micro-batch appends its
updated window rows, keyed by batch id, to an updates table; the current
summary is the latest update per window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.feeds import scan_traffic
from ..sources.sinks import commit_version, committed_versions
from ..sources.tables import TRAFFIC_FEED

WINDOW = "15 minutes"


def window_summaries(readings: DataFrame, window: str = WINDOW) -> DataFrame:
    """Per segment and tumbling window: readings, valid speeds, mean and minimum valid speed."""
    valid = F.col("current_speed") >= 0
    return (
        readings.where(F.col("reading_time").isNotNull())
        .groupBy("segment_id", F.window("reading_time", window).alias("w"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count_if(F.coalesce(valid, F.lit(False))).alias("valid_speeds"),
            F.avg(F.when(valid, F.col("current_speed"))).alias("avg_speed"),
            F.min(F.when(valid, F.col("current_speed"))).alias("min_speed"),
        )
        .select("segment_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                "readings", "valid_speeds", "avg_speed", "min_speed")
    )


def run_speed_windows(
    spark: SparkSession, landing_dir: str, key: str, checkpoint: str, root: str | None = None, max_files_per_trigger: int = 7
) -> DataFrame:
    """Run the window stream over the landed traffic files; return the current summaries."""
    stream = (
        spark.readStream.schema(TRAFFIC_FEED)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(f"{landing_dir.rstrip('/')}/traffic_feed")
        .dropDuplicates(TRAFFIC_FEED.fieldNames())
    )
    summaries = window_summaries(scan_traffic(stream))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        commit_version(spark, batch.withColumn("batch_id", F.lit(batch_id)), "speed_window_updates",
                       f"{key}-b{batch_id:09d}", root)

    query = (
        summaries.writeStream.outputMode("update").foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return current_windows(spark, key, root)


def current_windows(spark: SparkSession, key: str, root: str | None = None) -> DataFrame:
    """The latest update of every (segment, window) from the updates table."""
    paths = committed_versions(spark, "speed_window_updates", f"{key}-b", root)
    if not paths:
        return spark.createDataFrame(
            [], "segment_id string, window_start timestamp, window_end timestamp, readings bigint, valid_speeds bigint, "
                "avg_speed double, min_speed double")
    updates = spark.read.parquet(*paths)
    latest = Window.partitionBy("segment_id", "window_start").orderBy(F.col("batch_id").desc())
    return updates.withColumn("_r", F.row_number().over(latest)).where("_r = 1").drop("_r", "batch_id")
