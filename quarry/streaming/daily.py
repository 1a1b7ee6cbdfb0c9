"""Incremental daily aggregates: weather per cell and day, reviews per app and day.

Both read their table as a file stream, remove repeated deliveries with streaming state,
keep running aggregates per key in the state store, and upsert changed keys into an
output table (see ``quarry.streaming.upsert``). Late rows of any delay still update their
day, because the aggregation key carries no watermark.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import job_dir
from quarry.streaming.upsert import batch_writer, read_upserted, run_to_completion

#: Size of the files that one micro-batch takes. Every batch opens and saves all partitions of the state, so small files share one.
BATCH_BYTES = 256 << 20
WEATHER_KEYS = ["geohash", "day"]
REVIEW_KEYS = ["appId", "day"]


def _stream(spark: SparkSession, folder: str, file_glob: str, batch_bytes: int) -> DataFrame:
    """The Parquet data that ``file_glob`` names in ``folder`` as a stream: files, or tables stored as folders of files."""
    # A stream's plain path must be a folder. Braces make a pattern of it, which may also match a single file.
    path = os.path.join(folder, f"{{{file_glob}}}")
    return spark.readStream.schema(spark.read.parquet(path).schema).option("maxBytesPerTrigger", batch_bytes).parquet(path)


def weather_cell_daily_updates(readings: DataFrame) -> DataFrame:
    """Per (geohash, day of observation): distinct readings, mean temperature, total precipitation, max wind.

    Files may arrive in any order and readings late by any delay, so repeated deliveries are
    removed with exact state, one small key per reading, and no watermark drops a row.
    """
    distinct = readings.dropDuplicates(["station_id", "observed_at"])
    return distinct.groupBy("geohash", F.to_date("observed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.sum("temperature").alias("s_temperature"),
        F.count("temperature").alias("n_temperature"),
        F.sum("precipitation").alias("precipitation_sum"),
        F.max("wind_speed").alias("max_wind"),
    )


def finish_weather(table: DataFrame) -> DataFrame:
    return table.select(
        "geohash", "day", F.col("n_readings").cast("long"),
        F.try_divide(F.col("s_temperature"), F.col("n_temperature")).alias("temperature_mean"),
        "precipitation_sum", "max_wind",
    )


def run_weather_cell_daily(spark: SparkSession, folder: str, file_glob: str, out_dir: str, checkpoint_dir: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Run the weather stream over every available file and return the upserted table."""
    q = (
        weather_cell_daily_updates(_stream(spark, folder, file_glob, batch_bytes))
        .writeStream.outputMode("update")
        .foreachBatch(batch_writer(out_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    run_to_completion(q)
    return finish_weather(read_upserted(spark, out_dir, WEATHER_KEYS))


def _state_dirs(spark: SparkSession, job: str, base_dir: str) -> tuple[str, str]:
    root = job_dir(spark, job, source=base_dir)
    return os.path.join(root, "table"), os.path.join(root, "checkpoint")


def weather_cell_daily_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weather read as a stream of arriving files, kept as upserted per-cell daily aggregates."""
    out, ck = _state_dirs(spark, "weather_cell_daily_stream", base_dir)
    return run_weather_cell_daily(spark, base_dir, "weather.parquet", out, ck)


WEATHER_CELL_DAILY_STREAM_SQL = """
WITH r AS (SELECT DISTINCT ON (station_id, observed_at) * FROM weather)
SELECT geohash, observed_at::DATE AS day, count(*)::BIGINT AS n_readings, avg(temperature) AS temperature_mean,
       sum(precipitation) AS precipitation_sum, max(wind_speed) AS max_wind
FROM r GROUP BY ALL
"""


def review_daily_updates(reviews: DataFrame) -> DataFrame:
    """Per (appId, day): reviews, mean score and replied reviews, over reviews deduplicated by reviewId.

    Review files are not in review-time order, so duplicates are removed with exact
    (unbounded) streaming state keyed by reviewId.
    """
    distinct = reviews.dropDuplicates(["reviewId"])
    return distinct.groupBy("appId", F.to_date("at").alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("score").alias("s_score"),
        F.count("score").alias("n_score"),
        F.count("replyContent").alias("n_replied"),
    )


def run_review_daily(spark: SparkSession, folder: str, file_glob: str, out_dir: str, checkpoint_dir: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Run the review stream over every available file and return the upserted table."""
    q = (
        review_daily_updates(_stream(spark, folder, file_glob, batch_bytes))
        .writeStream.outputMode("update")
        .foreachBatch(batch_writer(out_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    run_to_completion(q)
    t = read_upserted(spark, out_dir, REVIEW_KEYS)
    return t.select(
        "appId", "day", F.col("n").cast("long"),
        F.try_divide(F.col("s_score"), F.col("n_score")).alias("mean_score"),
        F.col("n_replied").cast("long"),
    )


def review_app_daily_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews read as a stream, kept as upserted per-app daily counts and mean score."""
    out, ck = _state_dirs(spark, "review_app_daily_stream", base_dir)
    return run_review_daily(spark, base_dir, "app_reviews.parquet", out, ck)


REVIEW_APP_DAILY_STREAM_SQL = """
WITH r AS (SELECT DISTINCT ON (reviewId) * FROM app_reviews)
SELECT appId, CAST("at" AS DATE) AS day, count(*)::BIGINT AS n, avg(score) AS mean_score, count(replyContent)::BIGINT AS n_replied
FROM r GROUP BY ALL
"""
