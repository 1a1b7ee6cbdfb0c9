"""Weather readings: de-duplication, per-cell summaries, daily cells and late-arrival reports.

Readings repeated with the same (station_id, observed_at) are identical deliveries, so any
copy serves. Every job here first reduces those copies in one keyed aggregate whose
partial (map-side) step already removes copies inside each input split.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.dedup import one_per_key
from quarry.session import job_dir, read_table

READING_KEY = ["station_id", "observed_at"]
MEASURES = ["temperature", "precipitation", "wind_speed"]
LATE_AFTER_SECONDS = 86_400


def distinct_readings(weather: DataFrame) -> DataFrame:
    """One row per (station_id, observed_at)."""
    return one_per_key(weather, READING_KEY)


def _whole_delay(observed: str = "observed_at", ingested: str = "ingested_at"):
    """Whole seconds (floored) from observation to arrival, independent of the session time zone."""
    micros = F.timestamp_diff("MICROSECOND", F.col(observed), F.col(ingested))
    return F.floor(micros / F.lit(1_000_000)).cast("long")


def _late(observed: str = "observed_at", ingested: str = "ingested_at"):
    """Whether a reading arrived later than LATE_AFTER_SECONDS, fractions of a second counted."""
    return F.timestamp_diff("MICROSECOND", F.col(observed), F.col(ingested)) > LATE_AFTER_SECONDS * 1_000_000


def cell_summary(weather: DataFrame) -> DataFrame:
    """One row per geohash cell: means of each measure, reading and station counts, last reading.

    Two-level aggregation: readings are reduced to one row per (cell, station) and those
    partial sums to one row per cell, so distinct stations need no Expand-based distinct
    count and the hot cell is combined on the map side.
    """
    r = distinct_readings(weather.select("geohash", *READING_KEY, *MEASURES))
    per_station = r.groupBy("geohash", "station_id").agg(
        *[F.sum(m).alias(f"s_{m}") for m in MEASURES],
        *[F.count(m).alias(f"n_{m}") for m in MEASURES],
        F.count(F.lit(1)).alias("n_readings"),
        F.max("observed_at").alias("last_observed_at"),
    )
    return per_station.groupBy("geohash").agg(
        *[(F.sum(f"s_{m}") / F.sum(f"n_{m}")).alias(m) for m in MEASURES],
        F.sum("n_readings").cast("long").alias("n_readings"),
        F.count(F.lit(1)).cast("long").alias("n_stations"),
        F.max("last_observed_at").alias("last_observed_at"),
    )


def cell_day_summary(weather: DataFrame) -> DataFrame:
    """Means of each measure and reading counts per geohash cell and calendar day of observation."""
    r = distinct_readings(weather.select("geohash", *READING_KEY, *MEASURES))
    return r.groupBy("geohash", F.to_date("observed_at").alias("day")).agg(
        *[F.avg(m).alias(m) for m in MEASURES],
        F.count(F.lit(1)).cast("long").alias("n_readings"),
    )


def weather_cell_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weather reduced to one row per geohash cell so joins never multiply restaurants."""
    return cell_summary(read_table(spark, base_dir, "weather"))


WEATHER_CELL_SUMMARY_SQL = """
WITH r AS (SELECT DISTINCT ON (station_id, observed_at) * FROM weather)
SELECT geohash, avg(temperature) AS temperature, avg(precipitation) AS precipitation,
       avg(wind_speed) AS wind_speed, count(*)::BIGINT AS n_readings,
       count(DISTINCT station_id)::BIGINT AS n_stations, max(observed_at) AS last_observed_at
FROM r GROUP BY geohash
"""


def readings_clean(weather: DataFrame) -> DataFrame:
    """Distinct readings with their delay in whole seconds and a late flag."""
    r = distinct_readings(weather)
    d = _whole_delay()
    return r.select(
        "geohash", "station_id", "observed_at", *MEASURES, "ingested_at",
        d.alias("delay_seconds"),
        _late().alias("late"),
    )


def write_readings_clean(weather: DataFrame, out_dir: str, writers_per_day: int = 4) -> None:
    """Write distinct readings partitioned by observation day, replacing earlier output.

    Rows are hash-partitioned on (day, salt from the station id) so a busy day is split over
    a few writers while each day folder still gets few files, without a sampling pass.
    """
    clean = readings_clean(weather).withColumn("obs_day", F.to_date("observed_at"))
    salt = F.pmod(F.xxhash64("station_id"), F.lit(writers_per_day))
    writers = int(weather.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        clean.repartition(writers, "obs_day", salt)
        .write.mode("overwrite")
        .partitionBy("obs_day")
        .parquet(out_dir)
    )


def weather_readings_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deduplicated readings table written for downstream jobs, read back from its folder."""
    out = os.path.join(job_dir(spark, "weather_readings_clean", source=base_dir), "data")
    write_readings_clean(read_table(spark, base_dir, "weather"), out)
    cols = ["geohash", "station_id", "observed_at", *MEASURES, "ingested_at", "delay_seconds", "late"]
    return spark.read.parquet(out).select(*cols)


WEATHER_READINGS_CLEAN_SQL = """
WITH r AS (SELECT DISTINCT ON (station_id, observed_at) * FROM weather)
SELECT geohash, station_id, observed_at, temperature, precipitation, wind_speed, ingested_at,
       floor((epoch_us(ingested_at) - epoch_us(observed_at)) / 1000000)::BIGINT AS delay_seconds,
       epoch_us(ingested_at) - epoch_us(observed_at) > 86400000000 AS late
FROM r
"""


def late_arrival_report(weather: DataFrame) -> DataFrame:
    """Per observation day: readings, readings more than a day late, their share and the worst delay."""
    c = readings_clean(weather)
    return (
        c.groupBy(F.to_date("observed_at").alias("day"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("n_readings"),
            F.count_if(F.col("late")).cast("long").alias("n_late"),
            F.max("delay_seconds").cast("long").alias("max_delay_seconds"),
        )
        .select(
            "day", "n_readings", "n_late",
            (F.col("n_late") / F.col("n_readings")).alias("late_share"),
            "max_delay_seconds",
        )
    )


def weather_late_arrival_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many readings of each observation day arrived more than a day late, and the worst delay."""
    return late_arrival_report(read_table(spark, base_dir, "weather"))


WEATHER_LATE_ARRIVAL_REPORT_SQL = """
WITH r AS (SELECT DISTINCT ON (station_id, observed_at) *,
             epoch_us(ingested_at) - epoch_us(observed_at) > 86400000000 AS late,
             floor((epoch_us(ingested_at) - epoch_us(observed_at)) / 1000000)::BIGINT AS d FROM weather)
SELECT observed_at::DATE AS day, count(*)::BIGINT AS n_readings, count_if(late)::BIGINT AS n_late,
       count_if(late) / count(*) AS late_share, max(d)::BIGINT AS max_delay_seconds
FROM r GROUP BY 1
"""


def station_count_approx(weather: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of distinct stations and distinct readings per cell (one pass, no shuffle of rows)."""
    reading = F.concat_ws("|", F.col("station_id").cast("string"), F.col("observed_at").cast("string"))
    return weather.groupBy("geohash").agg(
        F.approx_count_distinct("station_id", rsd).cast("long").alias("approx_stations"),
        F.approx_count_distinct(reading, rsd).cast("long").alias("approx_readings"),
    )


def weather_station_count_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct stations and readings per geohash cell, for cells too large to count exactly."""
    return station_count_approx(read_table(spark, base_dir, "weather"))


QUANTILE_LEVELS = [0.05, 0.25, 0.5, 0.75, 0.95]


def temperature_quantiles_approx(weather: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate temperature quantiles per cell with an exact count (Greenwald-Khanna sketches).

    ``percentile_approx`` keeps a bounded sketch per cell and merges partial sketches,
    so a hot cell never needs all of its values in one buffer.
    """
    r = distinct_readings(weather.select("geohash", *READING_KEY, "temperature")).where(F.col("temperature").isNotNull())
    agg = r.groupBy("geohash").agg(
        F.percentile_approx("temperature", QUANTILE_LEVELS, accuracy).alias("qs"),
        F.count(F.lit(1)).cast("long").alias("n"),
    )
    levels = F.array(*[F.lit(p) for p in QUANTILE_LEVELS])
    return agg.select(
        "geohash",
        F.explode(F.arrays_zip(levels.alias("p"), F.col("qs").alias("value"))).alias("z"),
        "n",
    ).select("geohash", F.col("z.p").alias("p"), F.col("z.value").alias("value"), "n")


def weather_temperature_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate temperature quantiles per geohash cell for very large cells."""
    return temperature_quantiles_approx(read_table(spark, base_dir, "weather"))


SLOTS_PER_DAY = 8  # one reading every three hours


def station_gaps(weather: DataFrame) -> DataFrame:
    """Per station and day of its reporting span: filled three-hour slots and missing slots.

    Days without any reading inside a station's first-to-last span are included: the span is
    expanded from one row per station (not from readings) and readings are joined to it.
    """
    r = distinct_readings(weather.select("geohash", *READING_KEY))
    slots = r.select(
        "station_id", "geohash", F.to_date("observed_at").alias("day"), F.floor(F.hour("observed_at") / 3).alias("slot")
    )
    per_day = slots.groupBy("station_id", "day").agg(F.count_distinct("slot").cast("long").alias("n_readings"))
    spans = slots.groupBy("station_id").agg(
        F.min("geohash").alias("geohash"), F.min("day").alias("first"), F.max("day").alias("last")
    )
    days = spans.select("station_id", "geohash", F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 DAY"))).alias("day"))
    out = days.join(per_day, ["station_id", "day"], "left").withColumn("n_readings", F.coalesce("n_readings", F.lit(0)).cast("long"))
    return out.select("station_id", "day", "geohash", "n_readings", (F.lit(SLOTS_PER_DAY) - F.col("n_readings")).cast("long").alias("n_missing"))


def weather_station_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed health: for each station and day of its span, how many three-hourly readings never arrived."""
    return station_gaps(read_table(spark, base_dir, "weather"))


WEATHER_STATION_GAPS_SQL = """
WITH r AS (SELECT DISTINCT ON (station_id, observed_at) * FROM weather),
s AS (SELECT station_id, geohash, observed_at::DATE AS day, floor(hour(observed_at) / 3) AS slot FROM r),
d AS (SELECT station_id, day, count(DISTINCT slot)::BIGINT AS n FROM s GROUP BY ALL),
sp AS (SELECT station_id, min(geohash) AS geohash, min(day) AS f, max(day) AS l FROM s GROUP BY station_id),
g AS (SELECT station_id, geohash, unnest(generate_series(f, l, INTERVAL 1 DAY))::DATE AS day FROM sp)
SELECT g.station_id, g.day, g.geohash, coalesce(d.n, 0)::BIGINT AS n_readings, (8 - coalesce(d.n, 0))::BIGINT AS n_missing
FROM g LEFT JOIN d USING (station_id, day)
"""


def cell_hourly_profile(weather: DataFrame) -> DataFrame:
    """Means of each measure and reading counts per geohash cell and hour of day; NaN counts as null."""
    r = distinct_readings(weather.select("geohash", *READING_KEY, *MEASURES))
    return r.groupBy("geohash", F.hour("observed_at").alias("hour")).agg(
        *[F.avg(F.nanvl(m, F.lit(None).cast("double"))).alias(m) for m in MEASURES], F.count(F.lit(1)).cast("long").alias("n_readings")
    )


def weather_cell_hourly_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily cycle of each cell's weather, which daily summaries hide."""
    return cell_hourly_profile(read_table(spark, base_dir, "weather"))


WEATHER_CELL_HOURLY_PROFILE_SQL = """
WITH r AS (SELECT DISTINCT ON (station_id, observed_at) * FROM weather)
SELECT geohash, hour(observed_at)::INTEGER AS hour, avg(temperature) FILTER (NOT isnan(temperature)) AS temperature,
       avg(precipitation) FILTER (NOT isnan(precipitation)) AS precipitation,
       avg(wind_speed) FILTER (NOT isnan(wind_speed)) AS wind_speed, count(*)::BIGINT AS n_readings
FROM r GROUP BY ALL
"""


def daily_revisions(weather: DataFrame) -> DataFrame:
    """Per cell and day the measures as first published and as they stand now that late readings are in.

    A day is first published 24 hours after it ends, from the readings that have arrived by then. NaN
    counts as null. ``settled_at`` is when the day's last reading arrived.
    """
    r = distinct_readings(weather.select("geohash", *READING_KEY, *MEASURES, "ingested_at"))
    published = F.date_trunc("DAY", "observed_at") + F.expr("INTERVAL 2 DAYS")
    r = r.withColumn("first", F.col("ingested_at") < published)
    columns = []
    for m in MEASURES:
        value = F.nanvl(m, F.lit(None).cast("double"))
        columns += [F.avg(F.when(F.col("first"), value)).alias(f"{m}_first"), F.avg(value).alias(f"{m}_final")]
    return r.groupBy("geohash", F.to_date("observed_at").alias("day")).agg(
        F.count_if("first").cast("long").alias("n_first"), F.count(F.lit(1)).cast("long").alias("n_final"),
        *columns, F.max("ingested_at").alias("settled_at"),
    )


def weather_daily_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each cell's daily weather has moved since it was first published, to choose days to publish again."""
    return daily_revisions(read_table(spark, base_dir, "weather"))


_REVISED_MEASURES = ",\n       ".join(
    f"avg({m}) FILTER (early AND NOT isnan({m})) AS {m}_first, avg({m}) FILTER (NOT isnan({m})) AS {m}_final" for m in MEASURES
)

WEATHER_DAILY_REVISIONS_SQL = f"""
WITH r AS (SELECT DISTINCT ON (station_id, observed_at) *, ingested_at < observed_at::DATE + INTERVAL 2 DAY AS early FROM weather)
SELECT geohash, observed_at::DATE AS day, count_if(early)::BIGINT AS n_first, count(*)::BIGINT AS n_final,
       {_REVISED_MEASURES},
       max(ingested_at) AS settled_at
FROM r GROUP BY ALL
"""
