"""Inputs that once lost rows or changed values: null groups, arrival order, digits-only cells, trailing text."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from table_checks import SF

from quarry.operators.neighbours import neighbour_fill
from quarry.operators.sampling import assign_folds, exact_split
from quarry.operators.stats import gaussian_kde_grid
from quarry.plans import  restaurants, weather
from quarry.session import is_stored, table_version
from quarry.streaming import daily


def test_splits_keep_rows_of_null_groups(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "a"), (3, None), (4, None)], "id int, g string")
    assert exact_split(rows, F.col("id"), 0.5, groups=["g"]).groupBy("g", "split").count().count() == 4
    assert assign_folds(rows, F.col("id"), 2, groups=["g"]).count() == 4


def test_weather_stream_counts_files_in_any_order(spark, tmp_path):
    w = spark.read.parquet(os.path.join(SF, "weather.parquet")).limit(8000).persist()
    day = F.dayofyear("ingested_at")
    half = w.select(F.percentile_approx(day, 0.5)).first()[0]
    src, out, state = (str(tmp_path / n) for n in ("src", "out", "state"))
    w.where(day > half).coalesce(1).write.mode("append").parquet(src)
    daily.run_weather_cell_daily(spark, src, "*.parquet", out, state)
    w.where(day <= half).coalesce(1).write.mode("append").parquet(src)
    got = daily.run_weather_cell_daily(spark, src, "*.parquet", out, state)
    assert got.agg(F.sum("n_readings")).first()[0] == w.dropDuplicates(["station_id", "observed_at"]).count()


def test_reply_with_trailing_text_is_not_valid(spark):
    rows = [('{"results":[]}', True), ('{"results":[]} trailing', False), ('{"results":[', False), (None, True)]
    replies = spark.createDataFrame([("q", 200, r) for r, _ in rows], "query string, http_status int, reply string")
    parsed = restaurants.parse_replies(replies.withColumn("fetched_at", F.current_timestamp()))
    assert [r["parse_ok"] for r in parsed.collect()] == [ok for _, ok in rows]


def test_density_of_constant_and_single_values_is_null(spark):
    rows = [("one", 5.0), ("same", 2.0), ("same", 2.0), ("many", 1.0), ("many", 3.0)]
    got = gaussian_kde_grid(spark.createDataFrame(rows, "g string, v double"), "v", "g", points=5)
    assert {r["g"]: r["n"] for r in got.groupBy("g").agg(F.count("density").alias("n")).collect()} == {"one": 0, "same": 0, "many": 5}


def test_reading_half_a_second_over_a_day_is_late(spark):
    rows = spark.sql("SELECT 'g' geohash, 1L station_id, timestamp_ntz'2024-06-01 00:00:00' observed_at, 1d temperature, 1d precipitation, "
                     "1d wind_speed, timestamp_ntz'2024-06-02 00:00:00.5' ingested_at")
    assert weather.readings_clean(rows).first()["late"]


def test_neighbour_fill_of_rows_without_common_or_any_values(spark):
    rows = [(30.0, "a"), (40.0, None), (None, None), (float("nan"), "b")]
    got = neighbour_fill(spark.createDataFrame(rows, "x double, t string"), ["x"], ["t"]).collect()
    assert sorted(map(tuple, got)) == [(30.0, "a"), (30.0, "b"), (35.0, "a"), (40.0, "a")]
    none = spark.createDataFrame([(None, None)], "x double, t string")
    assert [tuple(r) for r in neighbour_fill(none, ["x"], ["t"]).collect()] == [(None, None)]
    assert neighbour_fill(none.limit(0), ["x"], ["t"]).count() == 0


def test_saved_results_belong_to_the_rows_they_came_from(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a"), (2, None)], "id int, text string")
    assert table_version(rows) == table_version(rows.orderBy(F.desc("id")))
    assert len({table_version(t) for t in (rows, rows.limit(0), rows.union(rows), rows.withColumn("id", -F.col("id")))}) == 4
    assert not is_stored(spark, str(tmp_path / "result"))
    rows.write.parquet(str(tmp_path / "result"))
    assert is_stored(spark, str(tmp_path / "result"))
