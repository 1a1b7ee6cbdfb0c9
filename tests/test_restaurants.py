import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.functions.geo import geohash, geohash_center
from quarry.plans import restaurants as R
from quarry.plans import weather as W

from table_checks import SF, assert_frame_matches_sql


@pytest.mark.parametrize(
    "lat,lng,expected",
    [
        (40.7128, -74.0060, "dr5r"),
        (34.0522, -118.2437, "9q5c"),
        (57.64911, 10.40744, "u4pr"),
        (0.0, 0.0, "s000"),
        (90.0, 180.0, "zzzz"),
        (-90.0, -180.0, "0000"),
        (None, None, None),
        (float("nan"), 1.0, None),
        (91.0, 1.0, None),
    ],
)
def test_geohash_known_cells(spark, lat, lng, expected):
    df = spark.createDataFrame([(lat, lng)], "lat double, lng double")
    assert df.select(geohash("lat", "lng").alias("g")).first().g == expected


def test_geohash_prefix_property(spark):
    df = spark.createDataFrame([(12.34567, -45.6789), (-33.9, 151.2), (89.99, -179.99)], "lat double, lng double")
    rows = df.select(geohash("lat", "lng", 4).alias("a"), geohash("lat", "lng", 7).alias("b")).collect()
    for r in rows:
        assert r.b.startswith(r.a)


def test_geohash_plan_has_no_python(spark):
    df = spark.createDataFrame([(1.0, 2.0)], "lat double, lng double").select(geohash("lat", "lng").alias("g"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "BatchEvalPython" not in plan


def test_validation_classes(spark):
    # made-up coordinate texts covering every class
    rows = [
        ("1", "a", " 45.5 ", "-73.25"),
        ("2", "b", None, "1.0"),
        ("3", "c", "  ", "1.0"),
        ("4", "d", "45,12", "1.0"),
        ("5", "e", "NaN", "1.0"),
        ("6", "f", "95.0", "1.0"),
        ("7", "g", "unknown", None),
        ("8", "h", "10", "-181"),
    ]
    df = spark.createDataFrame(rows, "restaurant_id string, name string, latitude string, longitude string")
    got = {r.restaurant_id: (r.status, r.latitude) for r in R.validate_locations(df).collect()}
    assert got == {
        "1": ("ok", 45.5),
        "2": ("missing", None),
        "3": ("missing", None),
        "4": ("unparseable", None),
        "5": ("unparseable", None),
        "6": ("out_of_range", None),
        "7": ("missing", None),
        "8": ("out_of_range", None),
    }


def test_location_validation_matches_sql(spark):
    assert_frame_matches_sql(R.restaurant_location_validation(spark, SF), R.RESTAURANT_LOCATION_VALIDATION_SQL)


def test_dedup_matches_sql(spark):
    assert_frame_matches_sql(R.restaurant_dedup(spark, SF), R.RESTAURANT_DEDUP_SQL)


def test_reply_coordinates_match_sql(spark):
    assert_frame_matches_sql(R.geocoder_reply_coordinates(spark, SF), R.GEOCODER_REPLY_COORDINATES_SQL)


def test_geocode_fill_matches_sql(spark):
    assert_frame_matches_sql(R.restaurant_geocode_fill(spark, SF), R.RESTAURANT_GEOCODE_FILL_SQL)


def test_geohash_matches_sql(spark):
    assert_frame_matches_sql(R.restaurant_geohash(spark, SF), R.RESTAURANT_GEOHASH_SQL)


def test_cell_summary_matches_sql(spark):
    assert_frame_matches_sql(W.weather_cell_summary(spark, SF), W.WEATHER_CELL_SUMMARY_SQL)


def test_daily_matches_sql(spark):
    assert_frame_matches_sql(R.restaurant_weather_daily(spark, SF), R.RESTAURANT_WEATHER_DAILY_SQL)


def test_etl_matches_sql_and_laws(spark, tmp_path):
    out = R.run_restaurant_weather_etl(spark, SF, str(tmp_path / "etl"))
    assert_frame_matches_sql(out, R.RESTAURANT_WEATHER_ETL_SQL)
    n_ids = spark.read.parquet(os.path.join(SF, "restaurants.parquet")).select("restaurant_id").distinct().count()
    assert out.count() == n_ids
    bad = out.where((F.col("location_source") == "none") & (F.col("geohash").isNotNull() | F.col("temperature").isNotNull()))
    assert bad.count() == 0
    # a rerun overwrites and gives the same rows
    again = R.run_restaurant_weather_etl(spark, SF, str(tmp_path / "etl"))
    assert again.count() == n_ids
    assert spark.read.parquet(str(tmp_path / "etl" / "quarantine")).where(F.col("status") == "ok").count() == 0


def test_etl_write_failure_is_loud(spark, tmp_path):
    blocker = tmp_path / "file"
    blocker.write_text("not a folder")
    with pytest.raises(Exception):
        R.run_restaurant_weather_etl(spark, SF, str(blocker))


def test_readings_and_late_report_match_sql(spark):
    assert_frame_matches_sql(W.weather_readings_clean(spark, SF), W.WEATHER_READINGS_CLEAN_SQL)
    assert_frame_matches_sql(W.weather_late_arrival_report(spark, SF), W.WEATHER_LATE_ARRIVAL_REPORT_SQL)


def test_approx_counts_close(spark):
    approx = W.weather_station_count_approx(spark, SF)
    exact = spark.read.parquet(os.path.join(SF, "weather.parquet")).groupBy("geohash").agg(
        F.countDistinct("station_id").alias("s"), F.countDistinct("station_id", "observed_at").alias("r")
    )
    j = approx.join(exact, "geohash")
    n = j.count()
    good = j.where(
        (F.abs(F.col("approx_stations") - F.col("s")) <= 0.05 * F.col("s"))
        & (F.abs(F.col("approx_readings") - F.col("r")) <= 0.05 * F.col("r"))
    ).count()
    assert good >= 0.95 * n


def test_quantiles_rank_within_tolerance(spark):
    q = W.weather_temperature_quantiles_approx(spark, SF)
    w = W.distinct_readings(spark.read.parquet(os.path.join(SF, "weather.parquet"))).where(F.col("temperature").isNotNull())
    ranks = q.join(w.select("geohash", "temperature"), "geohash").groupBy("geohash", "p", "value", "n").agg(
        F.count_if(F.col("temperature") < F.col("value")).alias("below"),
        F.count_if(F.col("temperature") <= F.col("value")).alias("upto"),
    )
    # some rank r with below < r <= upto must lie within 0.01 n of p n
    bad = ranks.where(
        (F.col("upto") < F.col("p") * F.col("n") - 0.01 * F.col("n") - 1)
        | (F.col("below") > F.col("p") * F.col("n") + 0.01 * F.col("n") + 1)
    )
    assert bad.count() == 0


def test_stored_output_prunes_partitions(spark, tmp_path):
    out = str(tmp_path / "etl")
    R.run_restaurant_weather_etl(spark, SF, out)
    q = spark.read.parquet(os.path.join(out, "enriched")).where(F.col("geohash") == "dr5r").select("restaurant_id")
    plan = q._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(geohash" in plan and "dr5r" in plan


def test_station_gaps_match_sql(spark):
    assert_frame_matches_sql(W.weather_station_gaps(spark, SF), W.WEATHER_STATION_GAPS_SQL)


def test_cell_middles(spark):
    rows = spark.createDataFrame([("u4pr",), ("0000",), ("zzzz",), ("u4p",), ("U4PR",), ("aaaa",), (None,)], "g string")
    got = [tuple(r) for r in rows.select("g", *geohash_center("g")).collect()]
    assert [g for g, lat, _ in got if lat is None] == ["u4p", "U4PR", "aaaa", None]
    back = spark.createDataFrame([r for r in got if r[1] is not None], "g string, lat double, lng double")
    assert all(r.g == r.again for r in back.select("g", geohash("lat", "lng").alias("again")).collect())


def test_nearest_weather_matches_sql(spark):
    assert_frame_matches_sql(R.restaurant_nearest_weather(spark, SF), R.RESTAURANT_NEAREST_WEATHER_SQL)
    assert_frame_matches_sql(W.weather_daily_revisions(spark, SF), W.WEATHER_DAILY_REVISIONS_SQL)


def test_nearby_cells_hold_the_nearest_of_any_point(spark):
    # Made-up cells all over the globe, the poles and both sides of the date line included.
    rng = np.random.default_rng(4)
    points = [(89.9, 10.0), (-89.9, 170.0), (0.1, 179.9), (0.1, -179.9), (45.0, 0.0)]
    points += [(float(a), float(b)) for a, b in zip(rng.uniform(-90, 90, 60), rng.uniform(-180, 180, 60))]
    cells = spark.createDataFrame(points, "a double, b double").select(geohash("a", "b").alias("geohash")).distinct()
    lat, lng = geohash_center("geohash")
    cells = cells.select("geohash", lat.alias("lat"), lng.alias("lng")).orderBy("geohash").cache()
    rows = cells.collect()
    known, empty = rows[::3], [r for n, r in enumerate(rows) if n % 3]
    table = lambda part: spark.createDataFrame(part, cells.schema)
    near = {r.geohash: {c.code for c in r.near} for r in R.nearby_cells(table(empty), table(known)).collect()}

    def away(lat1, lng1, r):
        a, b, c, d = map(np.radians, (lat1, lng1, r.lat, r.lng))
        return np.arccos(np.clip(np.sin(a) * np.sin(c) + np.cos(a) * np.cos(c) * np.cos(b - d), -1, 1))

    assert len(near) == len(empty)
    for r in empty:
        for dlat, dlng in ((0, 0), (0.087, 0.175), (-0.087, 0.175), (0.087, -0.175), (-0.087, -0.175)):
            assert min(known, key=lambda k: away(r.lat + dlat, r.lng + dlng, k)).geohash in near[r.geohash]
