import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quarry.streaming import daily as D

from table_checks import SF, assert_frame_matches_sql


def test_weather_stream_matches_batch(spark):
    assert_frame_matches_sql(D.weather_cell_daily_stream(spark, SF), D.WEATHER_CELL_DAILY_STREAM_SQL)


def test_review_stream_matches_batch(spark):
    assert_frame_matches_sql(D.review_app_daily_stream(spark, SF), D.REVIEW_APP_DAILY_STREAM_SQL)


@pytest.mark.parametrize("table,job,key", [
    ("weather", D.weather_cell_daily_stream, "n_readings"), ("app_reviews", D.review_app_daily_stream, "n"),
])
def test_stream_of_a_table_stored_as_a_folder(spark, tmp_path, table, job, key):
    rows = spark.read.parquet(os.path.join(SF, f"{table}.parquet")).limit(300)
    rows.repartition(2).write.parquet(str(tmp_path / f"{table}.parquet"))
    ids = ["station_id", "observed_at"] if table == "weather" else ["reviewId"]
    stored = spark.read.parquet(str(tmp_path / f"{table}.parquet"))
    assert job(spark, str(tmp_path)).agg(F.sum(key)).first()[0] == stored.select(ids).distinct().count()


def test_small_files_share_a_batch_and_large_ones_do_not(spark, tmp_path):
    rows = spark.read.parquet(os.path.join(SF, "weather.parquet")).limit(300)
    rows.repartition(4).write.parquet(str(tmp_path / "weather.parquet"))
    run = lambda name, **size: D.run_weather_cell_daily(
        spark, str(tmp_path), "weather.parquet", str(tmp_path / name), str(tmp_path / f"{name}_state"), **size
    )
    together, apart = run("together"), run("apart", batch_bytes=1)
    assert [len(list((tmp_path / name).glob("batch_id=*"))) for name in ("together", "apart")] == [1, 4]
    counts = lambda table: {(r.geohash, r.day): r.n_readings for r in table.collect()}
    assert counts(together) == counts(apart)


def test_weather_stream_restart_counts_once(spark, tmp_path):
    w = spark.read.parquet(os.path.join(SF, "weather.parquet"))
    # split the table into arrival-ordered files, then stream them in two runs
    parts = w.withColumn("part", F.ntile(6).over(Window.orderBy("ingested_at", "station_id", "observed_at")))
    src = tmp_path / "src"
    staged = tmp_path / "staged"
    parts.write.partitionBy("part").parquet(str(staged))
    os.makedirs(src)
    files = []
    for p in range(1, 7):
        d = staged / f"part={p}"
        files += [(p, d / f) for f in sorted(os.listdir(d)) if f.endswith(".parquet")]
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    for p, f in files:
        if p <= 3:
            os.link(f, src / f"{p:02d}_{f.name}")
    first = D.run_weather_cell_daily(spark, str(src), "*.parquet", out, ck, batch_bytes=1)
    assert first.agg(F.sum("n_readings")).first()[0] > 0
    for p, f in files:
        if p > 3:
            os.link(f, src / f"{p:02d}_{f.name}")
    final = D.run_weather_cell_daily(spark, str(src), "*.parquet", out, ck, batch_bytes=1)
    again = D.run_weather_cell_daily(spark, str(src), "*.parquet", out, ck, batch_bytes=1)
    exact = w.dropDuplicates(["station_id", "observed_at"]).groupBy("geohash", F.to_date("observed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n")
    )
    got = {(r.geohash, r.day): r.n_readings for r in final.collect()}
    assert got == {(r.geohash, r.day): r.n for r in exact.collect()}
    assert {(r.geohash, r.day): r.n_readings for r in again.collect()} == got
