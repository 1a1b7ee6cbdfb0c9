"""Restaurant location enrichment: validate, merge re-deliveries, geocode gaps, geohash, attach weather.

The whole job is one lazy plan with no Python worker: the text feed is parsed with native
expressions, the geocoder log is reduced to one reply per name before it is joined, the
geohash is a bit-twiddling expression, and weather is reduced to one row per cell before
the left join so restaurants are never multiplied.
"""

from __future__ import annotations

import os
from itertools import product

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.geo import (
    GEOHASH_ALPHABET, coordinate_status, geohash, geohash_center, great_circle_km, parse_coordinate,
)
from quarry.operators.dedup import pick_per_key
from quarry.plans import weather as weather_plans
from quarry.session import checkpoint, job_dir, read_table
from quarry.sources.tables import read_restaurants

REPLY_SCHEMA = T.StructType(
    [
        T.StructField(
            "results",
            T.ArrayType(
                T.StructType(
                    [T.StructField("geometry", T.StructType([T.StructField("lat", T.DoubleType()), T.StructField("lng", T.DoubleType())]))]
                )
            ),
        )
    ]
)


# ---------------------------------------------------------------- validation


def validate_locations(restaurants: DataFrame) -> DataFrame:
    """Every input row with its coordinate status; parsed coordinates only when ok."""
    status = coordinate_status("latitude", "longitude")
    ok = status == "ok"
    return restaurants.select(
        "restaurant_id",
        "name",
        status.alias("status"),
        F.when(ok, parse_coordinate("latitude")).alias("latitude"),
        F.when(ok, parse_coordinate("longitude")).alias("longitude"),
    )


def restaurant_location_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classify every restaurant row by whether its coordinate text is usable."""
    return validate_locations(read_restaurants(spark, base_dir))


DECIMAL_SQL = r"'^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$'"

RESTAURANT_STATUS_CTE = f"""
st AS (
  SELECT *, CASE
      WHEN trim(latitude) IS NULL OR trim(latitude) = '' OR trim(longitude) IS NULL OR trim(longitude) = '' THEN 'missing'
      WHEN NOT regexp_matches(trim(latitude), {DECIMAL_SQL}) OR NOT regexp_matches(trim(longitude), {DECIMAL_SQL}) THEN 'unparseable'
      WHEN TRY_CAST(trim(latitude) AS DOUBLE) NOT BETWEEN -90 AND 90
        OR TRY_CAST(trim(longitude) AS DOUBLE) NOT BETWEEN -180 AND 180 THEN 'out_of_range'
      ELSE 'ok' END AS status
  FROM restaurants)
"""

RESTAURANT_LOCATION_VALIDATION_SQL = f"""
WITH {RESTAURANT_STATUS_CTE}
SELECT restaurant_id, name, status,
       CASE WHEN status = 'ok' THEN TRY_CAST(trim(latitude) AS DOUBLE) END AS latitude,
       CASE WHEN status = 'ok' THEN TRY_CAST(trim(longitude) AS DOUBLE) END AS longitude
FROM st
"""


# ---------------------------------------------------------------- merge re-deliveries


def merge_restaurants(restaurants: DataFrame) -> DataFrame:
    """One current row per restaurant_id, with its status and the number of delivered rows.

    Rows that validate as ok win; remaining ties go to the smallest (name, latitude,
    longitude) in binary order with nulls last.
    """
    with_status = restaurants.withColumn("status", coordinate_status("latitude", "longitude"))
    order = [
        F.col("status") != "ok",
        F.col("name").isNull(), F.col("name"),
        F.col("latitude").isNull(), F.col("latitude"),
        F.col("longitude").isNull(), F.col("longitude"),
    ]
    return pick_per_key(with_status, ["restaurant_id"], order, count_as="n_rows")


def restaurant_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current row per restaurant from a feed with exact repeats and re-deliveries."""
    merged = merge_restaurants(read_restaurants(spark, base_dir))
    return merged.select("restaurant_id", "name", "latitude", "longitude", F.col("n_rows").cast("long"))


RESTAURANT_MERGED_CTE = f"""
{RESTAURANT_STATUS_CTE},
merged AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY restaurant_id ORDER BY status <> 'ok', name ASC NULLS LAST,
                                 latitude ASC NULLS LAST, longitude ASC NULLS LAST) AS rn,
           count(*) OVER (PARTITION BY restaurant_id) AS n_rows
    FROM st) WHERE rn = 1)
"""

RESTAURANT_DEDUP_SQL = f"""
WITH {RESTAURANT_MERGED_CTE}
SELECT restaurant_id, name, latitude, longitude, n_rows::BIGINT AS n_rows FROM merged
"""


# ---------------------------------------------------------------- geocoder log


def parse_replies(replies: DataFrame) -> DataFrame:
    """Coordinates of the first result of each logged reply, with the result count and a parse flag."""
    body = F.col("reply")
    # As the only element of an array, so that text after the first value makes it invalid.
    valid = F.coalesce(F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1, F.lit(False))
    parsed = F.from_json(body, REPLY_SCHEMA)
    first = F.get(parsed["results"], 0)["geometry"]
    usable = (F.col("http_status") == 200) & valid
    return replies.select(
        "query",
        F.col("fetched_at"),
        F.col("http_status").cast("int").alias("http_status"),
        F.when(usable, first["lat"]).alias("lat"),
        F.when(usable, first["lng"]).alias("lng"),
        F.when(valid, F.size(parsed["results"])).cast("int").alias("n_results"),
        (body.isNull() | valid).alias("parse_ok"),
    )


def geocoder_reply_coordinates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse each logged geocoder reply into the coordinates of its first result."""
    return parse_replies(read_table(spark, base_dir, "geocoder_replies"))


PARSED_REPLIES_CTE = """
pr AS (
  SELECT query, fetched_at, http_status::INTEGER AS http_status,
         CASE WHEN http_status = 200 AND json_valid(reply)
              THEN json_extract(reply, '$.results[0].geometry.lat')::DOUBLE END AS lat,
         CASE WHEN http_status = 200 AND json_valid(reply)
              THEN json_extract(reply, '$.results[0].geometry.lng')::DOUBLE END AS lng,
         CASE WHEN json_valid(reply) THEN json_array_length(reply, '$.results')::INTEGER END AS n_results,
         reply IS NULL OR json_valid(reply) AS parse_ok
  FROM geocoder_replies)
"""

GEOCODER_REPLY_COORDINATES_SQL = f"WITH {PARSED_REPLIES_CTE} SELECT * FROM pr"


def best_reply_per_name(parsed: DataFrame) -> DataFrame:
    """The latest usable reply per asked name; ties to the smallest lat, then lng."""
    usable = parsed.where(F.col("lat").isNotNull() & F.col("lng").isNotNull())
    best = usable.groupBy("query").agg(
        F.max_by(F.struct("lat", "lng"), F.struct(F.col("fetched_at"), -F.col("lat"), -F.col("lng"))).alias("b")
    )
    return best.select("query", F.col("b.lat").alias("lat"), F.col("b.lng").alias("lng"))


def geocode_fill(merged: DataFrame, replies: DataFrame) -> DataFrame:
    """Coordinates from the geocoder log for merged restaurants whose own are not ok."""
    best = best_reply_per_name(parse_replies(replies))
    todo = merged.where(F.col("status") != "ok").select("restaurant_id", "name")
    joined = todo.join(best, todo["name"] == best["query"], "left")
    return joined.select(
        "restaurant_id", "name",
        F.col("lat").alias("latitude"), F.col("lng").alias("longitude"),
        F.col("lat").isNotNull().alias("filled"),
    )


def restaurant_geocode_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fill coordinates for restaurants whose own are not usable, from the geocoder log."""
    merged = merge_restaurants(read_restaurants(spark, base_dir))
    return geocode_fill(merged, read_table(spark, base_dir, "geocoder_replies"))


BEST_REPLY_CTE = f"""
{PARSED_REPLIES_CTE},
best AS (
  SELECT query, lat, lng FROM (
    SELECT *, row_number() OVER (PARTITION BY query ORDER BY fetched_at DESC, lat, lng) AS rn
    FROM pr WHERE lat IS NOT NULL AND lng IS NOT NULL) WHERE rn = 1)
"""

RESTAURANT_GEOCODE_FILL_SQL = f"""
WITH {RESTAURANT_MERGED_CTE}, {BEST_REPLY_CTE}
SELECT m.restaurant_id, m.name, b.lat AS latitude, b.lng AS longitude, b.lat IS NOT NULL AS filled
FROM merged m LEFT JOIN best b ON b.query = m.name
WHERE m.status <> 'ok'
"""


# ---------------------------------------------------------------- geohash


def restaurant_geohash(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 4-character geohash cell of every restaurant row with usable coordinates."""
    v = validate_locations(read_restaurants(spark, base_dir)).where(F.col("status") == "ok")
    return v.select("restaurant_id", "latitude", "longitude", geohash("latitude", "longitude", 4).alias("geohash"))


def geohash_sql(lat: str, lng: str, precision: int = 4) -> str:
    """The same geohash as a DuckDB expression, for checking the Spark expression."""
    total = 5 * precision
    lng_bits, lat_bits = (total + 1) // 2, total // 2
    li = f"least(floor(({lng} + 180.0) / 360.0 * {1 << lng_bits}), {(1 << lng_bits) - 1})::BIGINT"
    ai = f"least(floor(({lat} + 90.0) / 180.0 * {1 << lat_bits}), {(1 << lat_bits) - 1})::BIGINT"
    terms = []
    for j in range(total):
        src, bit = (li, lng_bits - 1 - j // 2) if j % 2 == 0 else (ai, lat_bits - 1 - j // 2)
        terms.append(f"(((({src}) >> {bit}) & 1) << {total - 1 - j})")
    code = "(" + " | ".join(terms) + ")"
    chars = [
        f"substr('{GEOHASH_ALPHABET}', ((({code}) >> {5 * (precision - 1 - k)}) & 31)::INTEGER + 1, 1)"
        for k in range(precision)
    ]
    return f"CASE WHEN {lat} BETWEEN -90 AND 90 AND {lng} BETWEEN -180 AND 180 THEN {' || '.join(chars)} END"


RESTAURANT_GEOHASH_SQL = f"""
WITH v AS ({RESTAURANT_LOCATION_VALIDATION_SQL})
SELECT restaurant_id, latitude, longitude, {geohash_sql('latitude', 'longitude')} AS geohash
FROM v WHERE status = 'ok'
"""


# ---------------------------------------------------------------- weather per restaurant and day


def located_restaurants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merged restaurants whose own coordinates are ok, with their geohash."""
    merged = merge_restaurants(read_restaurants(spark, base_dir)).where(F.col("status") == "ok")
    lat, lng = parse_coordinate("latitude"), parse_coordinate("longitude")
    return merged.select("restaurant_id", geohash(lat, lng, 4).alias("geohash"))


def restaurant_weather_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily weather at each located restaurant: one row per restaurant and day its cell has readings.

    This join multiplies rows on purpose (restaurants x days). The weather side is first
    reduced to one row per (cell, day); the join is left to adaptive execution, which
    broadcasts the reduced side when its measured size allows and splits the busy cell
    with the skew-join rule otherwise.
    """
    rest = located_restaurants(spark, base_dir)
    days = weather_plans.cell_day_summary(read_table(spark, base_dir, "weather"))
    out = rest.join(days, "geohash", "left")
    return out.select(
        "restaurant_id", "geohash", "day", *weather_plans.MEASURES, "n_readings",
    )


RESTAURANT_WEATHER_DAILY_SQL = f"""
WITH {RESTAURANT_MERGED_CTE},
loc AS (SELECT restaurant_id, {geohash_sql('TRY_CAST(trim(latitude) AS DOUBLE)', 'TRY_CAST(trim(longitude) AS DOUBLE)')} AS geohash
        FROM merged WHERE status = 'ok'),
r AS (SELECT DISTINCT ON (station_id, observed_at) * FROM weather),
d AS (SELECT geohash, observed_at::DATE AS day, avg(temperature) AS temperature, avg(precipitation) AS precipitation,
             avg(wind_speed) AS wind_speed, count(*)::BIGINT AS n_readings FROM r GROUP BY 1, 2)
SELECT loc.restaurant_id, loc.geohash, d.day, d.temperature, d.precipitation, d.wind_speed, d.n_readings
FROM loc LEFT JOIN d ON loc.geohash = d.geohash
"""


# ---------------------------------------------------------------- the whole enrichment job

ETL_COLUMNS = [
    "restaurant_id", "name", "latitude", "longitude", "location_source", "geohash",
    "temperature", "precipitation", "wind_speed",
]

# Upper bound on rows of the per-cell weather summary: one row per 4-character cell.
CELLS_AT_PRECISION_4 = 32**4


def locate_restaurants(restaurants: DataFrame, replies: DataFrame) -> DataFrame:
    """Merged restaurants with best coordinates, where these come from, and their geohash."""
    merged = merge_restaurants(restaurants)
    best = best_reply_per_name(parse_replies(replies)).toDF("query", "g_lat", "g_lng")
    given = F.col("status") == "ok"
    lat = F.when(given, parse_coordinate("latitude")).otherwise(F.col("g_lat"))
    lng = F.when(given, parse_coordinate("longitude")).otherwise(F.col("g_lng"))
    return (
        merged.join(best, ~given & (F.col("name") == F.col("query")), "left")
        .select("restaurant_id", "name", "status", lat.alias("latitude"), lng.alias("longitude"))
        .withColumn(
            "location_source",
            F.when(F.col("status") == "ok", "given").when(F.col("latitude").isNotNull(), "geocoded").otherwise("none"),
        )
        .withColumn("geohash", geohash("latitude", "longitude", 4))
    )


def enrich_restaurants(restaurants: DataFrame, replies: DataFrame, weather: DataFrame) -> DataFrame:
    """Merged restaurants with best coordinates, their source, geohash and one weather summary per cell.

    The cell summary has at most 32**4 rows at precision 4 (about a million small rows), a
    bound fixed by the precision rather than by the data, so it is broadcast and the
    restaurant side is never shuffled for the weather join.
    """
    located = locate_restaurants(restaurants, replies)
    cells = weather_plans.cell_summary(weather).select("geohash", *weather_plans.MEASURES)
    return located.join(F.broadcast(cells), "geohash", "left").select(*ETL_COLUMNS)


# Rows one writer task puts into a geohash folder before the folder is split over more writers.
ROWS_PER_WRITER = 1_000_000


def write_partitioned_by_cell(df: DataFrame, out_dir: str, rows_per_writer: int = ROWS_PER_WRITER) -> None:
    """Overwrite ``out_dir`` with one folder per geohash, one file per folder unless the cell is hot.

    Rows per cell are counted on the persisted result (one row per cell, a table bounded
    by the number of cells at this precision, broadcast back). A cell with more than
    ``rows_per_writer`` rows is spread over several writers by a salt from the restaurant
    id; every other cell goes to exactly one writer, so small cells never become many files.
    """
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sizes = cached.groupBy("geohash").agg(
            F.ceil(F.count(F.lit(1)) / F.lit(rows_per_writer)).cast("long").alias("_writers")
        )
        salted = cached.join(F.broadcast(sizes), cached["geohash"].eqNullSafe(sizes["geohash"]), "left").select(
            cached["*"], F.pmod(F.xxhash64(cached["restaurant_id"]), F.coalesce(sizes["_writers"], F.lit(1))).alias("_salt")
        )
        # An explicit count keeps the writers parallel: adaptive execution would otherwise merge
        # small shuffle partitions and leave one task creating every folder.
        writers = int(cached.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        (
            salted.repartition(writers, "geohash", "_salt")
            .drop("_salt")
            .write.mode("overwrite")
            .partitionBy("geohash")
            .parquet(out_dir)
        )
    finally:
        cached.unpersist()


def quarantine_rows(restaurants: DataFrame) -> DataFrame:
    """Input rows whose own coordinates are not ok, with their status."""
    return restaurants.withColumn("status", coordinate_status("latitude", "longitude")).where(F.col("status") != "ok")


def restaurant_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Input rows whose coordinate text is not usable, with their status, kept aside for review."""
    return quarantine_rows(read_restaurants(spark, base_dir)).select("restaurant_id", "name", "latitude", "longitude", "status")


RESTAURANT_QUARANTINE_SQL = f"""
WITH {RESTAURANT_STATUS_CTE}
SELECT restaurant_id, name, latitude, longitude, status FROM st WHERE status <> 'ok'
"""


def run_restaurant_weather_etl(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Run the enrichment job into ``out_dir`` and return the stored result.

    Writes ``out_dir/enriched`` (partitioned by geohash) and ``out_dir/quarantine``; both
    are overwritten, so a rerun after a stop gives the same output. Write errors propagate.
    """
    restaurants = read_restaurants(spark, base_dir)
    replies = read_table(spark, base_dir, "geocoder_replies")
    weather = read_table(spark, base_dir, "weather")
    quarantine_rows(restaurants).write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
    enriched_dir = os.path.join(out_dir, "enriched")
    enriched = enrich_restaurants(restaurants, replies, weather)
    write_partitioned_by_cell(enriched, enriched_dir)
    # The schema keeps folders of all-digit cells text.
    return spark.read.schema(enriched.schema).parquet(enriched_dir).select(*ETL_COLUMNS)


def restaurant_weather_etl(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole enrichment job, stored under the session's shared folder and read back."""
    return run_restaurant_weather_etl(spark, base_dir, job_dir(spark, "restaurant_weather_etl", source=base_dir))


RESTAURANT_WEATHER_ETL_SQL = f"""
WITH {RESTAURANT_MERGED_CTE}, {BEST_REPLY_CTE},
loc AS (
  SELECT m.restaurant_id, m.name, m.status,
         CASE WHEN m.status = 'ok' THEN TRY_CAST(trim(m.latitude) AS DOUBLE) ELSE b.lat END AS latitude,
         CASE WHEN m.status = 'ok' THEN TRY_CAST(trim(m.longitude) AS DOUBLE) ELSE b.lng END AS longitude
  FROM merged m LEFT JOIN best b ON m.status <> 'ok' AND b.query = m.name),
g AS (SELECT *, CASE WHEN status = 'ok' THEN 'given' WHEN latitude IS NOT NULL THEN 'geocoded' ELSE 'none' END AS location_source,
             {geohash_sql('latitude', 'longitude')} AS geohash FROM loc),
r AS (SELECT DISTINCT ON (station_id, observed_at) * FROM weather),
c AS (SELECT geohash, avg(temperature) AS temperature, avg(precipitation) AS precipitation, avg(wind_speed) AS wind_speed
      FROM r GROUP BY geohash)
SELECT g.restaurant_id, g.name, g.latitude, g.longitude, g.location_source, g.geohash,
       c.temperature, c.precipitation, c.wind_speed
FROM g LEFT JOIN c ON g.geohash = c.geohash
"""


# ---------------------------------------------------------------- weather from the nearest cell

# Side lengths of search cubes around the unit sphere, as powers of two; the shortest is about 100 km on the ground.
CUBE_SIDES = range(-6, 2)
# No restaurant is farther than this from the middle of its cell: half the diagonal of a cell at the equator.
CELL_RADIUS_KM = 22.0
TIE_KM = 0.001


def _cubes(side: Column, reach: int) -> Column:
    """The cube of that side a cell's middle lies in, and with ``reach`` 1 all its neighbours."""
    lat, lng = F.radians("lat"), F.radians("lng")
    axes = [F.cos(lat) * F.cos(lng), F.cos(lat) * F.sin(lng), F.sin(lat)]
    places = [F.floor(a / side).cast("int") for a in axes]
    steps = [F.struct(*[F.lit(d).alias(n) for d, n in zip(step, "xyz")]) for step in product(range(-reach, reach + 1), repeat=3)]
    return F.transform(F.array(*steps), lambda s: F.struct(*[(p + s[n]).alias(n) for p, n in zip(places, "xyz")]))


def nearby_cells(cells: DataFrame, known: DataFrame) -> DataFrame:
    """For each of ``cells`` the ``known`` cells that can be nearest to any point in it: ``geohash`` and ``near``.

    Both tables have one row per cell (``geohash``, ``lat``, ``lng``). The smallest cube size at which a cell has a
    known cell beside it bounds its distance to the nearest one, so only known cells within cubes four times as
    large are compared. ``near`` keeps those within the nearest distance plus the cell's own width, a thin ring.
    """
    sides = F.array(*[F.lit(float(2**e)) for e in CUBE_SIDES])
    occupied = known.select(F.explode(sides).alias("side"), "lat", "lng").select("side", F.explode(_cubes(F.col("side"), 0)).alias("cube")).distinct()
    around = cells.select("geohash", F.explode(sides).alias("side"), "lat", "lng").select("geohash", "side", F.explode(_cubes(F.col("side"), 1)).alias("cube"))
    found = around.join(occupied, ["side", "cube"]).groupBy("geohash").agg((4 * F.min("side")).alias("side"))
    wide = cells.join(found, "geohash").select("geohash", "lat", "lng", "side", F.explode(_cubes(F.col("side"), 1)).alias("cube"))
    wider = F.transform(sides, lambda s: 4 * s)
    there = known.select(F.col("geohash").alias("code"), F.explode(wider).alias("side"), "lat", "lng").select(
        "code", F.col("lat").alias("k_lat"), F.col("lng").alias("k_lng"), "side", F.explode(_cubes(F.col("side"), 0)).alias("cube")
    )
    pairs = wide.join(there, ["side", "cube"]).withColumn("km", great_circle_km(F.col("lat"), F.col("lng"), F.col("k_lat"), F.col("k_lng")))
    nearest = pairs.groupBy("geohash").agg(F.min("km").alias("least"))
    ring = pairs.join(nearest, "geohash").where(F.col("km") <= F.col("least") + 2 * CELL_RADIUS_KM + TIE_KM)
    return ring.groupBy("geohash").agg(F.collect_list(F.struct("code", F.col("k_lat").alias("lat"), F.col("k_lng").alias("lng"))).alias("near"))


def nearest_weather(restaurants: DataFrame, replies: DataFrame, weather: DataFrame) -> DataFrame:
    """Located restaurants with the weather of their own cell, or of the nearest cell with readings if theirs has none.

    The search runs once per cell without readings, not per restaurant; each restaurant then compares the few
    cells found for its own. Cells less than a metre farther than the nearest tie with it, and the smallest geohash wins.
    """
    located = locate_restaurants(restaurants, replies).where(F.col("geohash").isNotNull())
    lat, lng = geohash_center("geohash")
    known = checkpoint(weather_plans.cell_summary(weather).select("geohash", lat.alias("lat"), lng.alias("lng"), *weather_plans.MEASURES))
    empty = located.select("geohash").distinct().join(known, "geohash", "left_anti").select("geohash", lat.alias("lat"), lng.alias("lng"))
    near = nearby_cells(checkpoint(empty), known.where(F.col("lat").isNotNull()).select("geohash", "lat", "lng"))
    away = lambda c: great_circle_km(F.col("latitude"), F.col("longitude"), c["lat"], c["lng"])
    measured = F.transform("near", lambda c: F.struct(c["code"].alias("code"), away(c).alias("km")))
    least = F.array_min(F.transform(F.col("measured"), lambda c: c["km"]))
    tied = F.transform(F.filter("measured", lambda c: c["km"] < least + TIE_KM), lambda c: c["code"])
    chosen = located.join(near, "geohash", "left").withColumn("measured", measured).select(
        "restaurant_id", F.col("geohash").alias("own"), "latitude", "longitude",
        F.when(F.col("near").isNull(), F.col("geohash")).otherwise(F.array_min(tied)).alias("geohash"),
    )
    # At most one row per cell of this precision, so the summary is broadcast.
    out = chosen.join(F.broadcast(known), "geohash")
    distance = great_circle_km(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lng"))
    return out.select(
        "restaurant_id", F.col("own").alias("geohash"), F.col("geohash").alias("weather_geohash"), distance.alias("distance_km"),
        *weather_plans.MEASURES,
    )


def restaurant_nearest_weather(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weather for every located restaurant, from the nearest cell that has readings where its own has none."""
    return nearest_weather(
        read_restaurants(spark, base_dir), read_table(spark, base_dir, "geocoder_replies"), read_table(spark, base_dir, "weather")
    )


def _digit_sql(code: str, k: int) -> str:
    return f"(instr('{GEOHASH_ALPHABET}', substr({code}, {k + 1}, 1)) - 1)"


def _centre_sql(code: str, odd: int, low: float, size: float) -> str:
    """Middle of a 4-character cell on one axis as a DuckDB expression; longitude has the even bits."""
    bits = [f"(({_digit_sql(code, j // 5)} >> {4 - j % 5}) & 1) * {1 << (9 - j // 2)}" for j in range(20) if j % 2 == odd]
    return f"(({' + '.join(bits)} + 0.5) / 1024 * {size} + ({low}))"


RESTAURANT_NEAREST_WEATHER_SQL = f"""
WITH e AS ({RESTAURANT_WEATHER_ETL_SQL}),
r AS (SELECT DISTINCT ON (station_id, observed_at) * FROM weather),
c AS (SELECT geohash AS code, avg(temperature) AS t, avg(precipitation) AS p, avg(wind_speed) AS w,
             {_centre_sql('geohash', 1, -90.0, 180.0)} AS lat, {_centre_sql('geohash', 0, -180.0, 360.0)} AS lng
      FROM r GROUP BY geohash),
d AS (SELECT e.restaurant_id, e.geohash, c.*, 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(lat - latitude) / 2), 2)
               + cos(radians(latitude)) * cos(radians(lat)) * pow(sin(radians(lng - longitude) / 2), 2)))) AS km,
             e.geohash IN (SELECT code FROM c) AS own
      FROM e JOIN c ON e.geohash IS NOT NULL),
m AS (SELECT *, min(km) OVER (PARTITION BY restaurant_id) AS least FROM d WHERE NOT own OR code = geohash)
SELECT DISTINCT ON (restaurant_id) restaurant_id, geohash, code AS weather_geohash, km AS distance_km,
       t AS temperature, p AS precipitation, w AS wind_speed
FROM m WHERE km < least + 0.001 ORDER BY restaurant_id, code
"""
