"""Short-term rental listings: profiles, outlier fences, histograms, correlations and model-ready features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.columns import target_correlation
from quarry.operators.dedup import one_per_key
from quarry.operators.encode import flag_columns, minmax_columns, standard_columns
from quarry.operators.profile import numeric_summary
from quarry.operators.stats import box_stats, gaussian_kde_grid, histogram, pair_bins, pearson_pairs, tukey_fences
from quarry.session import read_table

NUMERIC = ["latitude", "longitude", "price", "minimum_nights", "number_of_reviews", "reviews_per_month", "availability_365"]
CATEGORICAL = ["neighbourhood_group", "neighbourhood", "room_type"]
# Room types of the rental domain, in the order their flag columns are written.
ROOM_TYPES = ["Entire home/apt", "Private room", "Shared room", "Hotel room"]


def listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings with exact copies removed (rows equal in id are copies)."""
    return one_per_key(read_table(spark, base_dir, "listings"), ["id"])


def listing_numeric_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """describe()-style summary of every numeric listing column, over all rows as given."""
    return numeric_summary(read_table(spark, base_dir, "listings"), NUMERIC)


def _describe_sql(table: str, cols: list[str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{c}' AS \"column\", count({c})::BIGINT AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
        f"min({c})::DOUBLE AS min, quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50, "
        f"quantile_cont({c}, 0.75) AS p75, max({c})::DOUBLE AS max FROM {table}"
        for c in cols
    )


LISTING_NUMERIC_SUMMARY_SQL = _describe_sql("listings", NUMERIC)

DEDUP_LISTINGS_CTE = "l AS (SELECT DISTINCT ON (id) * FROM listings)"


def price_iqr_filter(lst: DataFrame) -> DataFrame:
    """Listings whose price lies inside the inclusive Tukey fences, with the fences on every row."""
    lo, hi = tukey_fences(lst, "price")
    return lst.where(F.col("price").between(lo, hi)).select(
        "id", "room_type", "neighbourhood_group", "price", F.lit(lo).alias("lower_fence"), F.lit(hi).alias("upper_fence")
    )


def listing_price_iqr_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keep listings whose price lies inside inclusive Tukey fences."""
    return price_iqr_filter(listings(spark, base_dir))


LISTING_PRICE_IQR_FILTER_SQL = f"""
WITH {DEDUP_LISTINGS_CTE},
q AS (SELECT quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.75) AS q3 FROM l)
SELECT id, room_type, neighbourhood_group, price, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
FROM l, q WHERE price BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
"""


def listing_price_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Equal-width histogram of nightly price with 50 bins, empty bins kept, over all rows."""
    return histogram(read_table(spark, base_dir, "listings"), "price", 50)


LISTING_PRICE_HISTOGRAM_SQL = """
WITH s AS (SELECT min(price)::DOUBLE AS lo, max(price)::DOUBLE AS hi FROM listings),
g AS (SELECT range::INTEGER AS bin FROM range(50)),
c AS (SELECT least(floor((price - lo) / (hi - lo) * 50), 49)::INTEGER AS bin, count(*) AS n FROM listings, s GROUP BY 1)
SELECT g.bin, lo + g.bin * (hi - lo) / 50 AS lower, CASE WHEN g.bin = 49 THEN hi ELSE lo + (g.bin + 1) * (hi - lo) / 50 END AS upper,
       coalesce(c.n, 0)::BIGINT AS count
FROM g CROSS JOIN s LEFT JOIN c ON c.bin = g.bin
"""


def listing_box_stats_by_room_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box-plot numbers of price per room type: quartiles, whiskers and outlier count."""
    return box_stats(listings(spark, base_dir), "room_type", "price")


LISTING_BOX_STATS_BY_ROOM_TYPE_SQL = f"""
WITH {DEDUP_LISTINGS_CTE},
q AS (SELECT room_type, count(*)::BIGINT AS n, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.5) AS median,
             quantile_cont(price, 0.75) AS q3 FROM l GROUP BY room_type)
SELECT q.room_type, q.n, q.q1, q.median, q.q3,
       min(price) FILTER (WHERE price >= q1 - 1.5 * (q3 - q1))::DOUBLE AS low_whisker,
       max(price) FILTER (WHERE price <= q3 + 1.5 * (q3 - q1))::DOUBLE AS high_whisker,
       count_if(price < q1 - 1.5 * (q3 - q1) OR price > q3 + 1.5 * (q3 - q1))::BIGINT AS n_outliers
FROM q JOIN l USING (room_type) GROUP BY q.room_type, q.n, q.q1, q.median, q.q3
"""


def price_by_group(lst: DataFrame, columns: list[str]) -> DataFrame:
    """Count and mean price per value of each categorical column, in one aggregate over stacked columns."""
    stacked = lst.select(
        "price",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])).alias("s"),
    )
    return stacked.groupBy(F.col("s.column").alias("column"), F.col("s.value").alias("value")).agg(
        F.count(F.lit(1)).cast("long").alias("n"), F.avg("price").alias("mean_price")
    )


def listing_price_by_group(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean price by each categorical column in one result."""
    return price_by_group(listings(spark, base_dir), CATEGORICAL)


LISTING_PRICE_BY_GROUP_SQL = f"WITH {DEDUP_LISTINGS_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", {c} AS value, count(*)::BIGINT AS n, avg(price) AS mean_price FROM l GROUP BY {c}"
    for c in CATEGORICAL
)


def listing_correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson r for all ordered pairs of numeric listing columns over pairwise-complete rows."""
    return pearson_pairs(listings(spark, base_dir), NUMERIC, ordered=True)


LISTING_CORRELATION_MATRIX_SQL = f"WITH {DEDUP_LISTINGS_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS a, '{b}' AS b, regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})) AS r FROM l"
    for a in NUMERIC for b in NUMERIC
)


def listing_price_correlates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric listing columns ranked by their Pearson r with the price, to pick features for price models."""
    return target_correlation(listings(spark, base_dir), [c for c in NUMERIC if c != "price"], "price")


LISTING_PRICE_CORRELATES_SQL = f"""WITH {DEDUP_LISTINGS_CTE}
SELECT *, row_number() OVER (ORDER BY r DESC NULLS LAST, feature)::INTEGER AS rank FROM (
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, regr_sxy(price, {c}) / sqrt(regr_sxx(price, {c}) * regr_syy(price, {c})) AS r FROM l" for c in NUMERIC if c != "price"
) + ")"


def listing_pair_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """2-D bin counts of price against availability per room type, 20 bins per axis."""
    b = pair_bins(listings(spark, base_dir), "price", "availability_365", "room_type", 20)
    return b.select("room_type", "price_bin", F.col("availability_365_bin").alias("availability_bin"), "count")


LISTING_PAIR_DENSITY_SQL = f"""
WITH {DEDUP_LISTINGS_CTE},
s AS (SELECT min(price)::DOUBLE AS px, max(price)::DOUBLE AS hx, min(availability_365)::DOUBLE AS ay, max(availability_365)::DOUBLE AS hy FROM l)
SELECT room_type,
       CASE WHEN hx = px THEN 0 ELSE least(floor((price - px) / (hx - px) * 20), 19) END::INTEGER AS price_bin,
       CASE WHEN hy = ay THEN 0 ELSE least(floor((availability_365 - ay) / (hy - ay) * 20), 19) END::INTEGER AS availability_bin,
       count(*)::BIGINT AS count
FROM l, s GROUP BY ALL
"""


def top_hosts(lst: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` hosts with the most listings (ties to the smaller host_id), with their smallest name."""
    per_host = lst.groupBy("host_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_listings"), F.min("host_name").alias("host_name")
    )
    order = [F.col("n_listings").desc(), F.col("host_id").asc()]
    top = per_host.orderBy(*order).limit(k)
    return top.select("host_id", "host_name", "n_listings", F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"))


def host_listing_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings per host for the ten hosts with the most listings."""
    return top_hosts(listings(spark, base_dir))


HOST_LISTING_COUNTS_SQL = f"""
WITH {DEDUP_LISTINGS_CTE},
h AS (SELECT host_id, min(host_name) AS host_name, count(*)::BIGINT AS n_listings FROM l GROUP BY host_id)
SELECT host_id, host_name, n_listings, row_number() OVER (ORDER BY n_listings DESC, host_id)::INTEGER AS rank
FROM h ORDER BY n_listings DESC, host_id LIMIT 10
"""


def date_parts(col: str, prefix: str) -> list:
    """Year, month and day of a ``YYYY-MM-DD`` text column; 0 when missing or unparseable."""
    d = F.to_date(F.try_to_timestamp(F.col(col), F.lit("yyyy-MM-dd")))
    return [
        F.coalesce(F.year(d), F.lit(0)).cast("int").alias(f"{prefix}_year"),
        F.coalesce(F.month(d), F.lit(0)).cast("int").alias(f"{prefix}_month"),
        F.coalesce(F.dayofmonth(d), F.lit(0)).cast("int").alias(f"{prefix}_day"),
    ]


def feature_table(lst: DataFrame, room_types: list[str] = ROOM_TYPES) -> DataFrame:
    """Date parts, one flag per room type (all kept) and min-max scaled price and nights."""
    return lst.select(
        "id",
        *date_parts("last_review", "last"),
        *flag_columns("room_type", room_types, "room_type_", drop_first=False),
        *minmax_columns(lst, ["price", "minimum_nights"], "_scaled"),
        F.coalesce("reviews_per_month", F.lit(0.0)).alias("reviews_per_month"),
    ).withColumnRenamed("minimum_nights_scaled", "nights_scaled")


def listing_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model-ready listing features: date parts, dummy flags and min-max scaled numbers."""
    return feature_table(listings(spark, base_dir))


LISTING_FEATURE_TABLE_SQL = f"""
WITH {DEDUP_LISTINGS_CTE},
s AS (SELECT min(price) AS p0, max(price) AS p1, min(minimum_nights) AS n0, max(minimum_nights) AS n1 FROM l)
SELECT id,
       coalesce(year(TRY_CAST(last_review AS DATE)), 0)::INTEGER AS last_year,
       coalesce(month(TRY_CAST(last_review AS DATE)), 0)::INTEGER AS last_month,
       coalesce(day(TRY_CAST(last_review AS DATE)), 0)::INTEGER AS last_day,
       (room_type = 'Entire home/apt')::INTEGER AS room_type_Entire_home_apt,
       (room_type = 'Private room')::INTEGER AS room_type_Private_room,
       (room_type = 'Shared room')::INTEGER AS room_type_Shared_room,
       (room_type = 'Hotel room')::INTEGER AS room_type_Hotel_room,
       CASE WHEN p1 = p0 THEN 0.0 ELSE (price - p0) / (p1 - p0) END AS price_scaled,
       CASE WHEN n1 = n0 THEN 0.0 ELSE (minimum_nights - n0) / (n1 - n0) END AS nights_scaled,
       coalesce(reviews_per_month, 0.0) AS reviews_per_month
FROM l, s
"""

SCALED = ["price", "minimum_nights", "number_of_reviews", "availability_365"]


def standard_scale(lst: DataFrame, train: DataFrame) -> DataFrame:
    """z-scores of the scaled columns using training mean and population std."""
    return lst.select("id", *standard_columns(train, SCALED, "_z"))


def listing_standard_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standard scaling fitted on training listings (id even) and applied to all listings."""
    lst = listings(spark, base_dir)
    return standard_scale(lst, lst.where(F.col("id") % 2 == 0))


LISTING_STANDARD_SCALE_SQL = f"""
WITH {DEDUP_LISTINGS_CTE},
s AS (SELECT {', '.join(f'avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}' for c in SCALED)} FROM l WHERE id % 2 = 0)
SELECT id, {', '.join(f'CASE WHEN s_{c} = 0 THEN 0.0 ELSE ({c} - m_{c}) / s_{c} END AS {c}_z' for c in SCALED)}
FROM l, s
"""


def listing_kernel_density(spark: SparkSession, base_dir: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of nightly price per room type on 200 points from the type's min to max price."""
    d = gaussian_kde_grid(listings(spark, base_dir), "price", "room_type", points)
    return d.select("room_type", "point", F.col("x").alias("price"), "density")


LISTING_KERNEL_DENSITY_SQL = f"""
WITH {DEDUP_LISTINGS_CTE},
v AS (SELECT room_type, price::DOUBLE AS p FROM l),
s AS (SELECT room_type, count(*) AS n, min(p) AS lo, max(p) AS hi, stddev_samp(p) * pow(count(*), -0.2) AS h FROM v GROUP BY room_type),
g AS (SELECT room_type, range::INTEGER AS point, lo + (hi - lo) * range / 199.0 AS x, n, h FROM s, range(200))
SELECT g.room_type, g.point, g.x AS price,
       sum(exp(-0.5 * pow((g.x - v.p) / g.h, 2)) / sqrt(2 * pi())) / (any_value(g.n) * any_value(g.h)) AS density
FROM g JOIN v USING (room_type) GROUP BY g.room_type, g.point, g.x
"""
