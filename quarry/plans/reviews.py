"""App store reviews: string summaries, score buckets, worst apps, cleaning and term counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import TOKEN_2PLUS, duck_str, message_clean_duck, message_clean_sql, sql_str
from quarry.operators.dedup import one_per_key
from quarry.operators.profile import string_summary
from quarry.operators.textvec import term_counts
from quarry.operators.windows import share_within_group
from quarry.session import read_table

STRING_COLUMNS = ["reviewId", "userName", "content", "reviewCreatedVersion", "replyContent", "appId"]


def reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews with exact copies removed (rows equal in reviewId are copies)."""
    return one_per_key(read_table(spark, base_dir, "app_reviews"), ["reviewId"])


DEDUP_REVIEWS_CTE = "r AS (SELECT DISTINCT ON (reviewId) * FROM app_reviews)"


def sentiment_of(score: str = "score"):
    """negative for scores up to 2, neutral for 3, positive above."""
    s = F.col(score)
    return F.when(s <= 2, "negative").when(s == 3, "neutral").when(s.isNotNull(), "positive")


def review_string_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, distinct count, most common value and its frequency for each text column, all rows."""
    return string_summary(read_table(spark, base_dir, "app_reviews"), STRING_COLUMNS)


REVIEW_STRING_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", count("{c}")::BIGINT AS count, count(DISTINCT "{c}")::BIGINT AS "distinct",
       (SELECT "{c}" FROM app_reviews WHERE "{c}" IS NOT NULL GROUP BY "{c}" ORDER BY count(*) DESC, "{c}" LIMIT 1) AS top,
       coalesce((SELECT count(*) FROM app_reviews WHERE "{c}" IS NOT NULL GROUP BY "{c}" ORDER BY count(*) DESC, "{c}" LIMIT 1), 0)::BIGINT AS freq
FROM app_reviews"""
    for c in STRING_COLUMNS
)


def score_buckets(rv: DataFrame) -> DataFrame:
    """Reviews per app and sentiment with their share of the app's reviews."""
    counts = rv.groupBy("appId", sentiment_of().alias("sentiment")).agg(F.count(F.lit(1)).cast("long").alias("n"))
    return share_within_group(counts, ["appId"], "n", "share")


def review_score_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Map review scores to sentiment labels and count them per app."""
    return score_buckets(reviews(spark, base_dir)).select("appId", "sentiment", "n", "share")


REVIEW_SCORE_BUCKETS_SQL = f"""
WITH {DEDUP_REVIEWS_CTE},
c AS (SELECT appId, CASE WHEN score <= 2 THEN 'negative' WHEN score = 3 THEN 'neutral' ELSE 'positive' END AS sentiment,
             count(*)::BIGINT AS n FROM r GROUP BY ALL)
SELECT appId, sentiment, n, n / sum(n) OVER (PARTITION BY appId) AS share FROM c
"""


def worst_apps(rv: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` apps with the lowest mean score (ties to the smaller appId); a bounded top-k."""
    per = rv.groupBy("appId").agg(F.count(F.lit(1)).cast("long").alias("n"), F.avg("score").alias("mean_score"))
    order = [F.col("mean_score").asc(), F.col("appId").asc()]
    top = per.orderBy(*order).limit(k)
    return top.select("appId", "n", "mean_score", F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"))


def review_worst_apps(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten apps with the lowest mean review score."""
    return worst_apps(reviews(spark, base_dir))


REVIEW_WORST_APPS_SQL = f"""
WITH {DEDUP_REVIEWS_CTE},
a AS (SELECT appId, count(*)::BIGINT AS n, avg(score) AS mean_score FROM r GROUP BY appId)
SELECT appId, n, mean_score, row_number() OVER (ORDER BY mean_score, appId)::INTEGER AS rank
FROM a ORDER BY mean_score, appId LIMIT 10
"""


def review_clean_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Message-style cleaning: lower case, no digits or ASCII punctuation, no stop words; null stays null."""
    return read_table(spark, base_dir, "app_reviews").select("reviewId", F.expr(message_clean_sql("content")).alias("clean_text"))


REVIEW_CLEAN_TEXT_SQL = f"SELECT reviewId, {message_clean_duck('content')} AS clean_text FROM app_reviews"


def review_count_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Term counts per review over the whole corpus vocabulary (runs of two or more word characters)."""
    rv = reviews(spark, base_dir).where(F.col("content").isNotNull())
    toks = F.expr(f"regexp_extract_all(lower(content), {sql_str('(' + TOKEN_2PLUS + ')')}, 1)")
    return term_counts(rv, "reviewId", toks).select(F.col("doc").alias("reviewId"), "term", F.col("tf").cast("int").alias("count"))


REVIEW_COUNT_VECTORS_SQL = f"""
WITH {DEDUP_REVIEWS_CTE},
t AS (SELECT reviewId, unnest(regexp_extract_all(lower(content), {duck_str('(' + TOKEN_2PLUS + ')')}, 1)) AS term
      FROM r WHERE content IS NOT NULL)
SELECT reviewId, term, count(*)::INTEGER AS count FROM t GROUP BY ALL
"""


def version_order(version: Column) -> Column:
    """Sort key of a dotted version: its numbers in turn, of any length, without zeros at the end.

    A number is compared by its digits' count and then its digits, leading zeros removed.
    """
    digits = F.transform(F.split(version, "[.]"), lambda part: F.regexp_replace(part, "^0+", ""))
    numbers = F.transform(digits, lambda part: F.struct(F.length(part).alias("size"), part.alias("digits")))
    # The last number that isn't zero ends the key, so that 2.9 and 2.9.0 are equal.
    used = F.array_max(F.transform(numbers, lambda n, at: F.when(n["size"] > 0, at + 1).otherwise(0)))
    return F.slice(numbers, F.lit(1), used)


def version_scores(rv: DataFrame) -> DataFrame:
    """Mean score of every app version and its change from the app's version before.

    Reviews whose version is null or not numbers joined by dots are left out. Reviews are reduced to one row per
    version before versions are put in order.
    """
    numbered = rv.where(F.col("reviewCreatedVersion").rlike(r"\A[0-9]+([.][0-9]+)*\z"))
    per_version = numbered.groupBy("appId", F.col("reviewCreatedVersion").alias("version")).agg(
        F.count(F.lit(1)).cast("long").alias("n"), F.avg("score").alias("mean_score")
    )
    before = Window.partitionBy("appId").orderBy(version_order(F.col("version")), "version")
    return per_version.select(
        "appId", "version", "n", "mean_score", F.lag("version").over(before).alias("previous_version"),
        (F.col("mean_score") - F.lag("mean_score").over(before)).alias("score_change"),
    )


def review_version_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean review score per app version and its change from the version before, to find releases users liked less."""
    return version_scores(reviews(spark, base_dir))


REVIEW_VERSION_SCORES_SQL = f"""
WITH {DEDUP_REVIEWS_CTE},
v AS (SELECT appId, reviewCreatedVersion AS version, count(*)::BIGINT AS n, avg(score) AS mean_score,
             list_transform(string_split(reviewCreatedVersion, '.'), lambda x: x::HUGEINT) AS numbers
      FROM r WHERE regexp_full_match(reviewCreatedVersion, '[0-9]+([.][0-9]+)*') GROUP BY ALL),
k AS (SELECT *, list_concat(numbers, list_transform(range(20 - len(numbers)), lambda x: 0::HUGEINT)) AS k FROM v)
SELECT appId, version, n, mean_score, lag(version) OVER w AS previous_version, mean_score - lag(mean_score) OVER w AS score_change
FROM k WINDOW w AS (PARTITION BY appId ORDER BY k, version)
"""
