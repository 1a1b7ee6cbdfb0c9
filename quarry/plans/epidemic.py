"""Epidemic panel: cumulative province reports to daily country totals, increments and rates."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.windows import group_diff
from quarry.session import job_dir, read_table

COUNTS = ["confirmed", "deaths", "recovered"]


def parse_report_date(col: str = "report_date"):
    """``YYYY-MM-DD`` text to a date; a malformed value raises (ANSI parsing)."""
    return F.to_date(F.col(col), "yyyy-MM-dd")


def province_days(cases: DataFrame) -> DataFrame:
    """One row per (province, country, date); repeated reports keep the largest of each count.

    ``max`` is idempotent, so exact repeats need no separate de-duplication pass.
    """
    return cases.groupBy("province", "country", parse_report_date().alias("date")).agg(
        *[F.max(c).alias(c) for c in COUNTS]
    )


def country_days(cases: DataFrame) -> DataFrame:
    """Daily country totals; a missing recovered count counts 0."""
    p = province_days(cases)
    return p.groupBy("country", "date").agg(
        F.sum("confirmed").cast("long").alias("confirmed"),
        F.sum("deaths").cast("long").alias("deaths"),
        F.sum(F.coalesce("recovered", F.lit(0))).cast("long").alias("recovered"),
    )


def daily_trends(cases: DataFrame) -> DataFrame:
    """Country totals with active cases, day-on-day increments and mortality/recovery rates."""
    t = country_days(cases)
    t = group_diff(t, ["country"], "date", COUNTS)

    def rate(num: str):
        return F.when(F.col("confirmed") == 0, F.lit(0.0)).otherwise(F.col(num) / F.col("confirmed"))

    return t.select(
        "country", "date", "confirmed", "deaths", "recovered",
        (F.col("confirmed") - F.col("deaths") - F.col("recovered")).cast("long").alias("active"),
        *[F.col(f"new_{c}").cast("long").alias(f"new_{c}") for c in COUNTS],
        rate("deaths").alias("mortality_rate"),
        rate("recovered").alias("recovery_rate"),
    )


def epidemic_daily_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole panel job; the result is written as a table and read back."""
    out = os.path.join(job_dir(spark, "epidemic_daily_trends", source=base_dir), "data")
    daily_trends(read_table(spark, base_dir, "case_reports")).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


COUNTRY_DAYS_CTE = """
pd AS (SELECT province, country, CAST(report_date AS DATE) AS date,
              max(confirmed) AS confirmed, max(deaths) AS deaths, max(recovered) AS recovered
       FROM case_reports GROUP BY ALL),
cd AS (SELECT country, date, sum(confirmed)::BIGINT AS confirmed, sum(deaths)::BIGINT AS deaths,
              sum(coalesce(recovered, 0))::BIGINT AS recovered FROM pd GROUP BY ALL)
"""

EPIDEMIC_DAILY_TRENDS_SQL = f"""
WITH {COUNTRY_DAYS_CTE}
SELECT country, date, confirmed, deaths, recovered, (confirmed - deaths - recovered)::BIGINT AS active,
       coalesce(confirmed - lag(confirmed) OVER w, 0)::BIGINT AS new_confirmed,
       coalesce(deaths - lag(deaths) OVER w, 0)::BIGINT AS new_deaths,
       coalesce(recovered - lag(recovered) OVER w, 0)::BIGINT AS new_recovered,
       CASE WHEN confirmed = 0 THEN 0.0 ELSE deaths / confirmed END AS mortality_rate,
       CASE WHEN confirmed = 0 THEN 0.0 ELSE recovered / confirmed END AS recovery_rate
FROM cd WINDOW w AS (PARTITION BY country ORDER BY date)
"""


def province_increments(cases: DataFrame) -> DataFrame:
    """Daily increments of each (province, country) series; a null province is the whole country."""
    p = province_days(cases)
    p = group_diff(p, ["province", "country"], "date", COUNTS, null_first_when_missing=["recovered"])
    return p.select("province", "country", "date", *[F.col(f"new_{c}").cast("long").alias(f"new_{c}") for c in COUNTS])


def case_province_increments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Turn each province's cumulative series into daily increments."""
    return province_increments(read_table(spark, base_dir, "case_reports"))


CASE_PROVINCE_INCREMENTS_SQL = """
WITH pd AS (SELECT province, country, CAST(report_date AS DATE) AS date,
                   max(confirmed) AS confirmed, max(deaths) AS deaths, max(recovered) AS recovered
            FROM case_reports GROUP BY ALL)
SELECT province, country, date,
       CASE WHEN row_number() OVER w = 1 THEN 0 ELSE confirmed - lag(confirmed) OVER w END::BIGINT AS new_confirmed,
       CASE WHEN row_number() OVER w = 1 THEN 0 ELSE deaths - lag(deaths) OVER w END::BIGINT AS new_deaths,
       CASE WHEN row_number() OVER w = 1 THEN CASE WHEN recovered IS NOT NULL THEN 0 END
            ELSE recovered - lag(recovered) OVER w END::BIGINT AS new_recovered
FROM pd WINDOW w AS (PARTITION BY province, country ORDER BY date)
"""


def top_countries(cases: DataFrame, k: int = 5) -> DataFrame:
    """Daily totals of the ``k`` countries with the highest peak confirmed total (ties to the smaller name)."""
    t = country_days(cases)
    peaks = t.groupBy("country").agg(F.max("confirmed").alias("peak"))
    # A top-k over one row per country: a bounded sort into a single small result.
    top = peaks.orderBy(F.col("peak").desc(), F.col("country").asc()).limit(k)
    top = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("peak").desc(), F.col("country").asc())))
    return t.join(F.broadcast(top.select("country", "rank")), "country").select(
        "country", "date", "confirmed", "deaths", F.col("rank").cast("int")
    )


def top_country_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily totals of only the five countries with the highest peak confirmed count."""
    return top_countries(read_table(spark, base_dir, "case_reports"))


TOP_COUNTRY_SERIES_SQL = f"""
WITH {COUNTRY_DAYS_CTE},
pk AS (SELECT country, row_number() OVER (ORDER BY max(confirmed) DESC, country) AS rank FROM cd GROUP BY country)
SELECT cd.country, cd.date, cd.confirmed, cd.deaths, pk.rank::INTEGER AS rank
FROM cd JOIN pk USING (country) WHERE pk.rank <= 5
"""


def province_lists(cases: DataFrame) -> DataFrame:
    """Sorted distinct provinces per country and whether it also reports as a whole."""
    return cases.groupBy("country").agg(
        F.sort_array(F.collect_set("province")).alias("provinces"),
        F.bool_or(F.col("province").isNull()).alias("has_whole"),
    )


def country_province_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sorted distinct provinces reported by each country."""
    return province_lists(read_table(spark, base_dir, "case_reports"))


COUNTRY_PROVINCE_LISTS_SQL = """
SELECT country, coalesce(list_sort(list_distinct(list(province) FILTER (WHERE province IS NOT NULL))), []::VARCHAR[]) AS provinces,
       bool_or(province IS NULL) AS has_whole
FROM case_reports GROUP BY country
"""


def rolling_increments(cases: DataFrame, days: int = 7) -> DataFrame:
    """Mean daily new confirmed cases and deaths per country over the last ``days`` calendar days.

    The window is a date range inside each country's series (missing dates simply contribute
    nothing), so each country is one sorted partition and countries run in parallel.
    """
    t = daily_trends(cases)
    w = Window.partitionBy("country").orderBy(F.unix_date("date")).rangeBetween(-(days - 1), 0)
    return t.select(
        "country", "date",
        (F.sum("new_confirmed").over(w) / F.lit(days)).alias("new_confirmed_avg"),
        (F.sum("new_deaths").over(w) / F.lit(days)).alias("new_deaths_avg"),
        F.count(F.lit(1)).over(w).cast("long").alias("days_reported"),
    )


def case_country_rolling_increments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seven-day rolling mean of new cases and deaths per country, the smoothed series of the panel."""
    return rolling_increments(read_table(spark, base_dir, "case_reports"))


CASE_COUNTRY_ROLLING_INCREMENTS_SQL = f"""
WITH t AS ({EPIDEMIC_DAILY_TRENDS_SQL})
SELECT country, date,
       sum(new_confirmed) OVER w / 7.0 AS new_confirmed_avg,
       sum(new_deaths) OVER w / 7.0 AS new_deaths_avg,
       count(*) OVER w AS days_reported
FROM t WINDOW w AS (PARTITION BY country ORDER BY date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
"""
