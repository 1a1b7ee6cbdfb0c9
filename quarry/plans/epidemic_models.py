"""Models on the epidemic panel: case counts from increments, and a forecast one week ahead."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.models import MLPRegressor, fit_partitions
from quarry.operators.sampling import exact_split, row_key
from quarry.plans.epidemic import country_days, daily_trends
from quarry.session import checkpoint, job_dir, read_table

SEED = 42
INCREMENTS = ["new_confirmed", "new_recovered", "new_deaths"]


def model_errors(cases: DataFrame, rounds: int = 300) -> DataFrame:
    """Mean absolute error of each model that predicts confirmed cases from a day's increments, on training and test rows.

    All models share one seeded split of the (country, date) rows. ``baseline`` predicts the mean of the training rows; ``rounds`` are those of the boosted trees.
    """
    rows = daily_trends(cases).select("country", "date", *INCREMENTS, F.col("confirmed").cast("double").alias("label"))
    split = exact_split(checkpoint(rows), row_key(["country", "date"]), 0.2, SEED)
    data = fit_partitions(VectorAssembler(inputCols=INCREMENTS, outputCol="features").transform(split)).cache()
    train = data.where(F.col("split") == "train")
    forest = RandomForestRegressor(numTrees=100, maxDepth=8, seed=SEED)
    boosted = GBTRegressor(maxIter=rounds, stepSize=0.05, maxDepth=7, seed=SEED)
    mean = train.agg(F.avg("label")).first()[0]
    fits = {
        "random_forest": lambda: forest.fit(train).transform(data),
        "boosted_trees": lambda: boosted.fit(train).transform(data),
        "neural_network": lambda: MLPRegressor(seed=SEED).fit(train, "features", "label").predict(data, "features"),
        "baseline": lambda: data.withColumn("prediction", F.lit(mean)),
    }

    def errors(name: str) -> dict[str, float]:
        miss = F.abs(F.col("label") - F.col("prediction"))
        return {r["split"]: r["mae"] for r in fits[name]().groupBy("split").agg(F.avg(miss).alias("mae")).collect()}

    try:
        with ThreadPoolExecutor(len(fits)) as pool:
            found = dict(zip(fits, pool.map(errors, fits)))
    finally:
        data.unpersist()
    table = [(f"{part}_mae", *[found[name].get(part) for name in fits]) for part in ("train", "test")]
    return cases.sparkSession.createDataFrame(table, "metric string, " + ", ".join(f"{name} double" for name in fits))


def epidemic_case_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confirmed cases predicted from daily increments by several models, their errors side by side."""
    return model_errors(read_table(spark, base_dir, "case_reports"))


HORIZON = 7
#: Increments of the last known weeks, the latest first.
WEEKLY = ["week_1", "week_2"]


def known_before(days: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Adds what each row's forecast may use, all of it at least ``horizon`` days old.

    ``naive`` is the country's latest count. A day on which a province did not report is too low, so ``level``
    is the highest count of the last known week, and the weekly increments are steps between such levels.
    ``level_now`` is the same for the row's own date, to learn from. A country's days are one sorted group of
    at most a few thousand rows.
    """
    order = Window.partitionBy("country").orderBy(F.unix_date("date"))
    latest = lambda back: F.last("confirmed", ignorenulls=True).over(order.rangeBetween(Window.unboundedPreceding, -back))
    level = lambda back: F.coalesce(F.max("confirmed").over(order.rangeBetween(-back - 6, -back)), latest(back))
    steps = [(level(horizon + 7 * n) - level(horizon + 7 * n + 7)).cast("double").alias(name) for n, name in enumerate(WEEKLY)]
    return days.select(
        "country", "date", "confirmed", latest(horizon).alias("naive"), level(horizon).alias("level"), level(0).alias("level_now"), *steps
    )


def forecast(cases: DataFrame, model_dir: str) -> DataFrame:
    """Confirmed cases of each country ``HORIZON`` days ahead: on the last fifth of all dates, and for the week after the last one.

    The expected increment is a linear function of the last weekly increments, fitted on rows before the test dates;
    the fitted model is saved to ``model_dir`` and read back. A country with less than three weeks of counts keeps its level.
    """
    days = checkpoint(country_days(cases).select("country", "date", "confirmed"))
    dates = days.select("date").distinct()
    # One row per calendar day.
    n, last = dates.agg(F.count(F.lit(1)), F.max("date")).first()
    tested = dates.orderBy(F.desc("date")).limit(n // 5).agg(F.min("date").alias("date")).first()[0] or last
    ahead = F.explode(F.sequence(F.date_add(F.lit(last), 1), F.date_add(F.lit(last), HORIZON)))
    future = days.select("country").distinct().select("country", ahead.alias("date"), F.lit(None).cast("long").alias("confirmed"))
    rows = known_before(days.unionByName(future)).withColumn("increment", (F.col("level_now") - F.col("level")).cast("double"))
    wanted = F.col("date") >= F.lit(tested) if n // 5 else F.col("date") > F.lit(last)
    train = rows.where(~wanted).dropna(subset=["increment", *WEEKLY])
    scored = rows.where(wanted).withColumn("prediction", F.lit(0.0))
    if not train.isEmpty():
        features = VectorAssembler(inputCols=WEEKLY, outputCol="features", handleInvalid="keep")
        model = Pipeline(stages=[features, LinearRegression(labelCol="increment", fitIntercept=False)]).fit(train)
        model.write().overwrite().save(model_dir)
        scored = PipelineModel.load(model_dir).transform(scored.drop("prediction"))
    step = F.coalesce(F.nanvl("prediction", F.lit(0.0)), F.lit(0.0))
    return scored.select(
        "country", "date", F.when(F.col("level").isNotNull(), F.greatest(F.lit(0.0), F.col("level") + step)).alias("forecast"),
        F.col("confirmed").alias("actual"), "naive",
    )


def case_confirmed_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each country's confirmed cases a week ahead, with the forecast tested on the last fifth of the known dates."""
    model_dir = os.path.join(job_dir(spark, "case_confirmed_forecast", source=base_dir), "model")
    return forecast(read_table(spark, base_dir, "case_reports"), model_dir)
