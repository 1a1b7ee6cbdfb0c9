"""Tournament forecasting: win ratios, seeds, head-to-head counts, matchup features and a win model."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.models import fit_partitions
from quarry.session import checkpoint, job_dir, read_table


def team_games(games: DataFrame) -> DataFrame:
    """Each game as two rows (season, team, won) so wins and losses come from one aggregate."""
    return games.select(
        "Season",
        F.explode(
            F.array(
                F.struct(F.col("WTeamID").alias("team_id"), F.lit(1).alias("won")),
                F.struct(F.col("LTeamID").alias("team_id"), F.lit(0).alias("won")),
            )
        ).alias("g"),
    ).select("Season", "g.team_id", "g.won")


def win_ratios(games: DataFrame) -> DataFrame:
    """Wins, losses and share of games won per team over all seasons; teams that never won included."""
    return (
        team_games(games)
        .groupBy("team_id")
        .agg(F.sum("won").cast("long").alias("wins"), F.sum(1 - F.col("won")).cast("long").alias("losses"))
        .withColumn("win_ratio", F.col("wins") / (F.col("wins") + F.col("losses")))
    )


def team_win_ratios(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of games won per team over all seasons, counting teams that never won."""
    return win_ratios(read_table(spark, base_dir, "game_results"))


TEAM_WIN_RATIOS_SQL = """
WITH t AS (SELECT WTeamID AS team_id, 1 AS won FROM game_results UNION ALL SELECT LTeamID, 0 FROM game_results)
SELECT team_id, sum(won)::BIGINT AS wins, sum(1 - won)::BIGINT AS losses, sum(won) / count(*) AS win_ratio
FROM t GROUP BY team_id
"""


def full_outer_counts(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Full outer join of two count tables on ``keys``; an absent side counts 0 and keys are never null."""
    j = left.alias("l").join(right.alias("r"), [F.col(f"l.{k}") == F.col(f"r.{k}") for k in keys], "full")
    key_cols = [F.coalesce(F.col(f"l.{k}"), F.col(f"r.{k}")).alias(k) for k in keys]
    measures = [c for c in left.columns if c not in keys] + [c for c in right.columns if c not in keys]
    sides = {c: "l" for c in left.columns if c not in keys} | {c: "r" for c in right.columns if c not in keys}
    return j.select(*key_cols, *[F.coalesce(F.col(f"{sides[m]}.{m}"), F.lit(0)).cast("long").alias(m) for m in measures])


def head_to_head(games: DataFrame) -> DataFrame:
    """Per season and team: wins and losses, combined by a full outer join with absent sides as 0."""
    wins = games.groupBy(F.col("Season").alias("season"), F.col("WTeamID").alias("team_id")).agg(F.count(F.lit(1)).alias("wins"))
    losses = games.groupBy(F.col("Season").alias("season"), F.col("LTeamID").alias("team_id")).agg(
        F.count(F.lit(1)).alias("losses")
    )
    return full_outer_counts(wins, losses, ["season", "team_id"])


def season_head_to_head(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-team win and loss counts of each season in one table."""
    return head_to_head(read_table(spark, base_dir, "game_results"))


SEASON_HEAD_TO_HEAD_SQL = """
WITH w AS (SELECT Season AS season, WTeamID AS team_id, count(*) AS wins FROM game_results GROUP BY ALL),
     l AS (SELECT Season AS season, LTeamID AS team_id, count(*) AS losses FROM game_results GROUP BY ALL)
SELECT coalesce(w.season, l.season) AS season, coalesce(w.team_id, l.team_id) AS team_id,
       coalesce(wins, 0)::BIGINT AS wins, coalesce(losses, 0)::BIGINT AS losses
FROM w FULL OUTER JOIN l ON w.season = l.season AND w.team_id = l.team_id
"""


def latest_period_mean(df: DataFrame, period: str, key: str, value: str) -> DataFrame:
    """Mean and count of ``value`` per ``key`` in the globally latest ``period``.

    The latest period is one aggregated row, joined back as a broadcast filter.
    """
    latest = df.agg(F.max(period).alias(period))
    rows = df.join(F.broadcast(latest), period, "left_semi")
    return rows.groupBy(key).agg(F.avg(value).alias("mean_rank"), F.count(F.lit(1)).cast("long").alias("n_ranks"))


def latest_season_mean_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean ordinal rank per team over all rating systems in the latest ranked season."""
    return latest_period_mean(read_table(spark, base_dir, "team_rankings"), "season", "team_id", "ordinal_rank")


LATEST_SEASON_MEAN_RANK_SQL = """
SELECT team_id, avg(ordinal_rank) AS mean_rank, count(*)::BIGINT AS n_ranks
FROM team_rankings WHERE season = (SELECT max(season) FROM team_rankings) GROUP BY team_id
"""


def seed_numbers(seeds: DataFrame) -> DataFrame:
    """Seed text to its number: the first run of digits ('W16a' gives 16)."""
    return seeds.select(
        F.col("Season").alias("season"),
        F.col("TeamID").alias("team_id"),
        F.regexp_extract("Seed", r"(\d+)", 1).try_cast("int").alias("seed"),
    )


def _pair_features(pairs: DataFrame, seeds: DataFrame, ratios: DataFrame) -> DataFrame:
    """Attach seed and win-ratio differences (low minus high) to (season, low_team, high_team) rows."""
    s_low = seeds.select("season", F.col("team_id").alias("low_team"), F.col("seed").alias("seed_low"))
    s_high = seeds.select("season", F.col("team_id").alias("high_team"), F.col("seed").alias("seed_high"))
    r_low = ratios.select(F.col("team_id").alias("low_team"), F.col("win_ratio").alias("wr_low"))
    r_high = ratios.select(F.col("team_id").alias("high_team"), F.col("win_ratio").alias("wr_high"))
    out = (
        pairs.join(s_low, ["season", "low_team"]).join(s_high, ["season", "high_team"])
        .join(r_low, "low_team", "left").join(r_high, "high_team", "left")
    )
    return out.withColumn("seed_diff", (F.col("seed_low") - F.col("seed_high")).cast("int")).withColumn(
        "win_ratio_diff", F.coalesce("wr_low", F.lit(0.0)) - F.coalesce("wr_high", F.lit(0.0))
    )


def matchups(games: DataFrame, seeds: DataFrame) -> DataFrame:
    """Feature rows for every pairing of teams seeded in the latest season.

    Pairs are emitted only among one season's seeded teams (a bracket of at most a few
    dozen), never across the games table, so the pairing is bounded by the bracket size.
    """
    s = seed_numbers(seeds)
    latest = s.agg(F.max("season").alias("season"))
    field = s.join(F.broadcast(latest), "season", "left_semi").select("season", "team_id")
    a, b = field.alias("a"), field.alias("b")
    pairs = a.join(b, (F.col("a.season") == F.col("b.season")) & (F.col("a.team_id") < F.col("b.team_id"))).select(
        F.col("a.season").alias("season"), F.col("a.team_id").alias("low_team"), F.col("b.team_id").alias("high_team")
    )
    f = _pair_features(pairs, s, win_ratios(games))
    return f.select(
        F.concat_ws("_", "season", "low_team", "high_team").alias("id"),
        "season", "low_team", "high_team", "seed_diff", "win_ratio_diff",
    )


def matchup_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seed and win-ratio differences for every pairing of the latest season's seeded teams."""
    return matchups(read_table(spark, base_dir, "game_results"), read_table(spark, base_dir, "team_seeds"))


_SEEDS_RATIOS_CTE = f"""
s AS (SELECT Season AS season, TeamID AS team_id, TRY_CAST(regexp_extract(Seed, '(\\d+)', 1) AS INTEGER) AS seed FROM team_seeds),
wr AS ({TEAM_WIN_RATIOS_SQL})
"""

MATCHUP_FEATURES_SQL = f"""
WITH {_SEEDS_RATIOS_CTE},
f AS (SELECT * FROM s WHERE season = (SELECT max(season) FROM s))
SELECT a.season || '_' || a.team_id || '_' || b.team_id AS id, a.season, a.team_id AS low_team, b.team_id AS high_team,
       (a.seed - b.seed)::INTEGER AS seed_diff, coalesce(ra.win_ratio, 0) - coalesce(rb.win_ratio, 0) AS win_ratio_diff
FROM f a JOIN f b ON a.season = b.season AND a.team_id < b.team_id
LEFT JOIN wr ra ON ra.team_id = a.team_id LEFT JOIN wr rb ON rb.team_id = b.team_id
"""


def training_rows(games: DataFrame, seeds: DataFrame) -> DataFrame:
    """Tournament games with both teams seeded, oriented by the lower team id, labelled 1 when it won."""
    s = seed_numbers(seeds)
    t = games.where(F.col("is_tourney")).dropDuplicates()
    pairs = t.select(
        F.col("Season").alias("season"),
        F.col("DayNum").alias("day_num"),
        F.least("WTeamID", "LTeamID").alias("low_team"),
        F.greatest("WTeamID", "LTeamID").alias("high_team"),
        (F.col("WTeamID") < F.col("LTeamID")).cast("int").alias("label"),
    )
    f = _pair_features(pairs, s, win_ratios(games))
    return f.select("season", "day_num", "low_team", "high_team", "seed_diff", "win_ratio_diff", "label")


def tournament_training_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled rows for the forecast: past tournament games oriented by the lower team id."""
    return training_rows(read_table(spark, base_dir, "game_results"), read_table(spark, base_dir, "team_seeds"))


TOURNAMENT_TRAINING_ROWS_SQL = f"""
WITH {_SEEDS_RATIOS_CTE},
g AS (SELECT DISTINCT * FROM game_results WHERE is_tourney)
SELECT g.Season AS season, g.DayNum AS day_num, least(WTeamID, LTeamID) AS low_team, greatest(WTeamID, LTeamID) AS high_team,
       (sl.seed - sh.seed)::INTEGER AS seed_diff, coalesce(rl.win_ratio, 0) - coalesce(rh.win_ratio, 0) AS win_ratio_diff,
       (WTeamID < LTeamID)::INTEGER AS label
FROM g JOIN s sl ON sl.season = g.Season AND sl.team_id = least(WTeamID, LTeamID)
       JOIN s sh ON sh.season = g.Season AND sh.team_id = greatest(WTeamID, LTeamID)
       LEFT JOIN wr rl ON rl.team_id = least(WTeamID, LTeamID) LEFT JOIN wr rh ON rh.team_id = greatest(WTeamID, LTeamID)
"""


def result_patterns(games: DataFrame, length: int = 3) -> DataFrame:
    """How often each run of ``length`` successive results (W or L) occurs per season and team, tournament games left out.

    Results are in order of the day; of several on one day, losses come first. Each team's season is one small
    sorted group.
    """
    played = games.where(~F.col("is_tourney")).dropDuplicates()
    side = lambda team, letter: F.struct(F.col(team).alias("team_id"), F.lit(letter).alias("letter"))
    results = played.select(
        F.col("Season").alias("season"), "DayNum", F.explode(F.array(side("WTeamID", "W"), side("LTeamID", "L"))).alias("r")
    ).select("season", "DayNum", "r.team_id", "r.letter")
    order = Window.partitionBy("season", "team_id").orderBy("DayNum", "letter")
    letters = [F.lag("letter", back).over(order) for back in range(length - 1, 0, -1)]
    runs = results.select("season", "team_id", F.concat(*letters, F.col("letter")).alias("pattern")).where(F.col("pattern").isNotNull())
    return runs.groupBy("season", "team_id", "pattern").agg(F.count(F.lit(1)).cast("long").alias("count"))


def team_result_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of three successive results per team and season, as form features for the forecast."""
    return result_patterns(read_table(spark, base_dir, "game_results"))


TEAM_RESULT_PATTERNS_SQL = """
WITH g AS (SELECT DISTINCT * FROM game_results WHERE NOT is_tourney),
r AS (SELECT Season AS season, WTeamID AS team_id, DayNum, 'W' AS x FROM g UNION ALL SELECT Season, LTeamID, DayNum, 'L' FROM g),
p AS (SELECT season, team_id, lag(x, 2) OVER w || lag(x) OVER w || x AS pattern
      FROM r WINDOW w AS (PARTITION BY season, team_id ORDER BY DayNum, x))
SELECT season, team_id, pattern, count(*)::BIGINT AS count FROM p WHERE pattern IS NOT NULL GROUP BY ALL
"""


def season_margins(games: DataFrame) -> DataFrame:
    """Mean of points scored minus points conceded per season and team, tournament games left out."""
    played = games.where(~F.col("is_tourney")).dropDuplicates()
    margin = F.col("WScore") - F.col("LScore")
    side = lambda team, m: F.struct(F.col(team).alias("team_id"), m.alias("margin"))
    both = played.select(F.col("Season").alias("season"), F.explode(F.array(side("WTeamID", margin), side("LTeamID", -margin))).alias("s"))
    return both.groupBy("season", "s.team_id").agg(F.avg("s.margin").alias("value"))


def with_difference(rows: DataFrame, values: DataFrame, name: str) -> DataFrame:
    """Adds ``name``: the low team's ``value`` of that season minus the high team's, null if either has none."""
    for team in ("low_team", "high_team"):
        side = values.select("season", F.col("team_id").alias(team), F.col("value").alias(f"_{team}"))
        rows = rows.join(side, ["season", team], "left")
    return rows.withColumn(name, F.col("_low_team") - F.col("_high_team")).drop("_low_team", "_high_team")


CANDIDATES = ["seed_diff", "win_ratio_diff", "mean_rank_diff", "margin_diff"]


def feature_correlations(games: DataFrame, seeds: DataFrame, rankings: DataFrame) -> DataFrame:
    """Pearson correlation of each candidate feature with the outcome of past tournament games, greatest first."""
    ranks = rankings.groupBy("season", "team_id").agg(F.avg("ordinal_rank").alias("value"))
    rows = with_difference(training_rows(games, seeds), ranks, "mean_rank_diff")
    rows = with_difference(rows, season_margins(games), "margin_diff")
    values = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("x")) for c in CANDIDATES])
    long = rows.select(F.explode(values).alias("v"), F.col("label").cast("double").alias("y")).select("v.feature", "v.x", "y")
    r = F.try_divide(F.regr_sxy("y", "x"), F.sqrt(F.regr_sxx("y", "x")) * F.sqrt(F.regr_syy("y", "x")))
    found = long.groupBy("feature").agg(r.alias("r"), F.count("x").cast("long").alias("n"))
    # Rounding can take a perfect correlation past 1; greatest and least alone would turn a null into a number.
    found = found.withColumn("r", F.when(F.col("r").isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), "r"))))
    # One row per feature.
    order = Window.orderBy(F.desc_nulls_last("r"), "feature")
    return found.withColumn("rank", F.row_number().over(order).cast("int"))


def matchup_feature_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Candidate features of the tournament forecast ranked by their correlation with the outcome."""
    return feature_correlations(*[read_table(spark, base_dir, t) for t in ("game_results", "team_seeds", "team_rankings")])


MATCHUP_FEATURE_CORRELATIONS_SQL = f"""
WITH t AS ({TOURNAMENT_TRAINING_ROWS_SQL}),
k AS (SELECT season, team_id, avg(ordinal_rank) AS v FROM team_rankings GROUP BY ALL),
d AS (SELECT DISTINCT * FROM game_results WHERE NOT is_tourney),
s AS (SELECT Season AS season, WTeamID AS team_id, WScore - LScore AS m FROM d UNION ALL SELECT Season, LTeamID, LScore - WScore FROM d),
m AS (SELECT season, team_id, avg(m) AS v FROM s GROUP BY ALL),
f AS (SELECT t.*, kl.v - kh.v AS mean_rank_diff, ml.v - mh.v AS margin_diff FROM t
      LEFT JOIN k kl ON kl.season = t.season AND kl.team_id = low_team LEFT JOIN k kh ON kh.season = t.season AND kh.team_id = high_team
      LEFT JOIN m ml ON ml.season = t.season AND ml.team_id = low_team LEFT JOIN m mh ON mh.season = t.season AND mh.team_id = high_team),
l AS (SELECT label, unnest(['seed_diff', 'win_ratio_diff', 'mean_rank_diff', 'margin_diff']) AS feature,
             unnest([seed_diff::DOUBLE, win_ratio_diff, mean_rank_diff, margin_diff]) AS x FROM f),
c AS (SELECT feature, CASE WHEN count(x) >= 2 AND min(x) < max(x) AND min(label) FILTER (x IS NOT NULL) < max(label) FILTER (x IS NOT NULL)
                           THEN corr(label, x) END AS r, count(x)::BIGINT AS n FROM l GROUP BY feature)
SELECT *, (row_number() OVER (ORDER BY r DESC NULLS LAST, feature))::INTEGER AS rank FROM c
"""


# ---------------------------------------------------------------- forecast

FEATURES = ["seed_diff", "win_ratio_diff"]


def forecast_pipeline(penalty: float = 0.0) -> Pipeline:
    """Feature assembly and a logistic win model: calibrated probabilities for log-loss scoring.

    A small L2 ``penalty`` keeps a model of few games from being certain.
    """
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=penalty),
        ]
    )


def run_forecast(games: DataFrame, seeds: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Train on seasons before the latest, save and reload the model, score every latest-season pairing.

    Returns (predictions, latest-season tournament rows with their predictions). The
    predictions are also written as CSV with a header under ``out_dir``.
    """
    rows = training_rows(games, seeds).withColumn("seed_diff", F.coalesce("seed_diff", F.lit(0)).cast("double"))
    latest = seed_numbers(seeds).agg(F.max("season")).first()[0]
    train = rows.where(F.col("season") < latest)
    model = forecast_pipeline().fit(train)
    model_dir = os.path.join(out_dir, "model")
    model.write().overwrite().save(model_dir)
    model = PipelineModel.load(model_dir)
    m = matchups(games, seeds).withColumn("seed_diff", F.coalesce("seed_diff", F.lit(0)).cast("double"))
    prob1 = vector_to_array("probability")[1]
    preds = model.transform(m).select("id", prob1.alias("pred"))
    preds.write.mode("overwrite").option("header", True).csv(os.path.join(out_dir, "predictions"))
    held_out = model.transform(rows.where(F.col("season") == latest)).select("label", prob1.alias("pred"))
    return preds, held_out


def tournament_matchup_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Win probability of the lower-id team for every pairing of the latest season's seeded teams."""
    out = job_dir(spark, "tournament_matchup_forecast", source=base_dir)
    run_forecast(read_table(spark, base_dir, "game_results"), read_table(spark, base_dir, "team_seeds"), out)
    return spark.read.option("header", True).schema("id string, pred double").csv(os.path.join(out, "predictions"))


def known_ratios(games: DataFrame, seeds: DataFrame) -> DataFrame:
    """Share of games won per season and seeded team, from games before that season's tournament.

    These are all games of earlier seasons and the season's own outside the tournament; a team without any has 0.
    """
    side = lambda team, won: F.struct(F.col(team).alias("team_id"), F.lit(won).alias("won"))
    regular = F.when(F.col("is_tourney"), 0).otherwise(1)
    results = games.dropDuplicates().select(
        F.col("Season").alias("season"), regular.alias("own"), F.explode(F.array(side("WTeamID", 1), side("LTeamID", 0))).alias("s")
    ).select("season", "s.team_id", "s.won", "own", F.lit(1).alias("played"))
    # Seeded teams without games that season still need a row.
    field = seed_numbers(seeds).select("season", "team_id", F.lit(0).alias("won"), F.lit(0).alias("own"), F.lit(0).alias("played"))
    totals = results.unionByName(field).groupBy("season", "team_id").agg(
        F.sum("won").alias("won"), F.sum("played").alias("played"),
        F.sum(F.col("won") * F.col("own")).alias("own_won"), F.sum(F.col("played") * F.col("own")).alias("own_played"),
    )
    earlier = Window.partitionBy("team_id").orderBy("season").rowsBetween(Window.unboundedPreceding, -1)
    so_far = lambda c: F.coalesce(F.sum(c).over(earlier), F.lit(0)) + F.col(f"own_{c}")
    return totals.select("season", "team_id", F.coalesce(F.try_divide(so_far("won"), so_far("played")), F.lit(0.0)).alias("value"))


def backtest(games: DataFrame, seeds: DataFrame, out_dir: str) -> DataFrame:
    """Replay the forecast: every season's tournament games predicted by a model of all earlier seasons.

    Writes each game's prediction with its label to ``out_dir`` and returns one row per season with its Brier score. The
    training rows are a few dozen games a season; one model per season is fitted, several at a time.
    """
    rows = training_rows(games, seeds).drop("win_ratio_diff").withColumn("seed_diff", F.coalesce("seed_diff", F.lit(0)).cast("double"))
    rows = fit_partitions(checkpoint(with_difference(rows, known_ratios(games, seeds), "win_ratio_diff"))).cache()
    try:
        seasons = [r["season"] for r in rows.select("season").distinct().orderBy("season").collect()]

        def predict(season: int) -> DataFrame:
            earlier = rows.where(F.col("season") < season)
            scored = forecast_pipeline(penalty=0.02).fit(earlier).transform(rows.where(F.col("season") == season))
            return scored.select(
                "season", "day_num", "low_team", "high_team", "label", vector_to_array("probability")[1].alias("pred"),
                F.lit(earlier.count()).alias("n_train"),
            )

        with ThreadPoolExecutor(8) as pool:
            parts = list(pool.map(predict, seasons[1:]))
        schema = "season long, day_num long, low_team long, high_team long, label int, pred double, n_train long"
        predicted = reduce(DataFrame.unionByName, parts, games.sparkSession.createDataFrame([], schema))
        predicted.coalesce(8).write.mode("overwrite").parquet(out_dir)
    finally:
        rows.unpersist()
    stored = games.sparkSession.read.schema(schema).parquet(out_dir)
    miss = F.col("pred") - F.col("label")
    return stored.groupBy("season").agg(F.first("n_train").alias("n_train"), F.count(F.lit(1)).cast("long").alias("n_games"), F.avg(miss * miss).alias("brier"))


def tournament_forecast_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the forecast's win probabilities can be trusted, season by season."""
    out = os.path.join(job_dir(spark, "tournament_forecast_backtest", source=base_dir), "predictions")
    return backtest(read_table(spark, base_dir, "game_results"), read_table(spark, base_dir, "team_seeds"), out)
