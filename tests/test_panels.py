import math

from pyspark.sql import functions as F
from quarry.plans import epidemic as E
from quarry.plans import tournament as TR

from table_checks import SF, assert_frame_matches_sql


def test_epidemic_trends_match_sql(spark):
    assert_frame_matches_sql(E.epidemic_daily_trends(spark, SF), E.EPIDEMIC_DAILY_TRENDS_SQL)


def test_province_increments_match_sql(spark):
    assert_frame_matches_sql(E.case_province_increments(spark, SF), E.CASE_PROVINCE_INCREMENTS_SQL)


def test_top_countries_match_sql(spark):
    assert_frame_matches_sql(E.top_country_series(spark, SF), E.TOP_COUNTRY_SERIES_SQL)


def test_province_lists_match_sql(spark):
    assert_frame_matches_sql(E.country_province_lists(spark, SF), E.COUNTRY_PROVINCE_LISTS_SQL)


def test_malformed_date_fails(spark):
    df = spark.createDataFrame(
        [("P", "X", 0.0, 0.0, "2020-13-45", 1, 0, 0, "R")],
        "province string, country string, latitude double, longitude double, report_date string, confirmed bigint, deaths bigint, recovered bigint, who_region string",
    )
    try:
        E.daily_trends(df).collect()
    except Exception:
        return
    raise AssertionError("a malformed date must fail the job")


def test_win_ratios_and_head_to_head_match_sql(spark):
    assert_frame_matches_sql(TR.team_win_ratios(spark, SF), TR.TEAM_WIN_RATIOS_SQL)
    assert_frame_matches_sql(TR.season_head_to_head(spark, SF), TR.SEASON_HEAD_TO_HEAD_SQL)
    assert_frame_matches_sql(TR.latest_season_mean_rank(spark, SF), TR.LATEST_SEASON_MEAN_RANK_SQL)


def test_matchups_and_training_rows_match_sql(spark):
    m = TR.matchup_features(spark, SF)
    assert_frame_matches_sql(m, TR.MATCHUP_FEATURES_SQL)
    assert_frame_matches_sql(TR.tournament_training_rows(spark, SF), TR.TOURNAMENT_TRAINING_ROWS_SQL)


def test_forecast_laws_and_log_loss(spark, tmp_path):
    games = spark.read.parquet(f"{SF}/game_results.parquet")
    seeds = spark.read.parquet(f"{SF}/team_seeds.parquet")
    preds, held = TR.run_forecast(games, seeds, str(tmp_path))
    n = TR.seed_numbers(seeds).where(F.col("season") == TR.seed_numbers(seeds).agg(F.max("season")).first()[0]).count()
    assert preds.count() == n * (n - 1) // 2
    assert preds.where((F.col("pred") < 0) | (F.col("pred") > 1)).count() == 0
    rows = held.collect()
    if rows:
        eps = 1e-15
        ll = -sum(r.label * math.log(max(r.pred, eps)) + (1 - r.label) * math.log(max(1 - r.pred, eps)) for r in rows) / len(rows)
        assert ll < 0.693


def test_rolling_increments_match_sql(spark):
    assert_frame_matches_sql(E.case_country_rolling_increments(spark, SF), E.CASE_COUNTRY_ROLLING_INCREMENTS_SQL)


def test_forecast_candidates_match_sql(spark):
    assert_frame_matches_sql(TR.matchup_feature_correlations(spark, SF), TR.MATCHUP_FEATURE_CORRELATIONS_SQL)
    assert_frame_matches_sql(TR.team_result_patterns(spark, SF), TR.TEAM_RESULT_PATTERNS_SQL)


GAMES = "Season long, DayNum long, WTeamID long, WScore long, LTeamID long, LScore long, WLoc string, NumOT long, is_tourney boolean"


def made_games(flip: bool = False) -> list[tuple]:
    """Made-up seasons of four teams: a round robin, then a tournament game that ``flip`` turns round in the last season."""
    rows = []
    for season in range(2000, 2006):
        pairs = [(a, b) for a in range(1, 5) for b in range(a + 1, 5)]
        rows += [(season, day, a, 70, b, 60, "N", 0, False) for day, (a, b) in enumerate(pairs)]
        first, second = (1, 4) if season % 2 == 0 else (4, 1)
        if flip and season == 2005:
            first, second = second, first
        rows.append((season, 140, first, 70, second, 60, "N", 0, True))
    return rows + rows[:3]


def test_backtest_looks_only_back(spark, tmp_path):
    seeds = spark.createDataFrame([(s, f"W{t:02d}", t) for s in range(2000, 2006) for t in range(1, 5)], "Season long, Seed string, TeamID long")
    found = []
    for flip in (False, True):
        out = str(tmp_path / str(flip))
        report = TR.backtest(spark.createDataFrame(made_games(flip), GAMES), seeds, out).orderBy("season").collect()
        assert [(r.season, r.n_train, r.n_games) for r in report] == [(s, s - 2000, 1) for s in range(2001, 2006)]
        stored = {r.season: (r.pred, r.label) for r in spark.read.parquet(out).collect()}
        assert all(math.isclose(r.brier, (stored[r.season][0] - stored[r.season][1]) ** 2) for r in report)
        found.append({s: round(p, 9) for s, (p, _) in stored.items()})
    assert found[0] == found[1]


def test_ratios_known_before_the_tournament(spark):
    seeds = spark.createDataFrame([(2001, "X01", 4), (2002, "X01", 9)], "Season long, Seed string, TeamID long")
    got = {(r.season, r.team_id): r.value for r in TR.known_ratios(spark.createDataFrame(made_games(), GAMES), seeds).collect()}
    assert got[2000, 4] == 0 and got[2001, 4] == 0 and math.isclose(got[2002, 4], 1 / 11) and got[2002, 9] == 0
