from datetime import date, timedelta

from quarry.plans import epidemic_models as EM

from table_checks import SF

from quarry.session import read_table

CASES = "province string, country string, report_date string, confirmed long, deaths long, recovered long"


def made_cases(changed_after: int | None = None) -> list[tuple]:
    """Made-up growth of two countries over 100 days, one of which misses days; later counts can be changed."""
    rows = []
    for day in range(100):
        for country, rate, skip in (("A", 40, 0), ("B", 90, 7)):
            if skip and day % skip == 3:
                continue
            n = rate * day + day * day * (3 if changed_after is not None and day >= changed_after else 1)
            rows.append((None, country, str(date(2021, 1, 1) + timedelta(day)), n, 0, 0))
    return rows + [("P", "New", "2021-04-10", 5, 0, None)]


def test_forecast_uses_only_old_counts(spark, tmp_path):
    found = []
    for changed in (None, 90):
        table = spark.createDataFrame(made_cases(changed), CASES)
        found.append({(r.country, r.date): r for r in EM.forecast(table, str(tmp_path / str(changed))).collect()})
    first = date(2021, 1, 1)
    plain, changed = found
    assert {d for _, d in plain} == {first + timedelta(n) for n in range(80, 107)}
    for (country, day), r in plain.items():
        n = (day - first).days
        if n < 97:
            assert r.forecast == changed[country, day].forecast
        if country == "New":
            assert (r.naive is None) == (r.forecast is None) == (n < 106)
        elif n < 100:
            assert abs(r.forecast - r.actual) < abs(r.naive - r.actual)
        else:
            assert r.actual is None and r.forecast > r.naive


def test_forecast_of_few_dates(spark, tmp_path):
    # Eight rows cover five dates, the last of which is tested; only one country has a row on it.
    for n, expected in ((0, 0), (2, 14), (8, 15)):
        rows = EM.forecast(spark.createDataFrame(made_cases()[:n], CASES), str(tmp_path / str(n))).collect()
        assert all(r.forecast is None or r.forecast >= 0 for r in rows) and len(rows) == expected


def test_best_model_beats_the_mean(spark):
    test = {r.metric: r for r in EM.model_errors(read_table(spark, SF, "case_reports"), rounds=20).collect()}["test_mae"]
    assert min(test.random_forest, test.boosted_trees, test.neural_network) < test.baseline
