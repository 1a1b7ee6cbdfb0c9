import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quarry.operators.sampling import assign_folds, exact_split, row_key
from quarry.operators.stats import pooled_ttest, t_two_sided_p
from quarry.plans import listings as L

from table_checks import SF, assert_frame_matches_sql


def test_spearman_matches_pandas_on_small_frame(spark):
    # small made-up frame with ties, nulls and a constant column
    pdf = pd.DataFrame(
        {"x": [1.0, 2.0, 2.0, None, 5.0, 3.0], "y": ["b", "a", "a", "c", None, "c"], "k": [1.0] * 6}
    )
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None), "x double, y string, k double")
    from quarry.operators.stats import spearman_pairs

    got = {(r.a, r.b): r.rho for r in spearman_pairs(df, ["x", "y", "k"]).collect()}
    codes = pdf.assign(y=pdf["y"].map({"a": 0, "b": 1, "c": 2}))
    exp = codes[["x", "y"]].corr(method="spearman").loc["x", "y"]
    assert math.isclose(got[("x", "y")], exp, rel_tol=1e-9)
    assert got[("k", "x")] is None and got[("k", "y")] is None


def test_ttest_matches_formula(spark):
    rng = np.random.default_rng(0)
    a, b = rng.normal(30, 5, 40), rng.normal(32, 5, 55)
    df = spark.createDataFrame([(float(v), 1) for v in a] + [(float(v), 0) for v in b], "age double, click int")
    r = pooled_ttest(df, "age", "click").first()
    sp = math.sqrt(((len(a) - 1) * a.var(ddof=1) + (len(b) - 1) * b.var(ddof=1)) / (len(a) + len(b) - 2))
    t = (a.mean() - b.mean()) / (sp * math.sqrt(1 / len(a) + 1 / len(b)))
    assert math.isclose(r.t, t, rel_tol=1e-9) and r.df == 93
    # p value against a direct numerical integral of the t density
    dof = 93
    xs = np.linspace(abs(t), 60, 400_001)
    dens = math.gamma((dof + 1) / 2) / (math.sqrt(dof * math.pi) * math.gamma(dof / 2)) * (1 + xs**2 / dof) ** (-(dof + 1) / 2)
    assert math.isclose(r.p_value, 2 * np.trapezoid(dens, xs), rel_tol=1e-5)
    assert math.isclose(t_two_sided_p(0.0, 10), 1.0)


def test_splits_independent_of_partitioning(spark):
    df = spark.range(1000).select(F.col("id"), (F.col("id") % 3).alias("g"))
    a = exact_split(df, row_key(["id"]), 0.2, 7, ["g"]).collect()
    b = exact_split(df.repartition(13), row_key(["id"]), 0.2, 7, ["g"]).collect()
    assert sorted(a) == sorted(b)
    counts = exact_split(df, row_key(["id"]), 0.2, 7, ["g"]).where("split = 'test'").groupBy("g").count().collect()
    assert sorted(r["count"] for r in counts) == [67, 67, 67]
    folds = assign_folds(df, row_key(["id"]), 5, 7, ["g"]).groupBy("g", "fold").count().collect()
    by_g = {}
    for r in folds:
        by_g.setdefault(r.g, []).append(r["count"])
    assert all(max(v) - min(v) <= 1 for v in by_g.values())


def test_exact_quantiles_match_numpy(spark):
    from quarry.operators.stats import quantiles

    rng = np.random.default_rng(11)
    # made-up column with heavy ties, a long tail, nulls and NaN
    x = np.concatenate([rng.integers(0, 5, 3000).astype(float), rng.lognormal(3, 1.5, 2000)])
    rows = [(float(v),) for v in x] + [(None,), (float("nan"),)]
    df = spark.createDataFrame(rows, "v double").repartition(7)
    probs = [0.0, 0.05, 0.25, 0.5, 0.75, 0.95, 0.999, 1.0]
    got = quantiles(df, "v", probs, buckets=64)
    exp = np.percentile(x, [p * 100 for p in probs])
    assert np.allclose(got, exp, rtol=1e-12, atol=1e-12)
    assert quantiles(df.limit(0), "v", [0.5]) == [None]


def test_grouped_quantiles_match_numpy(spark, monkeypatch):
    from quarry.operators import stats

    rng = np.random.default_rng(12)
    # made-up groups: continuous, heavy ties, one value, a null key, and one with nulls only
    groups = {
        "wide": rng.lognormal(3, 1.5, 4000), "ties": rng.integers(0, 4, 3000).astype(float), "one": np.array([7.5]),
        None: rng.normal(0, 1, 501), "none": np.array([]),
    }
    rows = [(g, float(v)) for g, x in groups.items() for v in x] + [("none", None), ("wide", None)]
    df = spark.createDataFrame(rows, "grp string, val double").repartition(5)
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0]
    for accuracy, limit in ((10_000, 10_000), (20, 10_000), (50, 2)):
        monkeypatch.setattr(stats.small_side, "__defaults__", (limit,))
        got = {r.grp: r for r in stats.grouped_quantiles(df, "grp", "val", probs, accuracy).collect()}
        assert set(got) == {"wide", "ties", "one", None}
        for g, r in got.items():
            assert r.n == len(groups[g])
            assert np.allclose(r.q, np.percentile(groups[g], [p * 100 for p in probs]), rtol=1e-12, atol=1e-12)
    box = {r.grp: r for r in stats.box_stats(df, "grp", "val").collect()}
    assert (box["none"].n, box["none"].median, box["none"].n_outliers) == (1, None, 0) and box["wide"].n == 4001
    assert stats.grouped_quantiles(df.limit(0), "grp", "val", [0.5]).count() == 0


def test_most_frequent_values_of_several_columns(spark):
    from quarry.operators.encode import mode_values

    # made-up rows: a tie, numbers whose text order differs, and a column without values
    rows = [("b", 10, None), ("b", 9, None), ("a", 10, None), ("a", 9, None), (None, None, None), (None, None, None), (None, None, None)]
    df = spark.createDataFrame(rows, "s string, `n.o` int, empty double")
    assert mode_values(df, ["s", "n.o", "empty"]) == {"s": "a", "n.o": 9, "empty": None}
    assert mode_values(df.limit(0), ["s", "empty"]) == {"s": None, "empty": None}


def test_independence_of_made_up_columns(spark):
    from quarry.operators.stats import chi_square_tail, independence_tests

    # Tabled 5% and 0.1% points of the chi-square distribution.
    for x, dof, p in ((3.841459, 1, 0.05), (5.991465, 2, 0.05), (7.814728, 3, 0.05), (18.307038, 10, 0.05), (20.515006, 5, 0.001)):
        assert math.isclose(chi_square_tail(x, dof), p, rel_tol=1e-5)
    # made-up rows: one column repeats the label, one is independent of it, one is constant, one empty
    rows = [(y, f"v{y}", str(i % 2), "k", None) for y in range(3) for i in range(10)] + [(None, "v0", "0", "k", None), (1, None, None, None, None)]
    df = spark.createDataFrame(rows, "y int, same string, free string, `a.b` string, empty string")
    got = {r["column"]: r for r in independence_tests(df, ["same", "free", "a.b", "empty"], "y").collect()}
    assert math.isclose(got["same"].cramers_v, 1.0) and got["same"].dof == 4 and got["same"].p_value < 1e-9
    assert got["free"].n == 30 and got["free"].chi_square < 1e-9 and got["free"].p_value > 0.999
    assert (got["a.b"].levels, got["a.b"].dof, got["a.b"].p_value, got["a.b"].cramers_v) == (1, 0, 1.0, None)
    assert (got["empty"].n, got["empty"].levels, got["empty"].p_value) == (0, 0, 1.0)


def test_listing_density_matches_sql(spark):
    assert_frame_matches_sql(L.listing_kernel_density(spark, SF), L.LISTING_KERNEL_DENSITY_SQL)
