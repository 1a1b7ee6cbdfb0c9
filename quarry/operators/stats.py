"""Distribution statistics: quantiles, fences, histograms, box plots, correlations, t test, densities.

Everything here is an aggregate over the rows (with map-side partial aggregation) whose
result is small; only those small results are brought to the driver as scalars.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from itertools import combinations
from operator import add, or_

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def quantiles(df: DataFrame, col: str, probs: Sequence[float], exact: bool = True, buckets: int | None = None) -> list[float]:
    """Linearly interpolated quantiles of a column (nulls ignored), exact by default.

    The exact path never gathers a column's distinct values in one task: approximate cut
    points split the values into ``buckets`` ranges (by default about a thousand rows each,
    at most 4,096; native ``Bucketizer``), per-bucket counts
    (one small row per bucket) locate the bucket holding each needed order statistic, and
    only the distinct values of those few buckets are ranked. ``exact=False`` returns the sketch values.
    """
    c = F.col(col).cast("double")
    if not exact:
        return [float(x) for x in df.agg(F.percentile_approx(c, list(probs), 100_000).alias("q")).first()["q"]]
    vals = df.select(c.alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
    n = vals.count()
    if n == 0:
        return [None] * len(probs)
    if buckets is None:
        buckets = int(min(4096, max(16, n // 1000)))
    cuts = vals.agg(F.percentile_approx("v", [i / buckets for i in range(1, buckets)], 10 * buckets).alias("c")).first()["c"]
    splits = [float("-inf"), *sorted(set(float(x) for x in cuts)), float("inf")]
    binned = Bucketizer(splits=splits, inputCol="v", outputCol="b").transform(vals)
    counts = sorted((int(r.b), r.n) for r in binned.groupBy("b").agg(F.count(F.lit(1)).alias("n")).collect())
    starts, total = {}, 0
    for b, cnt in counts:
        starts[b] = total
        total += cnt
    positions = sorted({p for q in probs for p in (math.floor(q * (n - 1)), math.ceil(q * (n - 1)))})
    where = {}
    for pos in positions:
        b = max(k for k, st in starts.items() if st <= pos)
        where[pos] = (b, pos - starts[b])
    # Equal values are counted before they meet in a window, so a common value is one row there.
    wanted = sorted({b for b, _ in where.values()})
    distinct = binned.where(F.col("b").isin(wanted)).groupBy("b", "v").agg(F.count(F.lit(1)).alias("n"))
    upto = distinct.withColumn("upto", F.sum("n").over(Window.partitionBy("b").orderBy("v")))
    holds = reduce(or_, [(F.col("b") == b) & (F.col("upto") > r) & (F.col("upto") - F.col("n") <= r) for b, r in where.values()])
    found = upto.where(holds).collect()
    value = {pos: next(x.v for x in found if x.b == b and x.upto - x.n <= r < x.upto) for pos, (b, r) in where.items()}
    out = []
    for q in probs:
        x = q * (n - 1)
        lo, hi = math.floor(x), math.ceil(x)
        vlo, vhi = value[lo], value[hi]
        out.append(vlo + (vhi - vlo) * (x - lo))
    return out


#: Tables with one row per group are broadcast up to this many rows; beyond it they are joined by a shuffle.
BROADCAST_GROUPS = 10_000


def small_side(df: DataFrame, limit: int = BROADCAST_GROUPS) -> DataFrame:
    """``df`` as a broadcast table if it has at most ``limit`` rows, else unchanged."""
    rows = df.limit(limit + 1).collect()
    return F.broadcast(df.sparkSession.createDataFrame(rows, df.schema)) if len(rows) <= limit else df


def grouped_quantiles(df: DataFrame, group: str, value: str, probs: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """Exact, linearly interpolated quantiles per group: (``group``, ``n`` non-null values, ``q`` array).

    No task or buffer holds a group's values. A sketch per group gives cut points just below and above
    each quantile, rows are counted between the cuts, and only values of the ranges that hold a needed
    rank (about 1 in ``accuracy / 4`` rows) are ranked. Wrong cuts would cost time, never exactness. A null
    group is a group of its own; groups without any value are absent; NaN counts as the largest value.
    """
    rows = df.select(F.col(group).alias("g"), F.col(value).cast("double").alias("v")).where(F.col("v").isNotNull())
    near = sorted({min(1.0, max(0.0, p + d)) for p in probs for d in (-2 / accuracy, 2 / accuracy)})
    # Values equal to a cut get a range of their own, so frequent values never widen another one.
    part = reduce(add, [(F.col("v") > F.col("cuts")[i]).cast("int") + (F.col("v") >= F.col("cuts")[i]).cast("int") for i in range(len(near))])

    def per_group(left: DataFrame, right: DataFrame) -> DataFrame:
        return left.join(right, F.col("g").eqNullSafe(F.col("key"))).drop("key")

    cuts = small_side(rows.groupBy(F.col("g").alias("key")).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("v", near, accuracy).alias("cuts")))
    counts = per_group(rows, cuts).groupBy("g", part.alias("part")).agg(F.count(F.lit(1)).alias("size"))
    counts = counts.withColumn("start", F.sum("size").over(Window.partitionBy("g").orderBy("part")) - F.col("size"))

    exact = [F.lit(float(p)) * (F.col("n") - 1) for p in probs]
    ranks = [rounded(x) for x in exact for rounded in (F.floor, F.ceil)]
    holds = reduce(or_, [(r >= F.col("start")) & (r < F.col("start") + F.col("size")) for r in ranks])
    wanted = small_side(per_group(counts, cuts).where(holds).groupBy(F.col("g").alias("key"), "n", "cuts").agg(
        F.map_from_entries(F.collect_list(F.struct("part", "start"))).alias("starts")))

    few = per_group(rows, wanted).select("g", "n", "v", part.alias("part"), F.try_element_at("starts", part).alias("start"))
    few = few.where(F.col("start").isNotNull()).groupBy("g", "n", "part", "start", "v").agg(F.count(F.lit(1)).alias("size"))
    few = few.withColumn("end", F.col("start") + F.sum("size").over(Window.partitionBy("g", "part").orderBy("v")))
    at = [F.max(F.when((r >= F.col("end") - F.col("size")) & (r < F.col("end")), F.col("v"))).alias(f"r{i}") for i, r in enumerate(ranks)]
    q = []
    for i, x in enumerate(exact):
        lo, hi = F.col(f"r{2 * i}"), F.col(f"r{2 * i + 1}")
        q.append(F.when(lo == hi, lo).otherwise(lo + (hi - lo) * (x - F.floor(x))))
    return few.groupBy("g", "n").agg(*at).select(F.col("g").alias(group), "n", F.array(*q).alias("q"))


def tukey_fences(df: DataFrame, col: str, k: float = 1.5) -> tuple[float, float]:
    """Inclusive Tukey fences Q1 - k IQR and Q3 + k IQR."""
    q1, q3 = quantiles(df, col, [0.25, 0.75])
    iqr = q3 - q1
    return q1 - k * iqr, q3 + k * iqr


def histogram(df: DataFrame, col: str, bins: int) -> DataFrame:
    """Equal-width bins from min to max (last bin closed); empty bins kept; one bin when min equals max."""
    lo, hi = df.agg(F.min(col), F.max(col)).first()
    spark = df.sparkSession
    if lo is None:
        return spark.createDataFrame([], "bin int, lower double, upper double, count bigint")
    lo, hi = float(lo), float(hi)
    nbins = 1 if hi == lo else bins
    width = (hi - lo) / nbins if nbins > 1 else 0.0
    v = F.col(col).cast("double")
    if nbins == 1:
        b = F.lit(0)
    else:
        b = F.least(F.floor((v - F.lit(lo)) / F.lit(hi - lo) * F.lit(nbins)), F.lit(nbins - 1)).cast("int")
    counts = df.where(F.col(col).isNotNull()).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = spark.range(nbins).select(F.col("id").cast("int").alias("bin"))
    return grid.join(counts, "bin", "left").select(
        "bin",
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lower"),
        F.when(F.col("bin") == nbins - 1, F.lit(hi)).otherwise(F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
    )


def box_stats(df: DataFrame, group: str, value: str) -> DataFrame:
    """Per group: n, quartiles, whiskers (furthest values within 1.5 IQR) and the outlier count.

    Null values count in n alone; a group without any other value has null statistics and no outliers.
    """
    rows = df.select(F.col(group).alias("g"), F.col(value).cast("double").alias("v"))
    q = grouped_quantiles(rows, "g", "v", [0.25, 0.5, 0.75]).select(
        F.col("g").alias("key"), F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
    fence = 1.5 * (F.col("q3") - F.col("q1"))
    low, high = F.col("q1") - fence, F.col("q3") + fence
    return rows.join(small_side(q), F.col("g").eqNullSafe(F.col("key")), "left").groupBy("g", "q1", "median", "q3").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.when(F.col("v") >= low, F.col("v"))).alias("low_whisker"),
        F.max(F.when(F.col("v") <= high, F.col("v"))).alias("high_whisker"),
        F.count_if((F.col("v") < low) | (F.col("v") > high)).alias("n_outliers"),
    ).select(F.col("g").alias(group), "n", "q1", "median", "q3", "low_whisker", "high_whisker", "n_outliers")


def pearson_pairs(df: DataFrame, columns: Sequence[str], ordered: bool = True) -> DataFrame:
    """Pearson r for column pairs over pairwise-complete rows, from stable co-moment aggregates.

    ``regr_sxx/syy/sxy`` only see rows where both values are present, so each pair uses
    its own complete rows. Fewer than two rows or a constant column gives null.
    """
    pairs = list(combinations(columns, 2)) + [(c, c) for c in columns]
    aggs = []
    for i, (a, b) in enumerate(pairs):
        x, y = F.col(f"`{a}`").cast("double"), F.col(f"`{b}`").cast("double")
        aggs.append(F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))).alias(f"r{i}"))
    wide = df.agg(*aggs)
    entries = []
    for i, (a, b) in enumerate(pairs):
        entries.append(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(f"r{i}").alias("r")))
        if ordered and a != b:
            entries.append(F.struct(F.lit(b).alias("a"), F.lit(a).alias("b"), F.col(f"r{i}").alias("r")))
    return wide.select(F.explode(F.array(*entries)).alias("e")).select("e.a", "e.b", "e.r")


def spearman_pairs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Spearman rho for every unordered pair a < b: Pearson r of average ranks over pairwise-complete rows.

    Rows are first reduced to joint value counts per pair, so ranks are computed over
    distinct values rather than rows and the heavy work is one partial aggregate.
    """
    cols = sorted(columns)

    def key(c: str) -> Column:
        dtype = dict(df.dtypes)[c]
        if dtype == "string":
            return F.struct(F.lit(None).cast("double").alias("num"), F.col(f"`{c}`").alias("str"))
        return F.struct(F.col(f"`{c}`").cast("double").alias("num"), F.lit(None).cast("string").alias("str"))

    entries = [
        F.when(F.col(f"`{a}`").isNotNull() & F.col(f"`{b}`").isNotNull(),
               F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), key(a).alias("x"), key(b).alias("y")))
        for a, b in combinations(cols, 2)
    ]
    long = df.select(F.explode(F.array(*entries)).alias("e")).where(F.col("e").isNotNull()).select("e.*")
    joint = long.groupBy("a", "b", "x", "y").agg(F.count(F.lit(1)).alias("w"))

    def mid_ranks(side: str) -> DataFrame:
        counts = joint.groupBy("a", "b", side).agg(F.sum("w").alias("m"))
        w = Window.partitionBy("a", "b").orderBy(side).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return counts.select("a", "b", side, (F.sum("m").over(w) - (F.col("m") - 1) / 2.0).alias(f"r{side}"))

    j = joint.join(mid_ranks("x"), ["a", "b", "x"]).join(mid_ranks("y"), ["a", "b", "y"])
    s = j.groupBy("a", "b").agg(
        F.sum("w").alias("n"),
        F.sum(F.col("w") * F.col("rx")).alias("sx"),
        F.sum(F.col("w") * F.col("ry")).alias("sy"),
        F.sum(F.col("w") * F.col("rx") * F.col("rx")).alias("sxx"),
        F.sum(F.col("w") * F.col("ry") * F.col("ry")).alias("syy"),
        F.sum(F.col("w") * F.col("rx") * F.col("ry")).alias("sxy"),
    )
    vx = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    vy = F.col("n") * F.col("syy") - F.col("sy") * F.col("sy")
    cov = F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")
    rho = F.when((vx > 0) & (vy > 0), cov / F.sqrt(vx * vy))
    names = df.sparkSession.createDataFrame(list(combinations(cols, 2)), "a string, b string")
    return names.join(s.select("a", "b", rho.alias("rho")), ["a", "b"], "left")


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction for the regularised incomplete beta function (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 10_000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c if abs(1.0 + aa / c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c if abs(1.0 + aa / c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h


def regularized_beta(a: float, b: float, x: float) -> float:
    """I_x(a, b) for 0 <= x <= 1."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    lbeta = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
    front = math.exp(lbeta + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def t_two_sided_p(t: float, dof: float) -> float:
    """Two-sided p value of Student's t with ``dof`` degrees of freedom."""
    if math.isnan(t) or dof <= 0:
        return float("nan")
    return regularized_beta(dof / 2.0, 0.5, dof / (dof + t * t))


def pooled_ttest(df: DataFrame, value: str, group: str, alpha: float = 0.05) -> DataFrame:
    """Pooled-variance two-sided Student t test of ``value`` between group 1 and group 0 (one row)."""
    v = F.col(value).cast("double")
    g = F.col(group)
    s = df.where(v.isNotNull()).agg(
        F.count_if(g == 1).alias("n1"), F.count_if(g == 0).alias("n0"),
        F.avg(F.when(g == 1, v)).alias("mean1"), F.avg(F.when(g == 0, v)).alias("mean0"),
        F.var_samp(F.when(g == 1, v)).alias("var1"), F.var_samp(F.when(g == 0, v)).alias("var0"),
    ).first()
    n1, n0 = int(s.n1), int(s.n0)
    dof = n1 + n0 - 2
    t = float("nan")
    if n1 > 0 and n0 > 0 and dof > 0:
        sp2 = ((n1 - 1) * (s.var1 or 0.0) + (n0 - 1) * (s.var0 or 0.0)) / dof
        se = math.sqrt(sp2 * (1.0 / n1 + 1.0 / n0))
        t = (s.mean1 - s.mean0) / se if se > 0 else float("nan")
    p = t_two_sided_p(t, dof)
    row = (n1, n0, s.mean1, s.mean0, t, dof, p, bool(p < alpha) if not math.isnan(p) else False)
    return df.sparkSession.createDataFrame(
        [row], "n1 bigint, n0 bigint, mean1 double, mean0 double, t double, df bigint, p_value double, significant boolean"
    )


def chi_square_tail(x: float, dof: int) -> float:
    """Probability that a chi-square variable with ``dof`` degrees of freedom is ``x`` or more."""
    if dof <= 0 or x <= 0:
        return 1.0
    half = x / 2
    first = dof % 2 / 2
    series = sum(math.exp(k * math.log(half) - half - math.lgamma(k + 1)) for k in (first + i for i in range(dof // 2)))
    return min(1.0, series + (math.erfc(math.sqrt(half)) if first else 0.0))


def independence_tests(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Chi-square test of each categorical column against ``label``, and the strength of the association.

    One row per column over the rows where both are present: ``n``, the column's ``levels``, ``chi_square``,
    ``dof``, ``p_value`` and Cramer's V (0: independent, 1: one tells the other). All columns are counted in one
    pass, and everything else follows from these counts. Where either side has a single value there is nothing
    to test: the statistic is 0, the p value 1 and V null.
    """
    pairs = [F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").cast("string").alias("value")) for c in columns]
    both = df.select(F.col(f"`{label}`").alias("label"), F.explode(F.array(*pairs)).alias("s")).select("label", "s.column", "s.value").dropna()
    cells = both.groupBy("column", "value", "label").agg(F.count(F.lit(1)).alias("seen"))
    by_value = cells.groupBy("column", "value").agg(F.sum("seen").alias("of_value"))
    by_label = cells.groupBy("column", "label").agg(F.sum("seen").alias("of_label"))
    share = F.col("seen") / F.col("of_value") * (F.col("seen") / F.col("of_label"))
    sizes = by_value.groupBy("column").agg(F.count(F.lit(1)).alias("levels"), F.sum("of_value").alias("n"))
    classes = by_label.groupBy("column").agg(F.count(F.lit(1)).alias("classes"))
    fit = cells.join(by_value, ["column", "value"]).join(by_label, ["column", "label"]).groupBy("column").agg(F.sum(share).alias("fit"))
    found = {r["column"]: r for r in fit.join(sizes, "column").join(classes, "column").collect()}
    out = []
    for c in columns:
        if c not in found:
            out.append((c, 0, 0, 0.0, 0, 1.0, None))
            continue
        r = found[c]
        dof, narrow = (r.levels - 1) * (r.classes - 1), min(r.levels, r.classes) - 1
        chi = max(0.0, r.n * (r.fit - 1)) if dof else 0.0
        out.append((c, r.n, r.levels, chi, dof, chi_square_tail(chi, dof), math.sqrt(chi / (r.n * narrow)) if narrow else None))
    return df.sparkSession.createDataFrame(
        out, "column string, n bigint, levels bigint, chi_square double, dof bigint, p_value double, cramers_v double")


def gaussian_kde_grid(df: DataFrame, value: str, group: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density per group on ``points`` equally spaced values from the group's min to max.

    Bandwidth is the sample std times n^(-1/5); density is null where a group's values don't vary. Values are reduced to (group, value, count)
    first, so the grid is evaluated against distinct values, not rows.
    """
    v = F.col(value).cast("double")
    vals = df.where(v.isNotNull()).groupBy(group, v.alias("v")).agg(F.count(F.lit(1)).alias("c"))
    stats = vals.groupBy(group).agg(
        F.sum("c").alias("n"),
        F.min("v").alias("lo"),
        F.max("v").alias("hi"),
        (F.sum(F.col("c") * F.col("v")) / F.sum("c")).alias("mu"),
    )
    var = vals.join(stats.select(group, "mu", "n"), group).groupBy(group).agg(
        F.try_divide(F.sum(F.col("c") * (F.col("v") - F.col("mu")) ** 2), F.first("n") - 1).alias("var")
    )
    stats = stats.join(var, group).withColumn("h", F.sqrt("var") * F.pow(F.col("n"), F.lit(-0.2)))
    grid = stats.select(
        group, "n", "h",
        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"),
        "lo", "hi",
    ).withColumn("x", F.col("lo") + (F.col("hi") - F.col("lo")) * F.col("point") / F.lit(points - 1))
    z = F.try_divide(F.col("x") - F.col("v"), F.col("h"))
    kern = F.col("c") * F.exp(-0.5 * z * z) / F.lit(math.sqrt(2 * math.pi))
    return (
        grid.join(vals, group)
        .groupBy(group, "point", "x")
        .agg(F.try_divide(F.sum(kern), F.first("n") * F.first("h")).alias("density"))
        .select(group, F.col("point").cast("int"), "x", "density")
    )


def pair_bins(df: DataFrame, x: str, y: str, group: str, bins: int = 20) -> DataFrame:
    """2-D equal-width bin counts of (x, y) per group; global min/max per axis, last bin closed."""
    lx, hx, ly, hy = df.agg(F.min(x), F.max(x), F.min(y), F.max(y)).first()

    def b(c: str, lo, hi) -> Column:
        if lo is None or hi == lo:
            return F.lit(0)
        return F.least(F.floor((F.col(c) - F.lit(float(lo))) / F.lit(float(hi - lo)) * bins), F.lit(bins - 1)).cast("int")

    return df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).groupBy(
        group, b(x, lx, hx).alias(f"{x}_bin"), b(y, ly, hy).alias(f"{y}_bin")
    ).agg(F.count(F.lit(1)).cast("long").alias("count"))
