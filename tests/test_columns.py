from pyspark.sql import functions as F

from quarry.functions import columns as C


def test_type_selection_rename_and_coercion(spark):
    # made-up frame with awkward column names and an unparseable number
    df = spark.createDataFrame([(1, "a", 2.5, True, "3.5"), (2, None, None, False, "?")], "`my id` long, `name.x` string, v double, b boolean, t string")
    assert C.select_by_type(df, ["numeric"]).columns == ["my id", "v"]
    assert C.select_by_type(df, ["string", "boolean"]).columns == ["name.x", "b", "t"]
    assert C.rename_columns(df, {"name.x": "name"}).columns[1] == "name"
    assert C.rename_columns(df, ["a", "b2", "c", "d", "e"]).columns == ["a", "b2", "c", "d", "e"]
    got = [r[0] for r in df.select(C.coerce_numeric("t")).collect()]
    assert got == [3.5, None]


def test_recodes_and_flags(spark):
    df = spark.createDataFrame([("Yes", 5), ("No", None), ("Maybe", 1)], "s string, n int")
    rows = df.select(
        C.replace_values("s", {"Yes": "1", "No": "0"}).alias("r"),
        C.map_values("s", {"Yes": 1, "No": 0}).alias("m"),
        C.flag(F.col("n") > 2).alias("f"),
        C.contains_flag("s", "ay").alias("c"),
    ).collect()
    assert [tuple(r) for r in rows] == [("1", 1, 1, 0), ("0", 0, 0, 0), ("Maybe", None, 0, 1)]


def test_numbers_keys_ratios_percent(spark):
    df = spark.createDataFrame([("W16a", "2024_1101_1203", 1.0, 4.0), ("X", "bad", 0.0, 0.0)], "seed string, k string, a double, b double")
    rows = df.select(
        C.extract_number("seed").alias("n"),
        C.split_key("k", "_", 1).alias("low"),
        C.ratio(F.col("a"), F.col("b")).alias("r"),
        C.format_percent(F.lit(0.1234)).alias("p"),
        C.format_percent(F.lit(0.00125), 1).alias("q"),
    ).collect()
    assert tuple(rows[0]) == (16, 1101, 0.25, "12.34%", "0.1%")
    assert tuple(rows[1])[:3] == (None, None, 0.0)


def test_bucket_labels_and_argmax(spark):
    df = spark.createDataFrame([(1, [0.1, 0.7, 0.7]), (3, [2.0, 1.0, 0.0]), (5, [0.0, 0.0, 1.0]), (None, [1.0, 2.0, 3.0])], "s int, a array<double>")
    rows = df.select(
        C.bucket_labels("s", [(2, "negative"), (3, "neutral")], "positive").alias("b"), C.argmax_label("a", ["x", "y", "z"]).alias("m")
    ).collect()
    assert [tuple(r) for r in rows] == [("negative", "y"), ("neutral", "x"), ("positive", "z"), (None, "z")]


def test_kmers_match_python(spark):
    texts = [(1, "ACGACGA"), (2, "AC"), (3, None)]
    df = spark.createDataFrame(texts, "id int, seq string")
    got = {r.id: dict(r.kmers) for r in C.kmer_counts(df, "id", "seq", 3).collect()}
    assert got[1] == {"ACG": 2, "CGA": 2, "GAC": 1}
    assert got[2] == {} and got[3] == {}


def test_union_schema_difference_transpose(spark):
    a = spark.createDataFrame([(1, "x")], "k int, a string")
    b = spark.createDataFrame([(2, 3.0)], "k int, b double")
    u = C.union_mismatched([a, b])
    assert u.columns == ["k", "a", "b"] and u.count() == 2
    diff = {(r.column, r.side) for r in C.schema_difference(a, b).collect()}
    assert diff == {("a", "left"), ("b", "right")}
    s = spark.createDataFrame([("m1", 1.0, 2.0), ("m2", 3.0, 4.0)], "model string, mae double, r2 double")
    t = {r.metric: (r.m1, r.m2) for r in C.transpose_summary(s, "model", ["mae", "r2"]).collect()}
    assert t == {"mae": (1.0, 3.0), "r2": (2.0, 4.0)}


def test_group_helpers(spark):
    df = spark.createDataFrame([("a", 1), ("a", 3), ("b", 2), ("c", None)], "k string, v int")
    assert {r.k: r.v for r in C.group_distinct_list(df, "k", "v").collect()} == {"a": [1, 3], "b": [2], "c": []}
    assert [r.k for r in C.top_k_groups(df, "k", "v", 2).collect()] == ["a", "b"]
    assert C.global_aggregates(df, "v").first().asDict() == {"min": 1, "max": 3, "mean": 2.0}
    assert {(r.k, r.v): r.n for r in C.two_way_counts(df, "k", "v").collect()}[("a", 1)] == 1


def test_counts_sums_sorting_and_weights(spark):
    df = spark.createDataFrame([("a", 1.0, 2), ("a", None, 1), ("b", 3.0, None), (None, 4.0, 5)], "k string, v double, w int")
    vc = {r.k: (r.n, r.share) for r in C.value_counts(df, "k").collect()}
    assert vc == {"a": (2, 2 / 3), "b": (1, 1 / 3)}
    assert {r.k: r.n for r in C.group_size(df, ["k"]).collect()} == {"a": 2, "b": 1, None: 1}
    assert {r.k: (r.v, r.w) for r in C.group_sum(df, ["k"], ["v", "w"]).collect()} == {"a": (1.0, 3), "b": (3.0, 0)}
    assert [r.v for r in C.sort_rows(df, ["v"], ascending=False).collect()] == [4.0, 3.0, 1.0, None]
    assert [r.w for r in C.head_tail(df.where("w IS NOT NULL"), "w", 2, tail=True).collect()] == [5, 2]
    cum = [r.cumulative for r in C.running_total(df.where("w IS NOT NULL"), "w", "w").orderBy("w").collect()]
    assert cum == [1, 3, 8]
    weights = [r.weight for r in df.select(C.class_weight_column("w", {5: 3.0})).collect()]
    assert weights == [1.0, 1.0, 1.0, 3.0]


def test_target_correlation(spark):
    df = spark.createDataFrame([(1.0, 2.0, 1.0, 5.0), (2.0, 4.0, 0.0, 5.0), (3.0, 6.5, -1.0, 5.0)], "y double, a double, b double, c double")
    rows = {r.feature: (r.r, r.rank) for r in C.target_correlation(df, ["a", "b", "c"], "y").collect()}
    assert rows["a"][1] == 1 and rows["a"][0] > 0.99 and abs(rows["b"][0] + 1) < 1e-12 and rows["c"] == (None, 3)
