"""Small column and table operations used across the jobs, all as native expressions.

Null rules follow SQL: comparisons with null are null (``flag`` turns them into 0),
divisions use ``try_divide`` so 0/0 never raises, and casts that can fail use ``try_cast``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def quoted(name: str) -> str:
    """Backtick-quote a user-supplied column name (spaces, dots, slashes, brackets)."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    return F.col(quoted(name))


def select_by_type(df: DataFrame, include: Sequence[str] = ("numeric",), exclude: Sequence[str] = ()) -> DataFrame:
    """Keep columns whose type is in ``include`` ('numeric', 'string', 'boolean', 'date') and not in ``exclude``."""
    kinds = {
        "numeric": (T.NumericType,),
        "string": (T.StringType,),
        "boolean": (T.BooleanType,),
        "date": (T.DateType, T.TimestampType, T.TimestampNTZType),
    }

    def has(f: T.StructField, names: Sequence[str]) -> bool:
        return any(isinstance(f.dataType, kinds[n]) for n in names)

    return df.select(*[col(f.name) for f in df.schema.fields if has(f, include) and not has(f, exclude)])


def rename_columns(df: DataFrame, mapping: Mapping[str, str] | Sequence[str]) -> DataFrame:
    """Rename by a name mapping, or by position from a list of new names."""
    if isinstance(mapping, Mapping):
        return df.withColumnsRenamed(dict(mapping))
    return df.toDF(*mapping)


def coerce_numeric(c: str) -> Column:
    """Text to double; anything unparseable (e.g. '?') becomes null."""
    return col(c).try_cast("double")


def nan_to_null(c: str) -> Column:
    """NaN means missing: turn it into SQL null."""
    return F.when(~F.isnan(col(c)), col(c))


def flag(predicate: Column) -> Column:
    """A predicate as 0/1, with a null comparison counted as 0."""
    return F.coalesce(predicate.cast("int"), F.lit(0))


def replace_values(c: str, mapping: Mapping, out_type: str = "string") -> Column:
    """Recode listed values; other values pass through unchanged."""
    expr = None
    for k, v in mapping.items():
        cond = col(c) == F.lit(k)
        expr = F.when(cond, F.lit(v)) if expr is None else expr.when(cond, F.lit(v))
    return (expr.otherwise(col(c)) if expr is not None else col(c)).cast(out_type)


def map_values(c: str, mapping: Mapping) -> Column:
    """Recode listed values; other values become null."""
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(m, col(c))


def extract_number(c: str) -> Column:
    """The first run of digits as an integer (null when there is none)."""
    return F.regexp_extract(col(c), r"(\d+)", 1).try_cast("int")


def split_key(c: str, sep: str, index: int, out_type: str = "bigint") -> Column:
    """One typed field of a composite key such as '2024_1101_1203'."""
    return F.get(F.split(col(c), sep), index).try_cast(out_type)


def contains_flag(c: str, needle: str) -> Column:
    """Case-sensitive substring test as 0/1."""
    return flag(col(c).contains(needle))


def ratio(num: Column, den: Column, default: float | None = 0.0) -> Column:
    """num / den, with ``default`` where the division is undefined."""
    q = F.try_divide(num, den)
    return q if default is None else F.coalesce(q, F.lit(default))


def format_percent(c: Column, digits: int = 2) -> Column:
    """A share as percent text with half-even rounding, e.g. 0.1234 -> '12.34%'."""
    return F.concat(F.bround(c * 100, digits).cast("string"), F.lit("%"))


def bucket_labels(c: str, bounds: Sequence[tuple], default: str) -> Column:
    """Threshold labels: ``bounds`` is a list of (upper_inclusive, label); null stays null."""
    expr = None
    for upper, label in bounds:
        cond = col(c) <= F.lit(upper)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.when(col(c).isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(F.lit(default)))


def argmax_label(scores: str, labels: Sequence[str]) -> Column:
    """Class name at the position of the first maximum of a score array."""
    pos = F.array_position(col(scores), F.array_max(col(scores))) - 1
    return F.get(F.array(*[F.lit(x) for x in labels]), pos.cast("int"))


def kmer_counts(df: DataFrame, id_col: str, text_col: str, k: int = 3) -> DataFrame:
    """Per row: counts of overlapping substrings of length k as a map; empty when the text is shorter than k.

    K-mers are exploded and counted with an aggregate, so long texts cost linear work.
    """
    n = F.length(col(text_col))
    starts = F.when(n >= k, F.sequence(F.lit(1), n - k + 1)).otherwise(F.array().cast("array<int>"))
    exploded = df.select(col(id_col).alias("_id"), F.explode_outer(F.transform(starts, lambda i: F.substr(col(text_col), i, F.lit(k)))).alias("kmer"))
    counts = exploded.where(F.col("kmer").isNotNull()).groupBy("_id", "kmer").agg(F.count(F.lit(1)).cast("int").alias("n"))
    maps = counts.groupBy("_id").agg(F.map_from_entries(F.collect_list(F.struct("kmer", "n"))).alias("kmers"))
    ids = df.select(col(id_col).alias("_id")).distinct()
    empty = F.create_map().cast("map<string,int>")
    return ids.join(maps, "_id", "left").select(F.col("_id").alias(id_col), F.coalesce("kmers", empty).alias("kmers"))


def union_mismatched(frames: Sequence[DataFrame]) -> DataFrame:
    """Append tables by column name; columns absent from a table are null there."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def schema_difference(a: DataFrame, b: DataFrame, names: tuple[str, str] = ("left", "right")) -> DataFrame:
    """Columns present in only one of two tables, with the side that has them."""
    left, right = set(a.columns), set(b.columns)
    rows = [(c, names[0]) for c in sorted(left - right)] + [(c, names[1]) for c in sorted(right - left)]
    return a.sparkSession.createDataFrame(rows, "column string, side string")


def transpose_summary(df: DataFrame, key: str, values: Sequence[str]) -> DataFrame:
    """Swap the axes of a small summary table: one row per value column, one column per key value."""
    long = df.unpivot([key], list(values), "metric", "value")
    keys = [r[0] for r in df.select(key).distinct().orderBy(key).collect()]
    return long.groupBy("metric").pivot(key, keys).agg(F.first("value"))


def two_way_counts(df: DataFrame, a: str, b: str) -> DataFrame:
    """Contingency counts of (a, b) in long form."""
    return df.groupBy(col(a), col(b)).agg(F.count(F.lit(1)).cast("long").alias("n"))


def group_distinct_list(df: DataFrame, key: str, value: str) -> DataFrame:
    """Sorted distinct values of ``value`` per key."""
    return df.groupBy(col(key)).agg(F.sort_array(F.collect_set(col(value))).alias(value))


def global_aggregates(df: DataFrame, c: str) -> DataFrame:
    """Whole-column minimum, maximum and mean in one pass."""
    return df.agg(F.min(col(c)).alias("min"), F.max(col(c)).alias("max"), F.avg(col(c)).alias("mean"))


def top_k_groups(df: DataFrame, key: str, value: str, k: int, agg: str = "max", ascending: bool = False) -> DataFrame:
    """The k groups with the largest (or smallest) aggregate, ties to the smaller key; a bounded top-k."""
    a = getattr(F, agg)(col(value)).alias(value)
    g = df.groupBy(col(key)).agg(a)
    order = F.col(value).asc() if ascending else F.col(value).desc()
    return g.orderBy(order, F.col(key).asc()).limit(k)


def value_counts(df: DataFrame, c: str) -> DataFrame:
    """Count and share of each non-null value (shares divide by the non-null total)."""
    counts = df.where(col(c).isNotNull()).groupBy(col(c)).agg(F.count(F.lit(1)).cast("long").alias("n"))
    total = F.sum("n").over(Window.partitionBy(F.lit(1)))
    return counts.withColumn("share", F.col("n") / total)


def group_size(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows per key."""
    return df.groupBy(*[col(k) for k in keys]).agg(F.count(F.lit(1)).cast("long").alias("n"))


def group_sum(df: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Sums of measures per key; null keys are dropped and an all-null sum is 0."""
    present = F.lit(True)
    for k in keys:
        present = present & col(k).isNotNull()
    kept = df.where(present)
    return kept.groupBy(*[col(k) for k in keys]).agg(*[F.coalesce(F.sum(col(m)), F.lit(0)).alias(m) for m in measures])


def sort_rows(df: DataFrame, by: Sequence[str], ascending: bool = True, tie: str | None = None) -> DataFrame:
    """Sort with missing values last, optionally breaking ties by a key column."""
    order = [col(c).asc_nulls_last() if ascending else col(c).desc_nulls_last() for c in by]
    if tie:
        order.append(col(tie).asc())
    return df.orderBy(*order)


def head_tail(df: DataFrame, key: str, n: int, tail: bool = False) -> DataFrame:
    """First (or last) n rows by a key: a bounded top-n."""
    return df.orderBy(col(key).desc() if tail else col(key).asc()).limit(n)


def target_correlation(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """Pearson r of each feature with the target over pairwise-complete rows, ranked by signed value."""
    y = col(target).cast("double")
    aggs = [F.try_divide(F.regr_sxy(y, col(f).cast("double")), F.sqrt(F.regr_sxx(y, col(f).cast("double")) * F.regr_syy(y, col(f).cast("double")))).alias(f"r{i}") for i, f in enumerate(features)]
    row = df.agg(*aggs).first()
    rows = sorted(((f, row[f"r{i}"]) for i, f in enumerate(features)), key=lambda r: (r[1] is None, -(r[1] or 0.0), r[0]))
    return df.sparkSession.createDataFrame([(f, r, i + 1) for i, (f, r) in enumerate(rows)], "feature string, r double, rank int")


def running_total(summary: DataFrame, order: str, value: str, out: str = "cumulative") -> DataFrame:
    """Running total of ``value`` along ``order`` on an already aggregated (small) table."""
    w = Window.orderBy(col(order)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return summary.withColumn(out, F.sum(col(value)).over(w))


def class_weight_column(label: str, weights: Mapping) -> Column:
    """A per-row training weight from the class label (classes not listed weigh 1)."""
    expr = None
    for k, v in weights.items():
        cond = col(label) == F.lit(k)
        expr = F.when(cond, F.lit(float(v))) if expr is None else expr.when(cond, F.lit(float(v)))
    return (expr.otherwise(F.lit(1.0)) if expr is not None else F.lit(1.0)).alias("weight")
