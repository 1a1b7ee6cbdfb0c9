"""Table profiles: per-column types and null counts, distinct values, string summaries, numeric summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.stats import grouped_quantiles


def _missing(field: T.StructField) -> Column:
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def column_nulls(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: Spark SQL type, table rows, non-null and null counts (NaN counts as null).

    All columns are profiled in a single aggregate pass over the table.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count_if(_missing(f)).alias(f"_n{i}") for i, f in enumerate(fields)]
    wide = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"_n{i}").alias("nulls"),
        )
        for i, f in enumerate(fields)
    ]
    return wide.select(F.col("_rows").alias("rows"), F.explode(F.array(*entries)).alias("e")).select(
        F.lit(table_name).alias("table_name"),
        F.col("e.column_name").alias("column_name"),
        F.col("e.data_type").alias("data_type"),
        F.col("rows").cast("long").alias("rows"),
        (F.col("rows") - F.col("e.nulls")).cast("long").alias("non_null"),
        F.col("e.nulls").cast("long").alias("nulls"),
    )


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per (column, value) with its row count; null is its own value.

    The columns are stacked into (column, value) pairs and counted in one aggregate.
    """
    stacked = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").cast("string").alias("value")) for c in columns])).alias("s")
    ).select("s.column", "s.value")
    return stacked.groupBy("column", "value").agg(F.count(F.lit(1)).cast("long").alias("n"))


def string_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, exact distinct count, most frequent value (ties to the smallest) and its frequency per column."""
    counts = distinct_values(df, columns).where(F.col("value").isNotNull())
    per_col = counts.groupBy("column").agg(
        F.sum("n").cast("long").alias("count"),
        F.count(F.lit(1)).cast("long").alias("distinct"),
        F.min_by(F.struct("value", "n"), F.struct(-F.col("n"), F.col("value"))).alias("top"),
    )
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    out = names.join(per_col, "column", "left")
    return out.select(
        "column",
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
        F.coalesce("distinct", F.lit(0)).cast("long").alias("distinct"),
        F.col("top.value").alias("top"),
        F.coalesce(F.col("top.n"), F.lit(0)).cast("long").alias("freq"),
    )


def numeric_summary(df: DataFrame, columns: Sequence[str], exact: bool = True) -> DataFrame:
    """describe()-style rows: count, mean, sample std, min, 25/50/75% (linear interpolation), max.

    ``exact=False`` reads the percentiles off one sketch per column, which saves two passes over the table.
    """
    stacked = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").cast("double").alias("v")) for c in columns])).alias("s")
    ).select("s.column", "s.v")
    v = F.col("v")
    quartiles = [0.25, 0.5, 0.75]
    sketch = [] if exact else [F.percentile_approx(v, quartiles, 100_000).alias("q")]
    out = stacked.groupBy("column").agg(
        F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"), F.min(v).alias("min"), F.max(v).alias("max"), *sketch)
    if exact:
        out = out.join(grouped_quantiles(stacked, "column", "v", quartiles).select("column", "q"), "column", "left")
    return out.select("column", "count", "mean", "std", "min", *[F.col("q")[i].alias(f"p{p * 100:.0f}") for i, p in enumerate(quartiles)], "max")
