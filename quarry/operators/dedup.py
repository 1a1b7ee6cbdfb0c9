"""Whole-row and keyed de-duplication, and duplicate counting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """One copy of each whole row; null equals null (hash aggregate with map-side combine)."""
    return df.dropDuplicates()


def one_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key for tables whose rows equal in ``keys`` are identical copies."""
    return df.dropDuplicates(list(keys))


def pick_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], count_as: str | None = None) -> DataFrame:
    """The first row of each key under ``order`` (ascending struct order), as one aggregate.

    ``min_by`` over a struct key is a partial aggregate, so a hot key is reduced on the map
    side before the shuffle instead of being sorted whole in one task.
    """
    payload = [c for c in df.columns if c not in keys]
    sort_key = F.struct(*[o.alias(f"k{i}") for i, o in enumerate(order)])
    aggs = [F.min_by(F.struct(*payload), sort_key).alias("_row")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [*keys, *[F.col(f"_row.{c}").alias(c) for c in payload]]
    if count_as:
        cols.append(F.col(count_as))
    return out.select(*cols)


def duplicate_groups(df: DataFrame) -> DataFrame:
    """Groups of equal rows (null equals null) with their size ``n``; texts of over 64 characters appear as their SHA-256."""
    short = lambda c: F.when(F.length(c) > 64, F.sha2(c, 256)).otherwise(F.col(c))
    keys = [short(f.name).alias(f.name) if f.dataType.typeName() == "string" else F.col(f.name) for f in df.schema]
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def duplicate_summary(df: DataFrame) -> DataFrame:
    """rows, distinct_rows and surplus copies of a table, in one pass over the groups."""
    return duplicate_groups(df).agg(
        F.sum("n").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_rows"),
    ).select(
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        "distinct_rows",
        (F.coalesce("rows", F.lit(0)) - F.col("distinct_rows")).cast("long").alias("surplus"),
    )
