"""Ordered differences, shares within groups and running totals."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint


def group_diff(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    cols: Sequence[str],
    prefix: str = "new_",
    null_first_when_missing: Sequence[str] = (),
) -> DataFrame:
    """Turn cumulative columns into increments along ``order`` within each key.

    The first row of a key gets 0 (or null for columns in ``null_first_when_missing`` whose
    value is missing); a missing value on either side gives null; negatives (corrections)
    are kept and gaps in ``order`` are not filled. The window is partitioned by the series
    key, so each series is sorted inside one task and series run in parallel.
    """
    w = Window.partitionBy(*keys).orderBy(order)
    is_first = F.row_number().over(w) == 1
    out = df
    for c in cols:
        first: Column = F.when(F.col(c).isNotNull(), F.lit(0)) if c in null_first_when_missing else F.lit(0)
        out = out.withColumn(f"{prefix}{c}", F.when(is_first, first).otherwise(F.col(c) - F.lag(c).over(w)))
    return out


def share_within_group(df: DataFrame, group: Sequence[str], count_col: str = "n", share_col: str = "share") -> DataFrame:
    """Each row's ``count_col`` divided by its group's total, on an already aggregated table."""
    totals = df.groupBy(*group).agg(F.sum(count_col).alias("_total"))
    return df.join(totals, list(group)).withColumn(share_col, F.col(count_col) / F.col("_total")).drop("_total")


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, split_by: str, buckets: int = 64, rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, with their rank, without sorting whole groups.

    Each group is first cut into ``buckets`` sub-groups by a hash of ``split_by``; the top
    ``k`` of a group is always inside the top ``k`` of its sub-groups, so only
    groups x buckets x k candidates reach the final ranking window.
    """
    sub = F.pmod(F.xxhash64(F.col(split_by)), F.lit(buckets))
    inner = Window.partitionBy(*group, sub).orderBy(*order)
    candidates = df.withColumn("_r", F.row_number().over(inner)).where(F.col("_r") <= k).drop("_r")
    outer = Window.partitionBy(*group).orderBy(*order)
    return candidates.withColumn(rank_col, F.row_number().over(outer).cast("int")).where(F.col(rank_col) <= k)


def rank_in_ranges(df: DataFrame, group: Sequence[str], order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Each row's place in its group under ``order``, from 1, without sorting a group in one task.

    Rows are dealt into value ranges. The row count of each range and group (a table of at most
    partitions x groups rows) says how many rows come before it, and places are numbered inside the ranges.
    ``df`` should be stored or checkpointed: it is read more than once.
    """
    ranged = df.repartitionByRange(*[F.col(g) for g in group], *order).withColumn("_range", F.spark_partition_id())
    ranged = checkpoint(ranged)
    before = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    keys = [*group, "_range"]
    offsets = ranged.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).select(
        *[F.col(c).alias(f"_k{n}") for n, c in enumerate(keys)], F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")
    )
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_k{n}")) for n, c in enumerate(keys)])
    placed = ranged.withColumn("_place", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).join(offsets, same)
    rank = (F.col("_before") + F.col("_place")).cast("int")
    return placed.withColumn(rank_col, rank).drop("_place", "_before", "_range", *[f"_k{n}" for n in range(len(keys))])
