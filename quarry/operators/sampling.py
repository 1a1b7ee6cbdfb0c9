"""Seeded, partitioning-independent row order: shuffles, exact-size splits, stratified splits, folds.

Row randomness is the first 8 hex digits of md5(seed ':' key), so it depends only on the
row's key and the seed, never on how the data is partitioned. Global ranks are computed
without an unpartitioned window: rows are bucketed by the high bits of their hash, bucket
sizes are totalled (a table of at most groups x buckets rows), offsets are broadcast, and
ranks are numbered inside each bucket in parallel.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NULL_MARK = "\u0000"


def row_key(columns: Sequence[str]) -> Column:
    """A text identity of a row's values, with a marker for null so null equals null."""
    return F.concat_ws("\u001f", *[F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(NULL_MARK)) for c in columns])


def seeded_digest(key: Column, seed: int) -> Column:
    """Hex md5 of ``seed:key``."""
    return F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))


def seeded_hash(key: Column, seed: int) -> Column:
    """Unsigned 32-bit pseudo-random number of ``key`` and ``seed``."""
    return F.conv(F.substring(seeded_digest(key, seed), 1, 8), 16, 10).cast("long")


def hash_rank(
    df: DataFrame, key: Column, seed: int, groups: Sequence[str] = (), bucket_bits: int | None = None, rank_col: str = "rank"
) -> DataFrame:
    """0-based rank of each row within ``groups`` in seeded pseudo-random order.

    Also adds ``_group_n``, the size of the row's group. The order is by (hash, digest),
    which depends on the key and seed only; the bucket count only spreads the work.
    """
    g = list(groups)
    h = seeded_hash(key, seed)
    d = seeded_digest(key, seed)
    if bucket_bits is None:
        # Around 60k rows per bucket once inputs are large: 16 buckets when small, at most 2**18.
        n = df.count()
        bucket_bits = int(min(18, max(4, math.ceil(math.log2(max(1.0, n / 1_000_000))) + 4)))
    bucket = F.shiftright(h, 32 - bucket_bits)
    t = df.withColumn("_h", h).withColumn("_d", d).withColumn("_b", bucket)
    sizes = t.groupBy(*g, "_b").agg(F.count(F.lit(1)).alias("_bn"))
    ow = Window.partitionBy(*g).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tw = Window.partitionBy(*g)
    offsets = sizes.select(
        *g, "_b",
        (F.sum("_bn").over(ow) - F.col("_bn")).alias("_off"),
        F.sum("_bn").over(tw).alias("_group_n"),
    )
    # groups x 2**bucket_bits rows: bounded by the group count, not by the data.
    # Null is a group like any other, so the join has to match it.
    offsets = offsets.select(*[F.col(c).alias(f"_o{n}") for n, c in enumerate([*g, "_b"])], "_off", "_group_n")
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_o{n}")) for n, c in enumerate([*g, "_b"])])
    t = t.join(F.broadcast(offsets), same).drop(*[f"_o{n}" for n in range(len(g) + 1)])
    rw = Window.partitionBy(*g, "_b").orderBy("_h", "_d")
    return t.withColumn(rank_col, (F.col("_off") + F.row_number().over(rw) - 1).cast("long")).drop("_h", "_d", "_b", "_off")


def holdout_count(n: Column, fraction: float) -> Column:
    """round(fraction x n) with halves rounded up."""
    return F.floor(n * F.lit(fraction) + F.lit(0.5)).cast("long")


def exact_split(df: DataFrame, key: Column, fraction: float = 0.2, seed: int = 42, groups: Sequence[str] = ()) -> DataFrame:
    """Adds ``split``: exactly round(fraction x n) rows of each group are 'test', the rest 'train'."""
    r = hash_rank(df, key, seed, groups)
    return r.withColumn(
        "split", F.when(F.col("rank") < holdout_count(F.col("_group_n"), fraction), "test").otherwise("train")
    ).drop("rank", "_group_n")


def assign_folds(df: DataFrame, key: Column, k: int = 5, seed: int = 42, groups: Sequence[str] = ()) -> DataFrame:
    """Adds ``fold`` in 0..k-1; within each group fold sizes differ by at most one."""
    r = hash_rank(df, key, seed, groups)
    return r.withColumn("fold", (F.col("rank") % k).cast("int")).drop("rank", "_group_n")


def seeded_order(df: DataFrame, key: Column, seed: int = 42) -> DataFrame:
    """Adds ``row_number`` 0..N-1, a permutation chosen by the seeded hash of ``key``."""
    return hash_rank(df, key, seed, rank_col="row_number").drop("_group_n")


def hash_fraction_split(df: DataFrame, key: Column, fraction: float, seed: int = 42) -> DataFrame:
    """Adds ``split`` by hash threshold (no shuffle); sizes are only expected, not exact."""
    cut = int(math.floor(fraction * 2**32))
    return df.withColumn("split", F.when(seeded_hash(key, seed) < cut, "test").otherwise("train"))


def hash_sql(key_sql: str, seed: int) -> str:
    """The seeded 32-bit hash as a DuckDB expression."""
    return f"('0x' || substr(md5('{seed}:' || ({key_sql})), 1, 8))::BIGINT"


def row_key_sql(columns: Sequence[str]) -> str:
    """The row identity text as a DuckDB expression (same bytes as :func:`row_key`)."""
    parts = ", ".join(f"coalesce(CAST(\"{c}\" AS VARCHAR), chr(0))" for c in columns)
    return f"concat_ws(chr(31), {parts})"
