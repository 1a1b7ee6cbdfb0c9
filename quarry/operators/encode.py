"""Fitted encoders and scalers: sorted codes, one-hot flags, dummies, min-max and standard scaling.

Each is fitted on training rows (statistics or level lists, which are small) and applied
to any rows as a plain projection.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sorted_levels(df: DataFrame, col: str) -> list[str]:
    """Distinct non-null values of a categorical column in binary order (bounded by its cardinality)."""
    rows = df.where(F.col(col).isNotNull()).select(F.col(col).cast("string").alias("v")).distinct().orderBy("v").collect()
    return [r.v for r in rows]


def code_column(col: str, levels: Sequence[str]) -> Column:
    """Zero-based position of the value in ``levels``; null for null or unseen values."""
    if not levels:
        return F.lit(None).cast("int")
    m = F.create_map(*[x for i, v in enumerate(levels) for x in (F.lit(v), F.lit(i))])
    return F.try_element_at(m, F.col(col).cast("string")).cast("int")


def safe_name(value: str) -> str:
    """Column-name form of a level: spaces and '/' become '_'."""
    return re.sub(r"[ /]", "_", value)


def flag_columns(col: str, levels: Sequence[str], prefix: str, drop_first: bool) -> list[Column]:
    """One 0/1 flag per level (optionally without the first); null and unseen values give all zeros."""
    use = list(levels)[1:] if drop_first else list(levels)
    return [
        F.coalesce((F.col(col) == F.lit(v)).cast("int"), F.lit(0)).alias(f"{prefix}{safe_name(v)}")
        for v in use
    ]


def minmax_columns(df: DataFrame, cols: Sequence[str], suffix: str = "_scaled", fit: DataFrame | None = None) -> list[Column]:
    """(x - min) / (max - min) with statistics from ``fit`` (default ``df``); 0 when max equals min; not clipped."""
    src = fit if fit is not None else df
    s = src.agg(*[F.min(c).alias(f"mn{i}") for i, c in enumerate(cols)], *[F.max(c).alias(f"mx{i}") for i, c in enumerate(cols)]).first()
    out = []
    for i, c in enumerate(cols):
        lo, hi = s[f"mn{i}"], s[f"mx{i}"]
        if lo is None or hi == lo:
            out.append(F.when(F.col(c).isNotNull(), F.lit(0.0)).alias(f"{c}{suffix}"))
        else:
            out.append(((F.col(c) - F.lit(float(lo))) / F.lit(float(hi - lo))).alias(f"{c}{suffix}"))
    return out


def standard_columns(fit: DataFrame, cols: Sequence[str], suffix: str = "_z") -> list[Column]:
    """(x - mean) / population std from ``fit`` rows; 0 when that std is 0."""
    s = fit.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)], *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(cols)]).first()
    out = []
    for i, c in enumerate(cols):
        mu, sd = s[f"m{i}"], s[f"s{i}"]
        if sd is None or sd == 0:
            out.append(F.when(F.col(c).isNotNull(), F.lit(0.0)).alias(f"{c}{suffix}"))
        else:
            out.append(((F.col(c) - F.lit(float(mu))) / F.lit(float(sd))).alias(f"{c}{suffix}"))
    return out


def mode_values(df: DataFrame, cols: Sequence[str]) -> dict[str, object]:
    """Most frequent non-null value of each column, null where it has none; ties go to the smallest.

    All columns are counted in one pass, whose shuffle carries one row per distinct value and task.
    """
    names = [f"c{i}" for i in range(len(cols))]
    plain = df.select(*[F.col(f"`{c}`").alias(n) for c, n in zip(cols, names)])
    counts = plain.groupingSets([[n] for n in names], *names).agg(
        F.count(F.lit(1)).alias("rows"), *[F.grouping(n).alias(f"{n}_left_out") for n in names])
    own = lambda n: (F.col(f"{n}_left_out") == 0) & F.col(n).isNotNull()
    row = counts.agg(*[F.min_by(n, F.when(own(n), F.struct(-F.col("rows"), F.col(n)))).alias(n) for n in names]).first()
    return {c: row[n] for c, n in zip(cols, names)}


def mode_value(df: DataFrame, col: str):
    """Most frequent non-null value of one column; ties go to the smallest."""
    return mode_values(df, [col])[col]
