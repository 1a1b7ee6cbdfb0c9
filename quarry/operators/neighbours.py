"""Filling missing attributes from the nearest rows that have them.

Rows with equal attributes have equal neighbours, so the search compares distinct attribute
patterns with their counts instead of rows. Ages in whole years and category values allow a
limited number of patterns, however many rows there are.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.encode import code_column, sorted_levels
from quarry.session import checkpoint

#: Incomplete patterns sent to the tasks at once; more are searched in further blocks.
BLOCK = 50_000
#: Distances held at once in a task.
DISTANCES = 1 << 21


def distances(a: np.ndarray, b: np.ndarray, n_numeric: int) -> np.ndarray:
    """Squared distance of every row of ``a`` to every row of ``b`` over shared attributes, scaled up to all.

    NaN is missing; rows that share no attribute are infinitely far. The first ``n_numeric``
    columns are subtracted one by one; the others hold whole numbers, for which products are exact.
    """
    has_a, has_b = (~np.isnan(a)).astype(float), (~np.isnan(b)).astype(float)
    code_a, code_b = np.nan_to_num(a[:, n_numeric:]), np.nan_to_num(b[:, n_numeric:])
    total = code_a**2 @ has_b[:, n_numeric:].T + has_a[:, n_numeric:] @ (code_b**2).T - 2 * code_a @ code_b.T
    for j in range(n_numeric):
        total += np.nan_to_num((a[:, j, None] - b[None, :, j]) ** 2)
    shared = has_a @ has_b.T
    return np.where(shared > 0, total * a.shape[1] / np.maximum(shared, 1), np.inf)


def _nearest(seekers: np.ndarray, first: int, donors: np.ndarray, counts: np.ndarray, n_numeric: int, k: int) -> Iterator[pa.RecordBatch]:
    """Per seeker and missing attribute the rows and value totals at each of the nearest distances."""
    step = max(1, DISTANCES // max(1, len(donors)))
    for at in range(0, len(seekers), step):
        part = seekers[at : at + step]
        away = distances(part, donors, n_numeric)
        for j in range(seekers.shape[1]):
            rows, given = np.flatnonzero(np.isnan(part[:, j])), np.flatnonzero(~np.isnan(donors[:, j]))
            if not len(rows) or not len(given):
                continue
            d = away[np.ix_(rows, given)]
            edge = np.partition(d, k - 1, axis=1)[:, k - 1] if len(given) > k else np.full(len(rows), np.inf)
            r, c = np.nonzero((d <= edge[:, None]) & np.isfinite(d))
            keys, same = np.unique(np.stack([r, d[r, c]], axis=1), axis=0, return_inverse=True)
            same = same.ravel()
            n = counts[given[c]]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(first + at + rows[keys[:, 0].astype(int)]), pa.array(np.full(len(keys), j)), pa.array(keys[:, 1]),
                    pa.array(np.bincount(same, n, len(keys))), pa.array(np.bincount(same, n * donors[given[c], j], len(keys))),
                ],
                names=["seeker", "attribute", "distance", "n", "total"],
            )


def neighbour_fill(df: DataFrame, numeric: Sequence[str], text: Sequence[str], k: int = 5) -> DataFrame:
    """Missing attributes take the mean of the ``k`` nearest rows that have them, ties with the last included.

    Text values count as their position among the column's sorted values; their mean is
    rounded, halves to even, and turned back. Only given values count. An attribute that no
    comparable row has takes the mean of all rows that have it; one that no row has stays
    null. NaN is missing. The result is that of a search over all rows: each task keeps the
    ``k`` nearest distances of a pattern, and merging them leaves the nearest overall.
    """
    columns = [*numeric, *text]
    levels = {c: sorted_levels(df, c) for c in text}
    values = [F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")) for c in numeric]
    values += [code_column(c, levels[c]).cast("double") if levels[c] else F.lit(None).cast("double") for c in text]
    coded = df.withColumn("_pattern", F.array(*[F.coalesce(v, F.lit(float("nan"))) for v in values]))
    patterns = checkpoint(coded.groupBy("_pattern").agg(F.count(F.lit(1)).cast("double").alias("n")))
    missing = patterns.where(F.exists("_pattern", F.isnan)).select("_pattern")

    def search(block: list, first: int) -> DataFrame:
        sent = df.sparkSession.sparkContext.broadcast(np.array(block))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                if b.num_rows:
                    donors = np.asarray(b.column("_pattern").flatten()).reshape(b.num_rows, -1)
                    yield from _nearest(sent.value, first, donors, np.asarray(b.column("n")), len(numeric), k)

        return patterns.mapInArrow(run, "seeker long, attribute long, distance double, n double, total double")

    source, parts, names, first = missing.toLocalIterator(), [], [], 0
    while block := [r[0] for r in islice(source, BLOCK)]:
        parts.append(search(block, first))
        names.append(df.sparkSession.createDataFrame(pa.table({"_pattern": block, "seeker": np.arange(first, first + len(block))})))
        first += len(block)
    if not parts:
        return df
    found = reduce(DataFrame.unionAll, parts).groupBy("seeker", "attribute", "distance").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    nearer = F.sum("n").over(Window.partitionBy("seeker", "attribute").orderBy("distance").rowsBetween(Window.unboundedPreceding, -1))
    near = found.withColumn("nearer", nearer).where(F.coalesce("nearer", F.lit(0.0)) < k)
    mean = lambda j: F.sum(F.when(F.col("attribute") == j, F.col("total"))) / F.sum(F.when(F.col("attribute") == j, F.col("n")))
    fills = near.groupBy("seeker").agg(*[mean(j).alias(f"_fill{j}") for j in range(len(columns))])
    given = lambda j: F.when(~F.isnan(F.col("_pattern")[j]), F.col("n"))
    overall = patterns.agg(*[(F.sum(given(j) * F.col("_pattern")[j]) / F.sum(given(j))) for j in range(len(columns))]).first()
    filled = coded.join(reduce(DataFrame.unionAll, names).join(fills, "seeker", "left"), "_pattern", "left")
    for j, c in enumerate(columns):
        fill = F.coalesce(f"_fill{j}", F.lit(overall[j]).cast("double"))
        if c in levels:
            if not levels[c]:
                continue
            fill = F.element_at(F.array(*[F.lit(v) for v in levels[c]]), F.rint(fill).cast("int") + 1)
        filled = filled.withColumn(c, F.when(F.isnan(F.col("_pattern")[j]), fill).otherwise(F.col(c)))
    return filled.select(*df.columns)
