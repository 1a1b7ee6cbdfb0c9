"""Principal components of an array column: fitted with MLlib's distributed covariance, applied natively.

The d x d covariance is accumulated over all rows on the executors (``RowMatrix`` inside
``ml.feature.PCA``); only d x k loadings and d eigenvalue shares reach the driver, so
the cost grows with rows but the driver state grows only with the vector width.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class Components:
    mean: np.ndarray  # column means, length d
    loadings: np.ndarray  # d x k, unit columns, largest-magnitude loading positive
    ratios: np.ndarray  # explained-variance ratio of every component (length d when fitted in full)


def fit_components(df: DataFrame, array_col: str, k: int) -> Components:
    """Top-``k`` principal axes of the sample covariance, sign-fixed, with variance ratios."""
    vec = df.select(array_to_vector(F.col(array_col)).alias("v"))
    mean = np.array(vec.select(Summarizer.mean(F.col("v")).alias("m")).first().m.toArray())
    model = PCA(k=k, inputCol="v", outputCol="p").fit(vec)
    pc = model.pc.toArray().copy()
    for j in range(pc.shape[1]):
        i = int(np.argmax(np.abs(pc[:, j])))
        if pc[i, j] < 0:
            pc[:, j] = -pc[:, j]
    return Components(mean=mean, loadings=pc, ratios=np.array(model.explainedVariance.toArray()))


def _lit_array(values) -> Column:
    return F.array(*[F.lit(float(x)) for x in values])


def centred(array_col: str, mean: np.ndarray) -> Column:
    """The vector minus the column means, as a native array expression."""
    return F.zip_with(F.col(array_col), _lit_array(mean), lambda a, m: a.cast("double") - m)


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def projections(array_col: str, comp: Components) -> list[Column]:
    """Scores of the centred vector on each fitted axis."""
    c = centred(array_col, comp.mean)
    return [dot(c, _lit_array(comp.loadings[:, j])) for j in range(comp.loadings.shape[1])]


def reconstruction_error(array_col: str, comp: Components) -> Column:
    """Mean squared difference between the centred vector and its projection on the fitted axes.

    The axes are orthonormal, so it is the squared length of the vector less that of its scores.
    """
    c = centred(array_col, comp.mean)
    left = dot(c, c) - sum(s * s for s in projections(array_col, comp))
    return F.greatest(left, F.lit(0.0)) / F.lit(float(comp.loadings.shape[0]))
