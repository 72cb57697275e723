"""Bounded samples of labelled documents for fitting a classifier."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``text``, ``label`` (0 or 1) and ``fold`` (0 to 2) of at most ``most`` labelled documents, chosen by a hash of their id.

    Rows with a null id or label are left out.
    """
    order = F.xxhash64(id_column, F.lit(label))
    chosen = labels.where(F.col(id_column).isNotNull() & F.col(label).isNotNull()).select(id_column, F.col(label).cast("int").alias("label"), F.pmod(order, F.lit(3)).alias("fold"))
    chosen = chosen.orderBy(order, id_column).limit(most)
    return docs.select(id_column, F.col(text).alias("text")).join(F.broadcast(chosen), id_column).drop(id_column)


def fit_logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 1.0, steps: int = 30) -> np.ndarray:
    """Weights of a logistic regression, the constant first, by Newton's method; without both classes only the constant counts."""
    x = np.column_stack([np.ones(len(labels)), features])
    ridge = np.diag([1e-3, *[penalty] * (x.shape[1] - 1)])
    weights = np.zeros(x.shape[1])
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    weights[0] = np.log(share / (1 - share))
    if len(np.unique(labels)) < 2:
        return weights
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (labels - p) - ridge @ weights
        weights = weights + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, slope)
    return weights
