"""Highly correlated model inputs per ticker."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe.functions.columns import is_finite
from marketframe.schema import MODEL_INPUTS


# Below this share of the sum of squares, a deviation is computed from the pair's own rows.
CANCELLED = 1e-6


def pair_correlations(x: np.ndarray) -> np.ndarray:
    """Pearson correlation of each two columns over the rows where neither is NaN; NaN where one is constant there."""
    present = ~np.isnan(x)
    rows = present.astype(float)
    mean = np.where(present, x, 0.0).sum(axis=0) / np.maximum(rows.sum(axis=0), 1.0)
    z = np.where(present, x - mean, 0.0)
    n = np.maximum(rows.T @ rows, 1.0)
    total, squares = z.T @ rows, (z * z).T @ rows  # of the first column, over the rows of both
    deviation = squares - total * total / n
    unsure = deviation <= CANCELLED * squares
    with np.errstate(divide="ignore", invalid="ignore"):
        r = (z.T @ z - total * total.T / n) / np.sqrt(deviation * deviation.T)
    for i, j in np.argwhere(np.triu(unsure | unsure.T, 1)):
        a, b = x[present[:, i] & present[:, j]][:, [i, j]].T
        if not len(a) or a.min() == a.max() or b.min() == b.max():
            r[i, j] = np.nan
        else:
            a, b = a - a.mean(), b - b.mean()
            r[i, j] = a @ b / np.sqrt((a @ a) * (b @ b))
    return r


def correlated_features(features: DataFrame, inputs=tuple(MODEL_INPUTS), threshold: float = 0.9,
                        key: str = "ticker") -> DataFrame:
    """Input pairs whose absolute Pearson correlation exceeds ``threshold``, per ticker.

    Each pair uses the rows where both values are present and finite (booleans count as 1/0).
    A ticker's rows are bounded by the trading calendar and already lie together, so all its pairs come
    from a few products of one matrix.  A column that is constant over the pair's rows has no
    correlation and gives no pair.
    """
    inputs = list(inputs)
    vals = features.select(F.col(key), *[F.when(is_finite(F.col(c).cast("double")), F.col(c).cast("double")).alias(f"v{i}")
                                         for i, c in enumerate(inputs)])

    def correlate(group: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        r = pair_correlations(np.column_stack([rows.column(f"v{i}").to_numpy() for i in range(len(inputs))]))
        first, second = np.nonzero(np.triu(np.abs(r) > threshold, 1))
        return pa.table({key: pa.array([group[0].as_py()] * len(first), group[0].type), "feature_a": pa.array([inputs[i] for i in first], pa.string()),
                         "feature_b": pa.array([inputs[j] for j in second], pa.string()), "correlation": r[first, second]})

    schema = T.StructType([vals.schema[key]]).add("feature_a", "string").add("feature_b", "string").add("correlation", "double")
    return vals.groupBy(key).applyInArrow(correlate, schema)
