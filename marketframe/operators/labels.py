"""Direction labels, the model matrix, the chronological split and balanced class weights."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.columns import series_window, whole_series, zero_if_missing
from marketframe.schema import MODEL_INPUTS


def direction_labels(features: DataFrame, horizon: int = 0, keep_unlabelled: bool = False) -> DataFrame:
    """``target = 1`` when the overnight gap is positive, else 0.

    ``horizon=0`` labels a row with the gap before its own open (the features use that day's
    close); ``horizon=1`` labels it with the next night's gap, the trade the strategy makes.
    Rows without a gap are dropped for training, or kept as 0 with ``keep_unlabelled=True``
    (the evaluation convention).
    """
    gap = F.col("overnight_delta") if horizon == 0 else F.lead("overnight_delta", horizon).over(series_window())
    out = features.withColumn("__gap", gap)
    if keep_unlabelled:
        out = out.withColumn("target", F.when(F.col("__gap") > 0, 1).otherwise(0))
    else:
        out = out.filter(F.col("__gap").isNotNull()).withColumn("target", (F.col("__gap") > 0).cast("int"))
    return out.drop("__gap")


def model_matrix(features: DataFrame, inputs=tuple(MODEL_INPUTS), keep: tuple = ()) -> DataFrame:
    """``features``: the model inputs as one array of doubles in fixed order.

    Booleans become 1 or 0, and NULL, NaN and infinite values become 0, warm-up rows included.  The
    check is one function over the array: written out for every input, it would make the generated
    code too long for the JVM to compile.
    """
    vec = F.transform(F.array(*[F.col(c).cast("double") for c in inputs]), zero_if_missing)
    return features.select("ticker", "date", *keep, vec.alias("features"))


def chronological_split(labelled: DataFrame, test_size: float = 0.25) -> DataFrame:
    """``split``: the last ``ceil(test_size * n)`` rows of each ticker by date are 'test'."""
    n = F.count(F.lit(1)).over(whole_series())
    rn = F.row_number().over(series_window())
    n_test = F.ceil(n * F.lit(float(test_size)))
    return labelled.withColumn("split", F.when(rn > n - n_test, F.lit("test")).otherwise(F.lit("train")))


def class_weights(train: DataFrame, keys=("ticker",), label: str = "target") -> DataFrame:
    """``weight = n / (classes present * rows in the row's class)`` within each model's rows."""
    group = Window.partitionBy(*keys)
    by_class = Window.partitionBy(*keys, label)
    n = F.count(F.lit(1)).over(group)
    classes = F.size(F.collect_set(label).over(group))
    n_class = F.count(F.lit(1)).over(by_class)
    return train.withColumn("weight", n / (classes * n_class))


def balanced_weights(label: np.ndarray) -> np.ndarray:
    """The weights of :func:`class_weights` for the rows of one model."""
    _, place, counts = np.unique(label, return_inverse=True, return_counts=True)
    return (len(label) / (len(counts) * counts))[place]
