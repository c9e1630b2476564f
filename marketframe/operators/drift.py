"""How far each model input has moved since the ticker's model was trained."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.functions.columns import rounded
from marketframe.schema import MODEL_INPUTS


def largest_difference(a: np.ndarray, b: np.ndarray) -> float:
    """Largest distance between the shares of ``a`` and of ``b`` that are at most x, over all x."""
    a, b = np.sort(a), np.sort(b)
    values = np.concatenate([a, b])
    shares = [np.searchsorted(side, values, side="right") / len(side) for side in (a, b)]
    return float(np.abs(shares[0] - shares[1]).max())


def feature_drift(rows: DataFrame, inputs=tuple(MODEL_INPUTS)) -> DataFrame:
    """Per ticker and input, the drift between 'train' and 'test' rows and the mean of either side.

    ``rows`` have ``ticker``, ``split`` and the ``features`` array of ``inputs``.  Values are compared
    after rounding to 9 decimals.  A ticker that lacks either side has no rows.  A ticker's series is
    bounded by the trading calendar, so one task can sort its inputs.
    """
    names = list(inputs)

    def compare(days: pd.DataFrame) -> pd.DataFrame:
        sides = [days.loc[days["split"] == side, "features"] for side in ("train", "test")]
        if min(map(len, sides)) == 0:
            return pd.DataFrame(columns=["ticker", "feature", "drift", "train_mean", "test_mean"])
        train, test = (np.stack(side.to_list()) for side in sides)
        return pd.DataFrame({"ticker": days["ticker"].iloc[0], "feature": names,
                             "drift": [largest_difference(train[:, i], test[:, i]) for i in range(len(names))],
                             "train_mean": train.mean(axis=0), "test_mean": test.mean(axis=0)})

    return rows.select("ticker", "split", F.transform("features", rounded).alias("features")).groupBy("ticker").applyInPandas(
        compare, "ticker string, feature string, drift double, train_mean double, test_mean double")
