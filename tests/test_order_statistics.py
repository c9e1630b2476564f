"""Ranks and medians against NumPy, with one value in a third of the rows and one giant cluster."""

import numpy as np
import pandas as pd

from marketframe.operators.density import number_clusters
from marketframe.operators.stats import exact_median, running_total


def test_median_with_a_frequent_value_and_odd_rows(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame({"g": rng.choice([0, 0, 0, 0, 1, 2], 9000), "v": rng.normal(size=9000).round(2)})
    pdf.loc[rng.random(len(pdf)) < 0.35, "v"] = 0.0
    rows = [*pdf.itertuples(index=False, name=None), (0, None), (1, float("nan")), (3, 1.0), (3, 4.0), (4, None), (5, 7.0)]
    found = exact_median(spark.createDataFrame([(int(g), v) for g, v in rows], "g int, v double"), "g", "v").collect()
    expected = pdf.groupby("g")["v"].median().to_dict() | {3: 2.5, 5: 7.0}
    assert {r["g"]: r["median"] for r in found} == expected


def test_median_of_no_rows(spark):
    found = exact_median(spark.createDataFrame([], "g int, v double"), "g", "v")
    assert found.columns == ["g", "median"] and found.count() == 0


def test_running_total_counts_all_earlier_rows(spark):
    rng = np.random.default_rng(4)
    keys, values = rng.permutation(5000), rng.integers(0, 9, 5000)
    df = spark.createDataFrame(pd.DataFrame({"k": keys, "n": values}))
    found = running_total(df, ["k"], "n").toPandas().sort_values("k")
    assert (found["before"].to_numpy() == np.append(0, np.cumsum(found["n"].to_numpy())[:-1])).all()


def test_clusters_are_numbered_in_order_and_noise_stays(spark):
    ids = [70] * 3000 + [5, 5, 1 << 40, -1, -1]
    found = number_clusters(spark.createDataFrame([(i,) for i in ids], "cluster long")).groupBy("cluster").count().collect()
    assert {r["cluster"]: r["count"] for r in found} == {0: 2, 1: 3000, 2: 1, -1: 2}
