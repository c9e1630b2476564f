"""Per-ticker training and cross-validation on planted rules."""

import datetime as dt
from pathlib import Path

import numpy as np

from marketframe.plans import training


def _planted(spark):
    """Made-up rows: gaps follow the sign of ``a`` for UP and its opposite for DOWN; ONE has a single bar."""
    rng = np.random.default_rng(8)
    rows = [("ONE", dt.date(2024, 1, 1), 1.0, 0.0, None)]
    for ticker, sign in (("UP", 1), ("DOWN", -1)):
        for day in range(200):
            a = float(rng.choice([-1, 1]) * rng.uniform(0.5, 1))
            rows.append((ticker, dt.date(2024, 1, 1) + dt.timedelta(day), a, float(rng.normal()), sign * a))
    return spark.createDataFrame(rows, "ticker string, date date, a double, b double, overnight_delta double")


def test_each_ticker_learns_its_own_rule_and_short_ones_are_reported(spark):
    _, report, rows = training.train_by_ticker(_planted(spark), ["a", "b"])
    found = {r["ticker"]: tuple(r)[1:] for r in report.collect()}
    assert found == {"UP": ("trained", 1, 2, 1.0, 1.0), "DOWN": ("trained", 1, 2, 1.0, 1.0),
                     "ONE": ("skipped", None, None, None, None)}
    assert rows.filter("split = 'test'").count() == 100


def test_cross_validation_scores_rows_left_out_of_the_fit(spark):
    features = _planted(spark)
    found = {r["ticker"]: (r["cv_mean"], r["cv_std"]) for r in training.cross_validate(features, ["a", "b"]).collect()}
    assert found == {"UP": (1.0, 0.0), "DOWN": (1.0, 0.0)}
    # The noise column says nothing about rows that a tree has not seen.
    blind = {r["ticker"]: r["cv_mean"] for r in training.cross_validate(features, ["b"]).collect()}
    assert all(0.3 < mean < 0.7 for mean in blind.values()) and len(blind) == 2


def test_training_stores_trees_and_no_model_rows(spark):
    # Made-up rows: 20 noise inputs, of which 2,000 rows take 320,000 bytes.
    rng, names = np.random.default_rng(3), [f"x{i}" for i in range(20)]
    rows = [("AA", dt.date(2015, 1, 1) + dt.timedelta(day), *rng.normal(size=21).tolist()) for day in range(2000)]
    features = spark.createDataFrame(rows, "ticker string, date date, overnight_delta double, " + ", ".join(f"{n} double" for n in names))

    def stored():
        return sum(f.stat().st_size for f in Path(spark.conf.get("spark.checkpoint.dir")).rglob("part-*"))

    before = stored()
    nodes, report, _ = training.train_by_ticker(features, names)
    assert [r["status"] for r in report.collect()] == ["trained"] and nodes.count() > 10
    assert stored() - before < 100_000
