"""Model-input queries agree with their reference SQL."""

import numpy as np
import pytest

from marketframe.queries import model as q
from tests.oracle import assert_matches

CASES = [
    ("direction_labels", q.direction_labels, q.DIRECTION_LABELS_SQL),
    ("model_matrix", q.model_matrix, q.MODEL_MATRIX_SQL),
    ("chronological_split", q.chronological_split, q.CHRONOLOGICAL_SPLIT_SQL),
    ("class_weights", q.class_weights, q.CLASS_WEIGHTS_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_model_query_matches_sql(spark, sf001, name, query, sql):
    assert_matches(query(spark, sf001), sql, sf001, key=["ticker", "date"])


def test_standardize_features(spark, sf001):
    from marketframe.queries import regimes as rq
    assert_matches(rq.standardize_features(spark, sf001), rq.STANDARDIZE_FEATURES_SQL, sf001, key=["ticker", "date"])


def test_correlated_features(spark, sf001):
    assert_matches(q.correlated_features(spark, sf001), q.CORRELATED_FEATURES_SQL, sf001,
                   key=["ticker", "feature_a", "feature_b"], rel=1e-7)


def test_constant_and_duplicate_columns(spark):
    from marketframe.operators.correlation import correlated_features
    # Made-up rows: a constant column, an exact copy, and a NULL in one input.
    rows = [("T", float(i), 5.0, float(i), None if i == 3 else float(i % 3)) for i in range(10)]
    df = spark.createDataFrame(rows, "ticker string, a double, c double, a_copy double, z double")
    got = {(r.feature_a, r.feature_b): r.correlation for r in correlated_features(df, ["a", "c", "a_copy", "z"]).collect()}
    assert list(got) == [("a", "a_copy")] and abs(got[("a", "a_copy")] - 1.0) < 1e-12


def test_correlation_of_every_pair_uses_its_own_rows():
    from marketframe.operators.correlation import pair_correlations

    # Made-up columns: gaps, a large offset, a flag that is set only where the first column is missing, and a constant.
    draw = np.random.default_rng(3)
    x = draw.normal(size=(400, 5)) * [1, 1e-4, 1, 1, 0] + [0, 1e4, 0, 0, 0.1]
    x[:50, 0] = np.nan
    x[:, 2] = x[:, 1] * 3 + draw.normal(size=400) * 1e-5
    x[:, 3] = np.arange(400) < 50
    got = pair_correlations(x)
    both = ~np.isnan(x[:, 0])
    assert abs(got[0, 1] - np.corrcoef(x[both, 0], x[both, 1])[0, 1]) < 1e-9
    assert abs(got[1, 2] - np.corrcoef(x[:, 1], x[:, 2])[0, 1]) < 1e-9
    assert np.isnan(got[0, 3]) and np.isnan(got[:4, 4]).all()


def test_correlation_makes_no_row_per_pair(spark, sf001):
    assert "Generate" not in q.correlated_features(spark, sf001)._jdf.queryExecution().toString()
