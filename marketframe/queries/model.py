"""Queries that prepare the direction model's inputs, and the tree jobs built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketframe.operators import drift
from marketframe.operators.labels import chronological_split as split_rows
from marketframe.operators.labels import class_weights as weigh_rows
from marketframe.operators.labels import direction_labels as label_rows
from marketframe.operators.labels import model_matrix as matrix_of
from marketframe.queries import tables
from marketframe.queries.sql_blocks import FEATURE_TABLE_SQL, FEATURES_SQL
from marketframe.schema import MODEL_INPUTS

KEY = ["ticker", "date"]


def direction_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overnight-direction label of every feature row with a gap."""
    return label_rows(tables.features(spark, data_dir, with_risk=False)).select(*KEY, "target")


LABELS_CTE = """
, labelled AS (
  SELECT ticker, date, CAST(CASE WHEN overnight_delta > 0 THEN 1 ELSE 0 END AS INTEGER) AS target
  FROM features WHERE overnight_delta IS NOT NULL
)"""

DIRECTION_LABELS_SQL = FEATURES_SQL + LABELS_CTE + "\nSELECT * FROM labelled"


def _clean(c: str) -> str:
    return f'CASE WHEN isfinite(CAST("{c}" AS DOUBLE)) THEN CAST("{c}" AS DOUBLE) ELSE 0.0 END'


def model_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 35 model inputs of every feature row as one array, missing values as 0."""
    return matrix_of(tables.features(spark, data_dir))


MODEL_MATRIX_SQL = FEATURE_TABLE_SQL + """
SELECT ticker, date, [""" + ", ".join(_clean(c) for c in MODEL_INPUTS) + """] AS features
FROM feature_table"""


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last quarter of each ticker's labelled rows as test, the rest as training."""
    return split_rows(label_rows(tables.features(spark, data_dir, with_risk=False))).select(*KEY, "split")


SPLIT_CTE = LABELS_CTE + """
, split_rows AS (
  SELECT *, CASE WHEN row_number() OVER (PARTITION BY ticker ORDER BY date)
                      > count(*) OVER (PARTITION BY ticker) - ceil(0.25 * count(*) OVER (PARTITION BY ticker))
                 THEN 'test' ELSE 'train' END AS split
  FROM labelled
)"""

CHRONOLOGICAL_SPLIT_SQL = FEATURES_SQL + SPLIT_CTE + "\nSELECT ticker, date, split FROM split_rows"


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weight of each training row."""
    labelled = split_rows(label_rows(tables.features(spark, data_dir, with_risk=False)))
    train = labelled.filter("split = 'train'")
    return weigh_rows(train).select(*KEY, "target", "weight")


CLASS_WEIGHTS_SQL = FEATURES_SQL + SPLIT_CTE + """
, train AS (SELECT * FROM split_rows WHERE split = 'train')
SELECT ticker, date, target,
  CAST(count(*) OVER (PARTITION BY ticker) AS DOUBLE)
    / (count(DISTINCT target) OVER (PARTITION BY ticker) * count(*) OVER (PARTITION BY ticker, target)) AS weight
FROM train"""


def correlated_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker, pairs of model inputs whose absolute Pearson correlation exceeds 0.9."""
    from marketframe.operators.correlation import correlated_features as correlated

    return correlated(tables.features(spark, data_dir))


def _finite(c: str) -> str:
    return f'CASE WHEN isfinite(CAST("{c}" AS DOUBLE)) THEN CAST("{c}" AS DOUBLE) END'


CORRELATED_FEATURES_SQL = FEATURE_TABLE_SQL + """
, long AS (
  SELECT ticker, date, pos, feature, v FROM (
    SELECT ticker, date, """ + ", ".join(f'{_finite(c)} AS "{c}"' for c in MODEL_INPUTS) + """ FROM feature_table)
  UNPIVOT INCLUDE NULLS (v FOR feature IN (""" + ", ".join(f'"{c}"' for c in MODEL_INPUTS) + """))
  JOIN (VALUES """ + ", ".join(f"({i}, '{c}')" for i, c in enumerate(MODEL_INPUTS)) + """) p(pos, name) ON p.name = feature
), pairs AS (
  SELECT a.ticker, a.pos AS i, b.pos AS j, a.feature AS feature_a, b.feature AS feature_b,
         regr_sxy(b.v, a.v) AS sxy, regr_sxx(b.v, a.v) AS sxx, regr_syy(b.v, a.v) AS syy
  FROM long a JOIN long b ON a.ticker = b.ticker AND a.date = b.date AND a.pos < b.pos
  GROUP BY a.ticker, a.pos, b.pos, a.feature, b.feature
)
SELECT ticker, feature_a, feature_b, sxy / sqrt(sxx * syy) AS correlation
FROM pairs WHERE sxx > 0 AND syy > 0 AND abs(sxy / sqrt(sxx * syy)) > 0.9"""


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which model inputs have moved away from what each ticker's model was trained on."""
    rows = split_rows(label_rows(tables.features(spark, data_dir)))
    return drift.feature_drift(matrix_of(rows, keep=("split",)))


FEATURE_DRIFT_SQL = FEATURE_TABLE_SQL + SPLIT_CTE.replace("FROM features", "FROM feature_table") + """,
long AS (
  SELECT ticker, date, feature, round(v, 9) AS v FROM (
    SELECT ticker, date, """ + ", ".join(f'{_clean(c)} AS "{c}"' for c in MODEL_INPUTS) + """ FROM feature_table)
  UNPIVOT (v FOR feature IN (""" + ", ".join(f'"{c}"' for c in MODEL_INPUTS) + """))),
counts AS (
  SELECT l.ticker, feature, v, count_if(split = 'train') AS train, count_if(split = 'test') AS test
  FROM long l JOIN split_rows s ON l.ticker = s.ticker AND l.date = s.date GROUP BY l.ticker, feature, v),
shares AS (
  SELECT *, sum(train) OVER w / sum(train) OVER a AS train_share, sum(test) OVER w / sum(test) OVER a AS test_share
  FROM counts WINDOW w AS (PARTITION BY ticker, feature ORDER BY v), a AS (PARTITION BY ticker, feature))
SELECT ticker, feature, max(abs(train_share - test_share)) AS drift, sum(v * train) / sum(train) AS train_mean,
       sum(v * test) / sum(test) AS test_mean
FROM shares GROUP BY ticker, feature HAVING sum(train) > 0 AND sum(test) > 0"""
