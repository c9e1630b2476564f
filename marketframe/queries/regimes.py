"""Queries and the clustering job over the feature table's regime inputs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.operators import density, lookups, regimes
from marketframe.queries import tables
from marketframe.queries.sql_blocks import FEATURES_SQL
from marketframe.schema import REGIME_INPUTS
from marketframe.session import work_dir
from marketframe.sources.storage import write_json_lines

Z_COLUMNS = [regimes.z_name(c) for c in REGIME_INPUTS]


def regime_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature columns the regime jobs read, computed once and checkpointed."""
    cols = ["ticker", "date", "open", "close", "overnight_delta", "day_of_week", "volume_spike", "abnormal",
            *REGIME_INPUTS]
    return tables.features(spark, data_dir, with_risk=False).select(*cols).checkpoint()


def _standardized(spark: SparkSession, data_dir: str):
    feats = regime_rows(spark, data_dir)
    stats = regimes.scaling(feats)
    return feats, stats, regimes.standardize(feats, stats)


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight regime inputs of every complete feature row, scaled by mean and population deviation."""
    return _standardized(spark, data_dir)[2]


COMPLETE_CTE = """
, complete_rows AS (
  SELECT * FROM features WHERE """ + " AND ".join(f'coalesce(isfinite("{c}"), false)' for c in REGIME_INPUTS) + """
), scale AS (
  SELECT """ + ", ".join(f'avg("{c}") AS "m_{c}", stddev_pop("{c}") AS "s_{c}"' for c in REGIME_INPUTS) + """
  FROM complete_rows
), standardized AS (
  SELECT r.ticker, r.date, """ + ", ".join(
    f'CASE WHEN s."s_{c}" = 0 THEN 0.0 ELSE (r."{c}" - s."m_{c}") / s."s_{c}" END AS "z_{c}"' for c in REGIME_INPUTS) + """
  FROM complete_rows r CROSS JOIN scale s
)"""

STANDARDIZE_FEATURES_SQL = FEATURES_SQL + COMPLETE_CTE + "\nSELECT * FROM standardized"


def kmeans_regimes(spark: SparkSession, data_dir: str, k: int = 4, n_init: int = 10) -> DataFrame:
    """Four k-means regimes over the standardised inputs; incomplete rows get -1."""
    feats, stats, z = _standardized(spark, data_dir)
    cents, _ = regimes.fit_kmeans(z, Z_COLUMNS, k=k, n_init=n_init)
    return regimes.label_rows(feats, stats, cents)


def dbscan_regimes(spark: SparkSession, data_dir: str, eps: float = 0.5, min_pts: int = 5) -> DataFrame:
    """Density regimes: exact DBSCAN over the standardised inputs of all tickers together.

    Every feature row is returned; rows with a missing or infinite input are noise (-1) and
    never core.  Clusters are numbered from 0 in the order of their first point.
    """
    feats, stats, z = _standardized(spark, data_dir)
    found = density.dbscan(spark, z, Z_COLUMNS, ["ticker", "date"], eps=eps, min_pts=min_pts)
    labelled = (feats.select("ticker", "date").join(found, ["ticker", "date"], "left")
                .select("ticker", "date",
                        F.coalesce("cluster", F.lit(density.NOISE)).alias("cluster"),
                        F.coalesce("is_core", F.lit(False)).alias("is_core")))
    return density.number_clusters(labelled).select("ticker", "date", "cluster", "is_core")


def dbscan_cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per density cluster, its first core and the number of its core and border rows."""
    return density.cluster_sizes(dbscan_regimes(spark, data_dir))


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two principal-component scores per complete row, with explained-variance ratios."""
    return regimes.pca(_standardized(spark, data_dir)[2], Z_COLUMNS)


def cluster_sweep(spark: SparkSession, data_dir: str, k_min: int = 2, k_max: int = 10, n_init: int = 3) -> DataFrame:
    """Inertia and silhouette for each k, and the elbow choice of k on every row."""
    feats, stats, z = _standardized(spark, data_dir)
    z = z.persist()
    rows = []
    for k in range(k_min, k_max + 1):
        cents, inertia = regimes.fit_kmeans(z, Z_COLUMNS, k=k, n_init=n_init)
        labelled = z.withColumn("cluster", regimes.nearest_centroid(cents, Z_COLUMNS))
        sil = regimes.silhouette(labelled, Z_COLUMNS).first()["silhouette"]
        rows.append((k, float(inertia), sil))
    z.unpersist()
    choice = regimes.elbow_choice({k: i for k, i, _ in rows})
    return spark.createDataFrame([(k, i, s, choice) for k, i, s in rows], regimes.SWEEP_SCHEMA)


def regime_clustering_run(spark: SparkSession, data_dir: str, k: int = 4, n_init: int = 10) -> DataFrame:
    """The clustering job: standardise, fit k-means regimes, label all rows, export the tables.

    Writes the labelled rows, profiles, names, separation ranking, statistics (also as JSON
    Lines), weekday and monthly mixes and the PCA projection under a run folder, and returns
    the labelled rows.
    """
    feats, stats, z = _standardized(spark, data_dir)
    cents, _ = regimes.fit_kmeans(z, Z_COLUMNS, k=k, n_init=n_init)
    root = work_dir(spark, "regime_clustering_run")
    labels = regimes.label_rows(feats, stats, cents)
    labels.write.mode("overwrite").parquet(os.path.join(root, "labels"))
    stored = spark.read.parquet(os.path.join(root, "labels"))
    labelled = feats.join(stored, ["ticker", "date"])
    profiles = regimes.regime_profiles(labelled)
    profiles.write.mode("overwrite").parquet(os.path.join(root, "profiles"))
    regimes.regime_names(profiles).write.mode("overwrite").parquet(os.path.join(root, "names"))
    regimes.regime_separation(profiles).write.mode("overwrite").parquet(os.path.join(root, "separation"))
    write_json_lines(regimes.regime_statistics(labelled), os.path.join(root, "statistics"))
    regimes.regime_weekday_mix(labelled).write.mode("overwrite").parquet(os.path.join(root, "weekday_mix"))
    regimes.regime_monthly_mix(labelled, k).write.mode("overwrite").parquet(os.path.join(root, "monthly_mix"))
    regimes.pca(z, Z_COLUMNS).write.mode("overwrite").parquet(os.path.join(root, "pca"))
    return stored


def similar_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten past days most like each ticker's newest complete day, and the gap that followed each."""
    return lookups.similar_days(tables.features(spark, data_dir, with_risk=False))


SIMILAR_DAYS_SQL = FEATURES_SQL + """
, followed AS (
  SELECT *, lead(overnight_delta_pct) OVER (PARTITION BY ticker ORDER BY date) AS next_gap_pct FROM features
), complete_rows AS (
  SELECT * FROM followed WHERE """ + " AND ".join(f'coalesce(isfinite("{c}"), false)' for c in REGIME_INPUTS) + """
), scale AS (
  SELECT ticker, max(date) AS newest, """ + ", ".join(f'stddev_pop("{c}") AS "s_{c}"' for c in REGIME_INPUTS) + """
  FROM complete_rows GROUP BY ticker
), distances AS (
  SELECT a.ticker, a.date, b.date AS similar_date, b.next_gap_pct, sqrt(""" + " + ".join(
    f'CASE WHEN "s_{c}" = 0 THEN 0 ELSE power((a."{c}" - b."{c}") / "s_{c}", 2) END' for c in REGIME_INPUTS) + """) AS distance
  FROM scale s JOIN complete_rows a ON a.ticker = s.ticker AND a.date = s.newest
  JOIN complete_rows b ON b.ticker = s.ticker AND b.date < s.newest
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY round(distance, 9), similar_date DESC) AS rank FROM distances)
SELECT ticker, CAST(rank AS INTEGER) AS rank, date, similar_date, distance, next_gap_pct FROM ranked WHERE rank <= 10"""
