"""K-means regimes and PCA checked against NumPy computations on the collected rows."""

import numpy as np
import pytest

from marketframe.operators.regimes import centroids_of, nearest_centroid, silhouette
from marketframe.queries import regimes as rq

Z = rq.Z_COLUMNS


@pytest.fixture(scope="module")
def standardized(spark, sf001):
    return np.array(rq.standardize_features(spark, sf001).select(*Z).collect(), dtype=float)


def _lloyd(x, k, rng, iters=300):
    # Plain k-means++ seeding and Lloyd steps, as a reference for the best inertia.
    c = [x[rng.integers(len(x))]]
    for _ in range(1, k):
        d = np.min(((x[:, None, :] - np.array(c)[None]) ** 2).sum(-1), axis=1)
        c.append(x[rng.choice(len(x), p=d / d.sum())])
    c = np.array(c)
    for _ in range(iters):
        lab = ((x[:, None, :] - c[None]) ** 2).sum(-1).argmin(1)
        new = np.array([x[lab == j].mean(0) if (lab == j).any() else c[j] for j in range(k)])
        if np.allclose(new, c):
            break
        c = new
    return ((x - c[lab]) ** 2).sum()


def test_kmeans_regimes_fixed_point_and_inertia(spark, sf001, standardized):
    labels = rq.kmeans_regimes(spark, sf001)
    z = rq.standardize_features(spark, sf001)
    rows = z.join(labels, ["ticker", "date"]).select(*Z, "cluster").collect()
    x = np.array([[r[c] for c in Z] for r in rows])
    lab = np.array([r["cluster"] for r in rows])
    assert set(lab) == {0, 1, 2, 3}
    cents = np.array([x[lab == j].mean(0) for j in range(4)])
    d = ((x[:, None, :] - cents[None]) ** 2).sum(-1)
    own = d[np.arange(len(x)), lab]
    assert np.all(own <= d.min(1) + 1e-9)
    inertia = own.sum()
    rng = np.random.default_rng(0)
    ref = min(_lloyd(standardized, 4, rng) for _ in range(10))
    assert inertia <= ref * 1.02
    n_all = labels.count()
    assert labels.filter("cluster = -1").count() == n_all - len(x)


def test_pca_matches_numpy(spark, sf001, standardized):
    out = rq.pca_projection(spark, sf001)
    x = standardized
    cov = np.cov(x.T, bias=True)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    first = out.select("explained_1", "explained_2", "cumulative").first()
    assert first["explained_1"] == pytest.approx(vals[0] / vals.sum(), rel=1e-9)
    assert first["explained_2"] == pytest.approx(vals[1] / vals.sum(), rel=1e-9)
    assert first["cumulative"] == pytest.approx((vals[0] + vals[1]) / vals.sum(), rel=1e-9)
    for k in range(2):
        if vecs[np.argmax(np.abs(vecs[:, k])), k] < 0:
            vecs[:, k] = -vecs[:, k]
    z = rq.standardize_features(spark, sf001)
    got = np.array(z.join(out, ["ticker", "date"]).select(*Z, "pc1", "pc2").collect(), dtype=float)
    proj = got[:, :8] @ vecs[:, :2]
    assert np.allclose(got[:, 8:], proj, atol=1e-9)


def test_an_absent_cluster_keeps_the_other_ids(spark):
    points = spark.createDataFrame([(0.0, 0), (5.0, 2), (9.0, 3)], "x double, cluster int")
    found = points.withColumn("near", nearest_centroid(centroids_of(points, ["x"], 4), ["x"]))
    assert found.filter("near != cluster").count() == 0


def test_silhouette_over_more_rows_than_summary_points(spark):
    rng = np.random.default_rng(3)
    own = rng.integers(0, 3, 3000)
    x = rng.normal(size=(3000, 4)) + own[:, None] * np.array([1.5, 0.5, 0.0, 0.0])
    d = np.sqrt(((x[:, None, :] - x[None]) ** 2).sum(-1))
    means = np.column_stack([d[:, own == c].sum(1) / ((own == c).sum() - (own == c)) for c in range(3)])
    inside = means[np.arange(len(x)), own]
    means[np.arange(len(x)), own] = np.inf
    exact = ((means.min(1) - inside) / np.maximum(means.min(1), inside)).mean()
    points = spark.createDataFrame([(*map(float, r), int(c)) for r, c in zip(x, own)], "a double, b double, c double, "
                                                                                      "d double, cluster int")
    for summary in (100, 5000):
        got = silhouette(points, ["a", "b", "c", "d"], summary=summary).first()
        assert got["n_rows"] == 3000
        assert got["silhouette"] == pytest.approx(exact, abs=0.01 if summary == 100 else 1e-7)
