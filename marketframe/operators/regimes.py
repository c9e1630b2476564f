"""Market regimes: standardised inputs, k-means, assignment, silhouette, PCA and regime profiles.

All tickers are clustered together; the eight default inputs are ratios and percentages, so
their scales are comparable across tickers.  Model-sized results (means, deviations,
centroids, an 8x8 covariance) come back to the driver; rows never do.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe.functions.columns import is_finite
from marketframe.operators.stats import exact_median
from marketframe.schema import REGIME_INPUTS

UNASSIGNED = -1


def z_name(c: str) -> str:
    return f"z_{c}"


def complete(inputs=tuple(REGIME_INPUTS)) -> Column:
    """True when every input is present and finite."""
    cond = F.lit(True)
    for c in inputs:
        cond = cond & is_finite(c)
    return cond


def scaling(features: DataFrame, inputs=tuple(REGIME_INPUTS)) -> dict[str, tuple[float, float]]:
    """Mean and population deviation of each input over the complete rows (one small job)."""
    rows = features.filter(complete(inputs))
    aggs = []
    for c in inputs:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    stats = rows.agg(F.count(F.lit(1)).alias("n"), *aggs).first()
    if not inputs:
        raise ValueError("no clustering inputs given")
    if stats["n"] == 0:
        raise ValueError("no complete rows to standardise")
    return {c: (stats[f"m_{c}"], stats[f"s_{c}"]) for c in inputs}


def standardize(features: DataFrame, stats: dict[str, tuple[float, float]], keep=("ticker", "date")) -> DataFrame:
    """``z_<input> = (x - mean) / deviation`` on complete rows; a constant input gives 0."""
    rows = features.filter(complete(tuple(stats)))
    cols = []
    for c, (m, s) in stats.items():
        z = F.lit(0.0) if not s else (F.col(c) - F.lit(m)) / F.lit(s)
        cols.append(z.alias(z_name(c)))
    return rows.select(*keep, *cols)


def nearest_centroid(centroids, cols) -> Column:
    """Id of the nearest centroid in Euclidean distance; ties go to the smaller id.

    A centroid's id is its place in the list, where an absent cluster is ``None``.
    """
    ids = [i for i, cen in enumerate(centroids) if cen is not None]
    dists = []
    for cen in (centroids[i] for i in ids):
        d = F.lit(0.0)
        for c, v in zip(cols, cen):
            d = d + (F.col(c) - F.lit(float(v))) * (F.col(c) - F.lit(float(v)))
        dists.append(d)
    best = F.least(*dists) if len(dists) > 1 else dists[0]
    out = F.lit(ids[-1])
    for i in range(len(dists) - 2, -1, -1):
        out = F.when(dists[i] == best, F.lit(ids[i])).otherwise(out)
    return out.cast("int")


def centroids_of(df: DataFrame, cols, k: int, label: str = "cluster") -> list[list[float] | None]:
    """Per-cluster means by cluster id, ``None`` for an absent cluster (small job; k rows)."""
    rows = df.filter(F.col(label) >= 0).groupBy(label).agg(*[F.avg(c).alias(c) for c in cols]).collect()
    by_id = {r[label]: [r[c] for c in cols] for r in rows}
    return [by_id.get(i) for i in range(k)]


def inertia_of(df: DataFrame, centroids, cols, label: str = "cluster") -> float:
    """Sum of squared distances of rows to their cluster's centroid."""
    expr = F.lit(0.0)
    for i, cen in enumerate(centroids):
        if cen is None:
            continue
        d = F.lit(0.0)
        for c, v in zip(cols, cen):
            d = d + (F.col(c) - F.lit(float(v))) * (F.col(c) - F.lit(float(v)))
        expr = F.when(F.col(label) == i, d).otherwise(expr)
    return df.agg(F.sum(expr)).first()[0] or 0.0


def fit_kmeans(standardized: DataFrame, cols, k: int = 4, n_init: int = 10, seed: int = 42,
               max_iter: int = 300, tol: float = 1e-4,
               parallel_starts: int = 4) -> tuple[list[list[float]], float]:
    """Best-of-``n_init`` k-means on the standardised columns; returns centroids and inertia.

    Each start is an MLlib fit (k-means|| initialisation, distributed Lloyd iterations); up to
    ``parallel_starts`` of them run as concurrent Spark jobs.  The best start is then refined with exact Lloyd steps as DataFrame aggregates until no row
    changes cluster, so every row ends nearest to the mean of its own cluster.
    """
    vec = VectorAssembler(inputCols=list(cols), outputCol="__v").transform(standardized.select(*cols))
    vec = vec.select("__v").persist()

    def start(i):
        model = KMeans(k=k, seed=seed + i, maxIter=max_iter, tol=tol, featuresCol="__v").fit(vec)
        return model.summary.trainingCost, [list(map(float, c)) for c in model.clusterCenters()]

    with ThreadPoolExecutor(max_workers=min(parallel_starts, n_init)) as pool:
        fits = list(pool.map(start, range(n_init)))
    vec.unpersist()
    cents = min(fits, key=lambda f: f[0])[1]
    data = standardized.select(*cols).persist()
    labels = data.withColumn("cluster", nearest_centroid(cents, cols))
    while True:  # every step lowers the inertia, so the steps end
        # A cluster that has lost all its rows keeps its centroid and can win rows again.
        new = [mean or old for mean, old in zip(centroids_of(labels, cols, k), cents)]
        relabel = labels.withColumn("__new", nearest_centroid(new, cols))
        changed = relabel.filter(F.col("__new") != F.col("cluster")).limit(1).count()
        cents = new
        labels = data.withColumn("cluster", nearest_centroid(cents, cols))
        if changed == 0:
            break
    inertia = inertia_of(labels, cents, cols)
    data.unpersist()
    return cents, inertia


def label_rows(features: DataFrame, stats, centroids, keep=("ticker", "date")) -> DataFrame:
    """``cluster`` for every feature row: its nearest centroid, or -1 when incomplete."""
    cols = list(stats)
    z = {}
    for c, (m, s) in stats.items():
        z[z_name(c)] = F.lit(0.0) if not s else (F.col(c) - F.lit(m)) / F.lit(s)
    scaled = features.withColumns(z)
    label = F.when(complete(tuple(cols)), nearest_centroid(centroids, [z_name(c) for c in cols])).otherwise(
        F.lit(UNASSIGNED))
    return scaled.select(*keep, label.cast("int").alias("cluster"))


def _distances(x: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Squared Euclidean distances of the rows of ``x`` to ``points``."""
    d2 = (x * x).sum(axis=1)[:, None] + (points * points).sum(axis=1)[None, :] - 2.0 * x @ points.T
    return np.maximum(d2, 0.0)


def summary_points(points: DataFrame, cols, label: str, per_cluster: int, seed: int) -> DataFrame:
    """Every cluster as at most ``per_cluster`` weighted points that together stand for all its rows.

    Anchors are drawn from the cluster's rows, every row joins its nearest anchor, and each group
    becomes one point: its row count ``n``, mean and mean squared distance from that mean
    (``spread``).  A cluster with no more rows than anchors is stated exactly, row by row.
    """
    d, spark = len(cols), points.sparkSession
    sizes = {r[label]: r["count"] for r in points.groupBy(label).count().collect()}
    drawn = points.sampleBy(label, {c: min(1.0, 1.5 * per_cluster / n) for c, n in sizes.items()}, seed)
    place = F.row_number().over(Window.partitionBy(label).orderBy(F.xxhash64(*cols)))
    drawn = drawn.select(label, *cols).withColumn("__place", place).filter(F.col("__place") <= per_cluster).toPandas()
    anchors = spark.sparkContext.broadcast({c: g[list(cols)].to_numpy(float) for c, g in drawn.groupby(label)})

    def group(batches):
        import pandas as pd

        sums = {c: np.zeros((len(a), d + 2)) for c, a in anchors.value.items()}
        for pdf in batches:
            for c, g in pdf.groupby(label):
                x, a = g[list(cols)].to_numpy(float), anchors.value[c]
                for i in range(0, len(x), 512):
                    part = x[i:i + 512]
                    near = _distances(part, a).argmin(axis=1)
                    off = part - a[near]  # offsets from the anchor keep the sums exact for lone rows
                    np.add.at(sums[c], near, np.column_stack([np.ones(len(part)), (off * off).sum(axis=1), off]))
        for c, s in sums.items():
            used = np.flatnonzero(s[:, 0])
            if not len(used):
                continue
            yield pd.DataFrame({"c": c, "anchor": used, "sums": list(s[used])})

    parts = points.select(label, *cols).mapInPandas(group, "c int, anchor int, sums array<double>")
    totals = parts.groupBy("c", "anchor").agg(F.array(*[F.sum(F.get("sums", F.lit(i))) for i in range(d + 2)]).alias("sums"))
    rows = []
    for r in totals.collect():
        n, squares, shift = r["sums"][0], r["sums"][1], np.array(r["sums"][2:]) / r["sums"][0]
        mean = anchors.value[r["c"]][r["anchor"]] + shift
        rows.append((r["c"], n, max(squares / n - float(shift @ shift), 0.0), [float(v) for v in mean]))
    return spark.createDataFrame(rows, "c int, n double, spread double, mean array<double>")


def silhouette(points: DataFrame, cols, label: str = "cluster", summary: int = 4000, seed: int = 7) -> DataFrame:
    """Mean silhouette over rows with ``label >= 0``, and the number of such rows.

    Every row is scored against all rows of every cluster, stated as at most ``summary`` weighted
    points per cluster (:func:`summary_points`), so the work grows with the rows and not with
    their square.  The mean distance to a group of rows around ``m`` with spread ``v`` in ``d``
    columns is taken as ``sqrt(|x - m|^2 + v * (1 - 1/d))``, which is exact for a lone row.  A row
    alone in its cluster scores 0.
    """
    spark, d = points.sparkSession, len(cols)
    pts = points.filter(F.col(label) >= 0).select(F.col(label).cast("int").alias("__c"), *cols)
    table = summary_points(pts, cols, "__c", summary, seed).toPandas()
    if table.empty:
        return spark.createDataFrame([(None, 0)], "silhouette double, n_rows bigint")
    groups = {c: (g["n"].to_numpy(), g["spread"].to_numpy() * (1 - 1 / d), np.array(g["mean"].tolist()))
              for c, g in table.groupby("c")}
    shared = spark.sparkContext.broadcast(groups)

    def score(batches):
        import pandas as pd

        for pdf in batches:
            x, own = pdf[list(cols)].to_numpy(float), pdf["__c"].to_numpy()
            out = [_silhouettes(x[i:i + 256], own[i:i + 256], shared.value) for i in range(0, len(x), 256)]
            yield pd.DataFrame({"s": np.concatenate(out) if out else np.empty(0)})

    scored = pts.mapInPandas(score, "s double")
    return scored.agg(F.avg("s").alias("silhouette"), F.count(F.lit(1)).alias("n_rows"))


def _silhouettes(x: np.ndarray, own: np.ndarray, groups: dict) -> np.ndarray:
    inside, outside = np.zeros(len(x)), np.full(len(x), np.inf)
    lone = np.zeros(len(x), dtype=bool)
    for c, (n, spread, means) in groups.items():
        total, size, mine = np.sqrt(_distances(x, means) + spread) @ n, n.sum(), own == c
        inside[mine] = total[mine] / max(size - 1, 1)
        lone |= mine & (size == 1)
        outside[~mine] = np.minimum(outside[~mine], total[~mine] / size)
    if len(groups) == 1:
        return np.zeros(len(x))
    widest = np.maximum(inside, outside)
    return np.where(lone | (widest == 0), 0.0, (outside - inside) / np.where(widest == 0, 1.0, widest))


def pca(standardized: DataFrame, cols, n_components: int = 2, keep=("ticker", "date")) -> DataFrame:
    """Principal-component scores of standardised rows, with explained-variance ratios.

    The covariance (one aggregate of pairwise sums) is decomposed on the driver; each
    component is signed so that its largest-magnitude loading is positive, and the scores are
    column expressions.
    """
    cols = list(cols)
    aggs = [F.count(F.lit(1)).alias("n")] + [F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)]
    for i, a in enumerate(cols):
        for j in range(i, len(cols)):
            aggs.append(F.avg(F.col(a) * F.col(cols[j])).alias(f"p{i}_{j}"))
    r = standardized.agg(*aggs).first()
    mean = np.array([r[f"m{i}"] for i in range(len(cols))])
    cov = np.empty((len(cols), len(cols)))
    for i in range(len(cols)):
        for j in range(i, len(cols)):
            cov[i, j] = cov[j, i] = r[f"p{i}_{j}"] - mean[i] * mean[j]
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    total = vals.sum()
    out = {}
    for k in range(n_components):
        v = vecs[:, k]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        expr = F.lit(0.0)
        for c, w in zip(cols, v):
            expr = expr + F.col(c) * F.lit(float(w))
        out[f"pc{k + 1}"] = expr
    ratios = [float(vals[k] / total) if total > 0 else 0.0 for k in range(n_components)]
    for k in range(n_components):
        out[f"explained_{k + 1}"] = F.lit(ratios[k])
    out["cumulative"] = F.lit(float(sum(ratios)))
    return standardized.select(*keep, *[e.alias(n) for n, e in out.items()])


def regime_profiles(labelled: DataFrame, inputs=tuple(REGIME_INPUTS)) -> DataFrame:
    """Per assigned cluster: size, share of assigned rows and mean of each input."""
    assigned = labelled.filter(F.col("cluster") >= 0)
    prof = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("count"),
                                           *[F.avg(c).alias(f"mean_{c}") for c in inputs])
    share = F.col("count") / F.sum("count").over(Window.partitionBy())
    return prof.select("cluster", "count", share.alias("proportion"), *[f"mean_{c}" for c in inputs])


# Regime names, tested in this order on the cluster's mean gap percent g, volume ratio v and RSI r.
REGIME_NAMES = [
    ("High Volume Spike with Significant Overnight Change", "v > 1 and abs(g) > 2"),
    ("Low Volatility, Stable Trading Day", "abs(g) < 0.5 and v < 1.2"),
    ("Momentum Up", "g > 1 and r > 70"),
    ("Momentum Down", "g < -1 and r < 30"),
    ("Overbought Conditions", "r > 70"),
    ("Oversold Conditions", "r < 30"),
]
DEFAULT_REGIME_NAME = "Standard Trading Day"


def regime_names(profiles: DataFrame) -> DataFrame:
    """A descriptive name per profiled cluster; the first matching rule wins."""
    g, v, r = F.col("mean_overnight_delta_pct"), F.col("mean_volume_ratio"), F.col("mean_rsi")
    rules = [
        (v > 1) & (F.abs(g) > 2), (F.abs(g) < 0.5) & (v < 1.2), (g > 1) & (r > 70),
        (g < -1) & (r < 30), r > 70, r < 30,
    ]
    name = F.lit(DEFAULT_REGIME_NAME)
    for (label, _), cond in reversed(list(zip(REGIME_NAMES, rules))):
        name = F.when(F.coalesce(cond, F.lit(False)), F.lit(label)).otherwise(name)
    return profiles.select("cluster", name.alias("regime_name"))


def regime_separation(profiles: DataFrame, inputs=tuple(REGIME_INPUTS)) -> DataFrame:
    """Inputs ranked by the population variance of their cluster means over their mean size."""
    long = profiles.select("cluster", *[F.col(f"mean_{c}").alias(c) for c in inputs]).unpivot(
        ["cluster"], list(inputs), "feature", "m")
    out = long.groupBy("feature").agg(F.var_pop("m").alias("variance_across_clusters"),
                                      F.avg(F.abs("m")).alias("__abs"))
    out = out.withColumn("importance", F.col("variance_across_clusters") / (F.col("__abs") + F.lit(1e-10)))
    rank = F.row_number().over(Window.partitionBy().orderBy(F.col("importance").desc(), F.col("feature")))
    return out.select("feature", "variance_across_clusters", "importance", rank.cast("int").alias("rank"))


def regime_statistics(labelled: DataFrame) -> DataFrame:
    """Per cluster, unassigned rows included: size, share, gap, volume, RSI and abnormal figures.

    Needs ``cluster``, ``overnight_delta_pct``, ``volume_ratio``, ``volume_spike``, ``rsi`` and
    ``abnormal``.  The median is exact and computed without gathering a cluster in one task.
    """
    base = labelled.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("size"),
        F.avg("overnight_delta_pct").alias("overnight_delta_mean"),
        F.stddev_samp("overnight_delta_pct").alias("overnight_delta_std"),
        F.avg("volume_ratio").alias("volume_mean"),
        F.count_if(F.col("volume_spike")).alias("volume_spikes"),
        F.avg("rsi").alias("rsi_mean"),
        F.count_if(F.col("rsi") < 30).alias("rsi_oversold"),
        F.count_if(F.col("rsi") > 70).alias("rsi_overbought"),
        (F.avg(F.col("abnormal").cast("double")) * 100.0).alias("abnormal_rate"),
    )
    med = exact_median(labelled, "cluster", "overnight_delta_pct", "overnight_delta_median")
    out = base.join(med, "cluster", "left")
    pct = F.col("size") / F.sum("size").over(Window.partitionBy()) * 100.0
    return out.select("cluster", "size", pct.alias("percent"), "overnight_delta_mean", "overnight_delta_median",
                      "overnight_delta_std", "volume_mean", "volume_spikes",
                      F.col("volume_mean").alias("volume_ratio_mean"), "rsi_mean", "rsi_oversold",
                      "rsi_overbought", "abnormal_rate")


def regime_weekday_mix(labelled: DataFrame) -> DataFrame:
    """Percent of each assigned cluster's rows on each weekday; weekend rows only in the total."""
    assigned = labelled.filter(F.col("cluster") >= 0)
    counts = assigned.groupBy("cluster", "day_of_week").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("cluster"))
    out = counts.withColumn("percent", F.col("n") / total * 100.0)
    return out.filter(F.col("day_of_week").between(0, 4)).select("cluster", "day_of_week", "percent")


def regime_monthly_mix(labelled: DataFrame, k: int = 4) -> DataFrame:
    """Each cluster's share of the assigned rows of every calendar month, 0 where absent."""
    assigned = labelled.filter(F.col("cluster") >= 0).withColumn("month", F.trunc("date", "month"))
    wide = assigned.groupBy("month").agg(F.count(F.lit(1)).alias("__n"),
                                         *[F.count_if(F.col("cluster") == c).alias(f"__c{c}") for c in range(k)])
    cells = F.array(*[F.struct(F.lit(c).cast("int").alias("cluster"),
                               (F.col(f"__c{c}") / F.col("__n")).alias("share")) for c in range(k)])
    return wide.select("month", F.inline(cells))


def elbow_choice(inertias: dict[int, float]) -> int | None:
    """First k maximising ``(I[k+1] - I[k]) / (I[k+2] - I[k+1])``; needs at least three k."""
    ks = sorted(inertias)
    best, best_k = None, None
    for k in ks:
        if k + 2 not in inertias or k + 1 not in inertias:
            continue
        den = inertias[k + 2] - inertias[k + 1]
        if den == 0:
            continue
        ratio = (inertias[k + 1] - inertias[k]) / den
        if best is None or ratio > best:
            best, best_k = ratio, k
    return best_k


SWEEP_SCHEMA = T.StructType([
    T.StructField("k", T.IntegerType()), T.StructField("inertia", T.DoubleType()),
    T.StructField("silhouette", T.DoubleType()), T.StructField("optimal_k", T.IntegerType()),
])
