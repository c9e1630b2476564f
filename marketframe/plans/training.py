"""Direction-model jobs: train a tree per ticker, cross-validate, store, reload and score.

Every ticker's tree is fitted and tested where the ticker's feature rows are computed
(:func:`marketframe.operators.trees.fit_nodes`), so no model rows are stored; cross-validation fits
the five fold trees of a ticker in the same way.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe.operators import trees
from marketframe.operators.labels import balanced_weights, chronological_split, class_weights, direction_labels, model_matrix
from marketframe.operators.strategy import THRESHOLD, high_confidence
from marketframe.schema import BASE_MODEL_INPUTS, MODEL_INPUTS, NODE_SCHEMA
from marketframe.sources.storage import read_by_ticker, write_by_ticker

TREE_PARAMS = {"criterion": "gini", "max_depth": trees.MAX_DEPTH, "min_samples_leaf": trees.MIN_LEAF,
               "min_samples_split": trees.MIN_SPLIT, "class_weight": "balanced", "test_size": 0.25,
               "cv_folds": 5, "confidence_threshold": THRESHOLD}

REPORT_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("depth", T.IntegerType()), T.StructField("n_leaves", T.IntegerType()),
    T.StructField("train_accuracy", T.DoubleType()), T.StructField("test_accuracy", T.DoubleType()),
])

METADATA_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()), T.StructField("features", T.ArrayType(T.StringType())),
    T.StructField("target", T.StringType()), T.StructField("threshold", T.DoubleType()),
    T.StructField("params", T.StringType()), T.StructField("trained_at", T.TimestampType()),
    T.StructField("depth", T.IntegerType()), T.StructField("n_leaves", T.IntegerType()),
    T.StructField("train_accuracy", T.DoubleType()), T.StructField("test_accuracy", T.DoubleType()),
    T.StructField("cv_mean", T.DoubleType()), T.StructField("cv_std", T.DoubleType()),
])

POOLED_NODE_SCHEMA = ("node int, depth int, left_child int, right_child int, feature string, threshold double, "
                      "row_count bigint, probability_up double")


def inputs_for(with_risk: bool) -> list[str]:
    return list(MODEL_INPUTS if with_risk else BASE_MODEL_INPUTS)


def training_rows(features: DataFrame, inputs, test_size: float = 0.25) -> DataFrame:
    """Labelled rows with the model vector and the chronological ``split``."""
    labelled = chronological_split(direction_labels(features), test_size)
    return model_matrix(labelled, inputs, keep=("target", "split"))


def eligible(rows: DataFrame, keys=("ticker",), min_rows: int = trees.MIN_SPLIT) -> DataFrame:
    """The rows of model keys with at least ``min_rows`` training rows and both classes among them."""
    key, trained = Window.partitionBy(*keys), F.when(F.col("split") == "train", F.col("target"))
    stats = {"__n": F.count(trained).over(key), "__low": F.min(trained).over(key), "__high": F.max(trained).over(key)}
    return rows.withColumns(stats).filter((F.col("__n") >= min_rows) & (F.col("__low") < F.col("__high"))).drop(*stats)


def train_by_ticker(features: DataFrame, inputs=tuple(MODEL_INPUTS), test_size: float = 0.25, **tree_settings):
    """Fit every eligible ticker's tree on its training rows.

    Returns ``(nodes, report, rows)``: the node table, one report row per ticker (status
    ``trained`` or ``skipped`` with NULL figures), and the labelled model rows.
    """
    rows = training_rows(features, inputs, test_size)
    weighted = class_weights(eligible(rows), keys=("ticker", "split"))
    nodes = trees.fit_nodes(weighted, inputs, test=F.col("split") == "test", **tree_settings).checkpoint()
    leaf = F.col("feature").isNull()
    fitted = nodes.groupBy("ticker").agg(
        F.max(F.when(leaf, F.col("depth"))).alias("depth"), F.count_if(leaf).cast("int").alias("n_leaves"),
        F.try_divide(F.sum("rows_right"), F.sum(F.when(leaf, F.col("n_rows")))).alias("train_accuracy"),
        F.try_divide(F.sum("tested_right"), F.sum("tested")).alias("test_accuracy"))
    tickers = features.select("ticker").distinct()  # those without any labelled row are skipped, not lost
    report = tickers.join(fitted, "ticker", "left").select(
        "ticker", F.when(F.col("n_leaves").isNotNull(), F.lit("trained")).otherwise(F.lit("skipped")).alias("status"),
        "depth", "n_leaves", "train_accuracy", "test_accuracy").checkpoint()
    return nodes.drop("rows_right", "tested", "tested_right"), report, rows


def cross_validate(features: DataFrame, inputs=tuple(MODEL_INPUTS), folds: int = 5, test_size: float = 0.25,
                   **tree_settings) -> DataFrame:
    """Stratified, unshuffled k-fold accuracy of the direction tree on each ticker's training rows.

    Folds are cut in date order within each class.  Each fold's tree is fitted on the other
    folds with its own balanced weights, and all trees of a ticker share one copy of its rows.
    Returns one row per trained ticker: the mean and population deviation of the accuracies.
    """
    rows = training_rows(features, inputs, test_size)
    train = eligible(rows.filter(F.col("split") == "train"))
    fold = F.ntile(folds).over(Window.partitionBy("ticker", "target").orderBy("date")) - 1
    names = list(inputs)

    def validate(x: np.ndarray, y: np.ndarray, fold: np.ndarray) -> Iterator[dict]:
        for f in np.unique(fold):
            held = fold == f
            nodes = trees.grow(x[~held], y[~held], balanced_weights(y[~held]), names, **tree_settings)
            right = sum(np.count_nonzero(y[held][rows] == guess) for _, guess, rows in trees.leaves(nodes, names, x[held]))
            yield {"accuracy": right / np.count_nonzero(held)}

    scored = trees.by_model(train.withColumn("fold", fold), ["ticker"], "accuracy double", ["features", "target", "fold"], validate)
    return scored.groupBy("ticker").agg(F.avg("accuracy").alias("cv_mean"), F.stddev_pop("accuracy").alias("cv_std"))


def score_rows(features: DataFrame, nodes: DataFrame, inputs=tuple(MODEL_INPUTS)) -> DataFrame:
    """Every feature row scored by its ticker's tree, with the evaluation label (no gap -> 0)."""
    rows = direction_labels(features, keep_unlabelled=True)
    matrix = model_matrix(rows, inputs, keep=("target", "close", "open", "overnight_delta"))
    return trees.score(matrix, nodes, inputs)


def model_metadata(spark: SparkSession, report: DataFrame, inputs, trained_at, cv: DataFrame | None = None,
                   threshold: float = THRESHOLD, **tree_settings) -> DataFrame:
    """One metadata row per trained ticker: input order, threshold, parameters and metrics.

    ``tree_settings`` are those given to :func:`train_by_ticker` in place of the defaults.
    """
    renamed = {"min_leaf": "min_samples_leaf", "min_split": "min_samples_split"}
    params = TREE_PARAMS | {renamed.get(k, k): v for k, v in tree_settings.items()} | {"confidence_threshold": threshold}
    out = report.filter(F.col("status") == "trained")
    if cv is not None:
        out = out.join(cv, "ticker", "left")
    else:
        out = out.withColumn("cv_mean", F.lit(None).cast("double")).withColumn("cv_std", F.lit(None).cast("double"))
    return out.select(
        "ticker", F.array(*[F.lit(c) for c in inputs]).alias("features"), F.lit("target").alias("target"),
        F.lit(float(threshold)).alias("threshold"), F.lit(json.dumps(params, sort_keys=True)).alias("params"),
        (F.lit(trained_at) if isinstance(trained_at, str) else trained_at).cast("timestamp").alias("trained_at"),
        "depth", "n_leaves", "train_accuracy", "test_accuracy", "cv_mean", "cv_std")


def save_models(nodes: DataFrame, metadata: DataFrame, path: str, covered: DataFrame | None = None) -> None:
    """Store trees (node table) and their metadata by ticker; other tickers keep their models.

    ``covered`` names all tickers of the training run.  One that could not be trained this time
    loses its earlier model.
    """
    write_by_ticker(nodes.select(*[f.name for f in NODE_SCHEMA.fields]), os.path.join(path, "nodes"), covered=covered)
    typed = [F.col(f.name).cast(f.dataType).alias(f.name) for f in METADATA_SCHEMA.fields]
    write_by_ticker(metadata.select(*typed), os.path.join(path, "metadata"), covered=covered)


def load_models(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    return (read_by_ticker(spark, os.path.join(path, "nodes"), NODE_SCHEMA),
            read_by_ticker(spark, os.path.join(path, "metadata"), METADATA_SCHEMA))


def stored_inputs(metadata: DataFrame) -> list[str]:
    """The input order stored with the models (one small read)."""
    row = metadata.select("features").first()
    return list(row["features"]) if row else list(MODEL_INPUTS)


def pooled_rows(features: DataFrame, inputs=tuple(MODEL_INPUTS), test_size: float = 0.25) -> DataFrame:
    """Labelled rows of all tickers with class weights balanced over all training rows together."""
    rows = training_rows(features, inputs, test_size)
    # Two counts weigh the classes; a window over the whole pool would put all rows in one task.
    counts = {r["target"]: r["count"] for r in rows.filter(F.col("split") == "train").groupBy("target").count().collect()}
    weight = F.lit(None).cast("double")
    for target, n in counts.items():
        weight = F.when(F.col("target") == target, F.lit(sum(counts.values()) / (len(counts) * n))).otherwise(weight)
    return rows.withColumn("weight", weight)


def fit_pooled_tree(rows: DataFrame, path: str, inputs=tuple(MODEL_INPUTS), max_depth: int = trees.MAX_DEPTH,
                    min_leaf: int = trees.MIN_LEAF, max_bins: int = 256, seed: int = 0) -> DataFrame:
    """One tree over the training rows of all tickers, stored under ``path`` and returned as nodes.

    MLlib grows it from histograms of at most ``max_bins`` values an input, so no task sorts the
    whole pool.  The variance of a 0/1 label is half its Gini impurity, so a regression tree makes
    the same splits, and its leaves hold the weighted share of label 1.  Node 0 is the root.
    """
    train = rows.filter(F.col("split") == "train").withColumn("vector", array_to_vector("features"))
    tree = DecisionTreeRegressor(featuresCol="vector", labelCol="target", weightCol="weight", maxDepth=max_depth,
                                 minInstancesPerNode=min_leaf, maxBins=max_bins, seed=seed).fit(train)
    tree.save(path)
    stored = rows.sparkSession.read.parquet(os.path.join(path, "data")).collect()  # at most 2^(max_depth + 1) nodes
    by_id, nodes, open_nodes = {r["id"]: r for r in stored}, [], [(0, 0)]
    while open_nodes:
        node, depth = open_nodes.pop()
        r = by_id[node]
        split = (None,) * 4
        if r["leftChild"] >= 0:
            split = (r["leftChild"], r["rightChild"], inputs[r["split"]["featureIndex"]],
                     r["split"]["leftCategoriesOrThreshold"][0])
            open_nodes += [(r["leftChild"], depth + 1), (r["rightChild"], depth + 1)]
        nodes.append((node, depth, *split, r["rawCount"], r["prediction"]))
    return rows.sparkSession.createDataFrame(nodes, POOLED_NODE_SCHEMA)


def pooled_probability(nodes: DataFrame, inputs=tuple(MODEL_INPUTS), features: str = "features",
                       result: str = "probability_up") -> Column:
    """The up-probability (or ``result``) of the leaf that a row reaches, as one nested condition over its inputs."""
    by_id = {r["node"]: r for r in nodes.collect()}

    def branch(node: int) -> Column:
        r = by_id[node]
        if r["feature"] is None:
            return F.lit(r[result])
        left = F.get(features, F.lit(list(inputs).index(r["feature"]))) <= F.lit(r["threshold"])
        return F.when(left, branch(r["left_child"])).otherwise(branch(r["right_child"]))

    return branch(0)


def pooled_report(rows: DataFrame, nodes: DataFrame, inputs=tuple(MODEL_INPUTS)) -> DataFrame:
    """One row: depth, leaves and the share of right classes on training and held-out rows."""
    right = (trees.predict_class(pooled_probability(nodes, inputs)) == F.col("target")).cast("double")
    accuracy = rows.agg(F.avg(F.when(F.col("split") == "train", right)).alias("train_accuracy"),
                        F.avg(F.when(F.col("split") == "test", right)).alias("test_accuracy"))
    shape = nodes.agg(F.max("depth").alias("depth"), F.count_if(F.col("feature").isNull()).cast("int").alias("n_leaves"))
    return shape.join(accuracy)  # one row each


def store_pooled_tree(features: DataFrame, root: str, inputs=tuple(MODEL_INPUTS), trained_at=None, **settings):
    """Fit the pooled tree and store its nodes with input order, settings and hold-out metrics.

    Returns the stored nodes and the labelled rows.
    """
    spark, used = features.sparkSession, {"max_depth": trees.MAX_DEPTH, "min_leaf": trees.MIN_LEAF} | settings
    rows = pooled_rows(features, inputs).checkpoint()
    nodes = fit_pooled_tree(rows, os.path.join(root, "mllib"), inputs, **used)
    nodes.write.parquet(os.path.join(root, "nodes"))
    nodes = spark.read.schema(nodes.schema).parquet(os.path.join(root, "nodes"))
    pooled_report(rows, nodes, inputs).select(
        F.array(*[F.lit(c) for c in inputs]).alias("features"), F.lit(json.dumps(used, sort_keys=True)).alias("params"),
        (trained_at if trained_at is not None else F.current_timestamp()).alias("trained_at"),
        "depth", "n_leaves", "train_accuracy", "test_accuracy").write.parquet(os.path.join(root, "metadata"))
    return nodes, rows


def pooled_scores(features: DataFrame, nodes: DataFrame, inputs=tuple(MODEL_INPUTS)) -> DataFrame:
    """Every feature row with its split, label (no gap gives 0), class and probability from the pooled tree."""
    rows = model_matrix(direction_labels(features, keep_unlabelled=True), inputs, keep=("target",))
    split = chronological_split(direction_labels(features)).select("ticker", "date", "split")
    p = F.col("probability_up")
    return (rows.withColumn("probability_up", pooled_probability(nodes, inputs)).join(split, ["ticker", "date"], "left")
            .select("ticker", "date", "split", F.col("target").cast("int").alias("target"),
                    trees.predict_class(p).cast("int").alias("predicted_direction"), "probability_up",
                    high_confidence(p).alias("high_confidence")))
