"""Direction-model queries and jobs: training, validation, storage, evaluation, the full cycle."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.operators import evaluation, reports, strategy, trees
from marketframe.operators.table import feature_table
from marketframe.plans import training, walk_forward
from marketframe.plans.backtest import run_backtest
from marketframe.plans.ingest import StoreLayout
from marketframe.queries import tables
from marketframe.schema import BAR_COLUMNS, BARS_SCHEMA
from marketframe.session import work_dir
from marketframe.sources.storage import write_by_ticker


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table over bars that are validated and stored once per job.

    Bars take a tenth of the room of their features, which each step computes as it needs them.
    """
    path = work_dir(spark, "bars")
    tables.bars(spark, data_dir).select(*BAR_COLUMNS).write.parquet(path)
    return feature_table(spark.read.schema(BARS_SCHEMA).parquet(path))


def _run_stamp() -> F.Column:
    return F.current_timestamp()


def train_trees_by_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """An independent direction tree per ticker, fitted in one job; stores every tree."""
    feats = _features(spark, data_dir)
    nodes, report, _ = training.train_by_ticker(feats)
    layout = StoreLayout(work_dir(spark, "train_trees_by_ticker"))
    meta = training.model_metadata(spark, report, training.inputs_for(True), _run_stamp())
    training.save_models(nodes, meta, layout.models)
    return report.select(*[f.name for f in training.REPORT_SCHEMA.fields])


def cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold stratified accuracy of each ticker's direction tree on its training rows."""
    return training.cross_validate(_features(spark, data_dir))


def train_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """One tree over all tickers' training rows together: shape and hold-out accuracy."""
    root = work_dir(spark, "train_tree")
    training.store_pooled_tree(_features(spark, data_dir), root)
    return spark.read.parquet(os.path.join(root, "metadata")).select(
        "depth", "n_leaves", "train_accuracy", "test_accuracy")


def pooled_tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tree over all tickers' training rows, one row per node."""
    return training.store_pooled_tree(_features(spark, data_dir), work_dir(spark, "pooled_tree_nodes"))[0]


def pooled_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature row scored by the tree over all tickers."""
    feats = _features(spark, data_dir)
    nodes, _ = training.store_pooled_tree(feats, work_dir(spark, "pooled_tree_scores"))
    return training.pooled_scores(feats, nodes)


def walk_forward_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """One tree a year, trained on the past only, with what it predicted for that year's nights."""
    return walk_forward.walk_forward(tables.features(spark, data_dir), work_dir(spark, "walk_forward_run"))


def _train_and_store(spark, feats, layout, with_risk=True, validate=True):
    inputs = training.inputs_for(with_risk)
    nodes, report, _ = training.train_by_ticker(feats, inputs)
    cv = training.cross_validate(feats, inputs).checkpoint() if validate else None
    meta = training.model_metadata(spark, report, inputs, _run_stamp(), cv)
    training.save_models(nodes, meta, layout.models, covered=report)
    return report, cv


def model_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every ticker's tree with its metadata, load it back and score all feature rows."""
    feats = _features(spark, data_dir)
    layout = StoreLayout(work_dir(spark, "model_store"))
    _train_and_store(spark, feats, layout, validate=False)
    nodes, meta = training.load_models(spark, layout.models)
    scored = training.score_rows(feats, nodes, training.stored_inputs(meta))
    return scored.select("ticker", "date", "prediction", "probability_up",
                         strategy.high_confidence("probability_up").alias("high_confidence"))


def model_training_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training job: label, split, weight, fit per ticker, cross-validate and store the models."""
    feats = _features(spark, data_dir)
    layout = StoreLayout(work_dir(spark, "model_training_run"))
    report, cv = _train_and_store(spark, feats, layout)
    return report.join(cv, "ticker", "left")


def _evaluate(spark, feats, layout):
    nodes, meta = training.load_models(spark, layout.models)
    scored = training.score_rows(feats, nodes, training.stored_inputs(meta)).drop("features").checkpoint()
    cls = evaluation.classification_metrics(scored)
    conf = evaluation.confidence_metrics(scored)
    evaluation.calibration(scored).write.mode("overwrite").parquet(layout.path("calibration"))
    return nodes, scored, cls, conf


def model_evaluation_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The evaluation job: load each stored tree, score its rows, report confusion and confidence.

    The calibration table is written next to the models.
    """
    feats = _features(spark, data_dir)
    layout = StoreLayout(work_dir(spark, "model_evaluation_run"))
    _train_and_store(spark, feats, layout, validate=False)
    _, _, cls, conf = _evaluate(spark, feats, layout)
    return cls.join(conf, "ticker", "left")


def model_cycle_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and backtest every ticker in turn, then write and return the scorecard."""
    feats = _features(spark, data_dir)
    layout = StoreLayout(work_dir(spark, "model_cycle_run"))
    _train_and_store(spark, feats, layout)
    nodes, scored, cls, conf = _evaluate(spark, feats, layout)
    run_backtest(spark, scored, layout.root, _run_stamp(), has_risk_features=True)
    perf = strategy.performance_metrics(spark.read.parquet(layout.ledger))
    inputs = training.inputs_for(True)
    imp = trees.tree_importance(nodes, inputs)
    lim = reports.model_limitations(cls, conf, imp, trees.tree_shape(nodes), n_inputs=len(inputs))
    card = reports.model_scorecard(cls, conf, imp, lim, perf)
    write_by_ticker(card, layout.path("scorecard"))
    return spark.read.parquet(layout.path("scorecard")).select(*card.columns)


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and backtest each ticker with and without the risk inputs and compare the two records."""
    feats = _features(spark, data_dir)
    root = work_dir(spark, "feature_ablation")
    log = None
    for with_risk in (False, True):
        layout = StoreLayout(os.path.join(root, "mc" if with_risk else "base"))
        _train_and_store(spark, feats, layout, with_risk=with_risk, validate=False)
        nodes, meta = training.load_models(spark, layout.models)
        scored = training.score_rows(feats, nodes, training.stored_inputs(meta)).drop("features").checkpoint()
        run_backtest(spark, scored, layout.root, _run_stamp(), has_risk_features=with_risk)
        part = spark.read.parquet(layout.experiment_log)
        log = part if log is None else log.unionByName(part)
    metrics = ["accuracy", "f1", "high_conf_acc", "high_conf_cov", "backtest_sharpe", "backtest_return",
               "backtest_alpha", "max_drawdown"]
    base = log.filter(~F.col("has_mc_features")).select("ticker", *[F.col(m).alias(f"{m}_baseline") for m in metrics])
    mc = log.filter(F.col("has_mc_features")).select("ticker", *[F.col(m).alias(f"{m}_mc") for m in metrics])
    out = base.join(mc, "ticker", "full")
    return out.select("ticker", *[c for m in metrics for c in (
        F.col(f"{m}_baseline"), F.col(f"{m}_mc"), (F.col(f"{m}_mc") - F.col(f"{m}_baseline")).alias(f"{m}_change"))])
