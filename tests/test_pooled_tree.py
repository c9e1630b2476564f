"""The tree over all tickers: its node table describes the rows, and no task sorts the pool."""

import pytest
from pyspark.sql import functions as F

from marketframe.plans import training
from marketframe.queries import tables
from marketframe.session import work_dir


@pytest.fixture(scope="module")
def pooled(spark, sf0001):
    feats = tables.features(spark, sf0001).checkpoint()
    nodes, rows = training.store_pooled_tree(feats, work_dir(spark, "pooled"))
    return feats, nodes, rows


def test_leaves_hold_the_counts_and_shares_of_their_rows(pooled):
    _, nodes, rows = pooled
    train = rows.filter("split = 'train'").withColumn("p", training.pooled_probability(nodes))
    share = F.sum(F.col("weight") * F.col("target")) / F.sum("weight")
    for r in train.groupBy("p").agg(share.alias("share"), F.count("*").alias("n")).collect():
        assert r["share"] == pytest.approx(r["p"], abs=1e-9)
        assert r["n"] >= 10
    leaves = nodes.filter("feature IS NULL").agg(F.sum("row_count")).first()[0]
    assert leaves == train.count() == nodes.filter("node = 0").first()["row_count"]
    assert nodes.agg(F.max("depth")).first()[0] <= 5


def test_every_feature_row_is_scored(pooled):
    feats, nodes, _ = pooled
    scored = training.pooled_scores(feats, nodes)
    assert scored.count() == feats.count()
    assert scored.filter("probability_up IS NULL").count() == 0
    assert scored.filter("split IS NULL").count() == feats.filter("overnight_delta IS NULL").count()


def test_a_planted_rule_is_found(spark):
    # Made-up rows: label 1 exactly where the second input exceeds 3.
    rows = spark.range(400).select(
        F.lit("train").alias("split"), F.lit(1.0).alias("weight"),
        F.array((F.col("id") % 7).cast("double"), (F.col("id") % 10).cast("double")).alias("features"),
        (F.col("id") % 10 > 3).cast("int").alias("target"))
    nodes = training.fit_pooled_tree(rows, work_dir(spark, "planted"), ["a", "b"])
    root = nodes.filter("node = 0").first()
    assert root["feature"] == "b" and 3 <= root["threshold"] < 4
    assert nodes.count() == 3


def test_stored_trees_score_as_the_fitted_ones(spark, pooled):
    feats, _, _ = pooled
    nodes, report, _ = training.train_by_ticker(feats)
    path = work_dir(spark, "stored")
    training.save_models(nodes, training.model_metadata(spark, report, training.inputs_for(True), "2024-01-02"), path)
    stored, meta = training.load_models(spark, path)
    columns = ["ticker", "date", "probability_up"]
    fitted = training.score_rows(feats, nodes).select(*columns)
    loaded = training.score_rows(feats, stored, training.stored_inputs(meta)).select(*columns)
    assert fitted.count() > 0
    assert fitted.exceptAll(loaded).count() == loaded.exceptAll(fitted).count() == 0
