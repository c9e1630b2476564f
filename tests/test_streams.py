"""Streaming features equal the batch computation, across micro-batches and a restart."""

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from marketframe.queries import streams
from marketframe.queries.tables import load
from marketframe.streaming import arrivals
from marketframe.streaming.state import ARRIVAL_COLUMNS, merge_arrivals
from tests.oracle import assert_matches


def test_stream_features_match_sql(spark, sf001):
    assert_matches(streams.stream_features(spark, sf001), streams.STREAM_FEATURES_SQL, sf001, key=["ticker", "date"])


def test_batching_and_restart_do_not_change_the_result(spark, sf001):
    table = pq.read_table(os.path.join(sf001, "quote_payloads.parquet"))
    rows = table.num_rows
    incoming = tempfile.mkdtemp(prefix="quotes-")
    # Three landing files in received order, the last one arriving after a restart.
    order = table.sort_by("received_at")
    cuts = [0, rows // 3, 2 * rows // 3, rows]
    for i in range(2):
        pq.write_table(order.slice(cuts[i], cuts[i + 1] - cuts[i]), os.path.join(incoming, f"part-{i}.parquet"))
    root = tempfile.mkdtemp(prefix="stream-")
    from marketframe.plans.ingest import StoreLayout, ingest_bars
    stored = ingest_bars(spark, load(spark, sf001, "raw_bars"), load(spark, sf001, "bar_downloads"),
                         StoreLayout(os.path.join(root, "store")))
    schema = load(spark, sf001, "quote_payloads").schema

    def score(rows):
        return rows.withColumn("probability_up", F.pmod(F.round("close"), F.lit(10)) / 10).withColumn(
            "prediction", (F.col("probability_up") > 0.5).cast("int"))

    for name, files_at_once in (("s", 1), ("at_once", None)):
        if name == "s":
            arrivals.run_arrival_stream(spark, incoming, schema, stored, os.path.join(root, name), score, files_at_once)
            pq.write_table(order.slice(cuts[2], cuts[3] - cuts[2]), os.path.join(incoming, "part-2.parquet"))
        arrivals.run_arrival_stream(spark, incoming, schema, stored, os.path.join(root, name), score, files_at_once)
    batches = sorted(os.listdir(os.path.join(root, "s", "features")))
    assert [b for b in batches if b.startswith("batch_id=")] == ["batch_id=0", "batch_id=1", "batch_id=2"]
    assert_matches(arrivals.stream_features(spark, os.path.join(root, "s")), streams.STREAM_FEATURES_SQL, sf001,
                   key=["ticker", "date"])
    signals = [sorted(map(tuple, arrivals.stream_signals(spark, os.path.join(root, name)).collect())) for name in ("s", "at_once")]
    assert signals[0] == signals[1] and len({s[:2] for s in signals[0]}) == len(signals[0]) > 0


def test_state_keeps_winners_by_ticker(spark, tmp_path):
    path = str(tmp_path / "state")
    # Made-up responses: ticker, day, close, id and the hour received.
    batches = [[("AA", 1, 10.0, 1, 5), ("BB", 1, 20.0, 2, 5), ("AA", 1, 11.0, 3, 4)], [("AA", 2, 12.0, 4, 6), ("AA", 1, 13.0, 5, 3)],
               [], [("AA", 1, 14.0, 6, 9), ("CC", 1, 30.0, 7, 9)]]
    got = []
    for batch_id in (0, 1, 1, 2, 3, 3):  # a batch may come again after a failure
        rows = spark.createDataFrame(batches[batch_id], "ticker string, day int, close double, resp_id long, hour int")
        prices = {c: F.col("close") for c in ("open", "high", "low", "volume")}
        arrived = rows.withColumns(prices | {"date": F.make_date(F.lit(2024), F.lit(1), "day"),
                                             "received_at": F.make_timestamp(F.lit(2024), F.lit(2), F.lit(1), "hour", F.lit(0), F.lit(0))})
        winners = merge_arrivals(arrived.select(*ARRIVAL_COLUMNS), path, batch_id).collect()
        got.append(sorted((r["ticker"], r["date"].day, r["close"]) for r in winners))
    first, second = [("AA", 1, 10.0), ("BB", 1, 20.0)], [("AA", 1, 10.0), ("AA", 2, 12.0)]
    last = [("AA", 1, 14.0), ("AA", 2, 12.0), ("CC", 1, 30.0)]
    assert got == [first, second, second, [], last, last]
    versions = spark.read.parquet(path).select("bucket", "place", "batch_id").distinct().collect()
    assert len({v[:2] for v in versions}) == len(versions) and max(v["batch_id"] for v in versions) == 3
