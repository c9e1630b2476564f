"""Streaming ingestion of vendor bars: model features and signals for each newly arrived day.

Responses are read with ``readStream`` and processed per micro-batch in ``foreachBatch``:

1. the batch's responses are parsed; rejects and accepted bars are written to folders named by
   the batch id, so a batch replayed after a restart overwrites its own output;
2. the accepted bars join the stream's state, which holds the winning response per ``(ticker, date)``
   (latest received wins) and is read for the batch's tickers only; days that already have a stored
   bar are dropped (stored bars win);
3. each touched ticker's series is its stored history tail plus those new days, and the batch
   feature operators run on it; the new days' rows are written under the batch id.

Window features look back at most a year and one row, so a tail of :data:`HISTORY_ROWS` stored bars before
the earliest new day gives the same values as the whole history; stored bars after that day are
kept too, so a late arrival is placed by its date.  A row recomputed by a later batch supersedes
the earlier version, and :func:`latest` reads the newest version of every key, so the result
does not depend on arrival order or batching.  The streaming checkpoint records finished
batches.  Lag and row frames are not available on streaming DataFrames, which is why each batch
runs the batch operators.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketframe.functions.columns import YEAR_ROWS
from marketframe.operators.reports import confidence_label, direction
from marketframe.operators.strategy import THRESHOLD
from marketframe.operators.table import feature_table
from marketframe.schema import BAR_COLUMNS, MODEL_INPUTS
from marketframe.session import checkpoint_root
from marketframe.sources.quotes import parsed_responses, rejects
from marketframe.streaming.state import ARRIVAL_COLUMNS, merge_arrivals

# The returns and gaps inside a year's frame look at rows before it.
HISTORY_ROWS = YEAR_ROWS + 8


def _batch_path(root: str, name: str, batch_id: int) -> str:
    return os.path.join(root, name, f"batch_id={batch_id}")


def history_tail(stored: DataFrame, new_days: DataFrame, rows: int = HISTORY_ROWS) -> DataFrame:
    """Stored bars of the tickers in ``new_days`` that the new days' features can depend on."""
    first = new_days.groupBy("ticker").agg(F.min("date").alias("__first"))
    hist = stored.join(first, "ticker")
    rank = F.row_number().over(Window.partitionBy("ticker").orderBy(F.col("date").desc()))
    earlier = hist.filter(F.col("date") < F.col("__first")).withColumn("__rank", rank).filter(F.col("__rank") <= rows)
    later = hist.filter(F.col("date") >= F.col("__first"))
    return earlier.select(*BAR_COLUMNS).unionByName(later.select(*BAR_COLUMNS))


def new_day_features(stored: DataFrame, arrivals: DataFrame, extra=("resp_id", "received_at")) -> DataFrame:
    """Feature rows of arrived days without a stored bar, computed on history tail plus arrivals."""
    new_days = arrivals.join(stored.select("ticker", "date"), ["ticker", "date"], "left_anti")
    series = history_tail(stored, new_days).unionByName(new_days.select(*BAR_COLUMNS))
    feats = feature_table(series)
    return feats.join(new_days.select("ticker", "date", *extra), ["ticker", "date"])


def latest(spark: SparkSession, path: str, key=("ticker", "date")) -> DataFrame:
    """The newest version (largest batch id) of every key in a folder of per-batch outputs."""
    df = spark.read.parquet(path)
    cols = [c for c in df.columns if c not in key and c != "batch_id"]
    best = F.max_by(F.struct(*cols), "batch_id")
    return df.groupBy(*key).agg(best.alias("__v")).select(*key, *[F.col(f"__v.{c}").alias(c) for c in cols])


def run_arrival_stream(spark: SparkSession, quotes_path: str, quote_schema, stored: DataFrame, root: str,
                       score: Callable[[DataFrame], DataFrame] | None = None,
                       max_files_per_trigger: int | None = None, threshold: float = THRESHOLD) -> None:
    """Process every response file available under ``quotes_path`` and stop.

    ``stored`` is the stored bars table.  Writes ``rejects``, ``arrivals``, ``features`` and ``state`` (and
    ``prediction_log`` when ``score`` adds ``prediction`` and ``probability_up`` to feature rows) under
    ``root``, one folder per batch id.  The query's checkpoint lives in ``root/checkpoint``, so a
    rerun with the same root resumes after the last finished batch.
    """
    checkpoint_root(spark)
    reader = spark.readStream.schema(quote_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(quotes_path)

    def process(batch: DataFrame, batch_id: int) -> None:
        parsed = parsed_responses(batch)
        rejects(parsed).write.mode("overwrite").parquet(_batch_path(root, "rejects", batch_id))
        good = parsed.filter(F.col("reason").isNull()).select(*ARRIVAL_COLUMNS)
        good.write.mode("overwrite").parquet(_batch_path(root, "arrivals", batch_id))
        winners = merge_arrivals(spark.read.parquet(_batch_path(root, "arrivals", batch_id)), os.path.join(root, "state"), batch_id)
        feats = new_day_features(stored, winners)
        out = feats.select("ticker", "date", *MODEL_INPUTS, "close", "resp_id", "received_at")
        out.write.mode("overwrite").parquet(_batch_path(root, "features", batch_id))
        if score is not None:
            scored = score(spark.read.parquet(_batch_path(root, "features", batch_id)))
            log = scored.select(
                "ticker", "date", F.col("received_at").alias("timestamp"), F.col("prediction").cast("int"),
                direction("prediction").alias("direction"), "probability_up",
                confidence_label("probability_up", threshold).alias("confidence"))
            log.write.mode("overwrite").parquet(_batch_path(root, "prediction_log", batch_id))

    query = (stream.writeStream.foreachBatch(process)
             .option("checkpointLocation", os.path.join(root, "checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()


def stream_features(spark: SparkSession, root: str) -> DataFrame:
    """The model inputs of every arrived day, newest version per key."""
    return latest(spark, os.path.join(root, "features")).select("ticker", "date", *MODEL_INPUTS)


def stream_signals(spark: SparkSession, root: str) -> DataFrame:
    """The prediction log of arrived days, newest version per key."""
    log = latest(spark, os.path.join(root, "prediction_log"))
    return log.select("ticker", "date", "timestamp", "prediction", "direction", "probability_up", "confidence")


def stream_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every rejected response with its reason; a response belongs to one batch only."""
    return spark.read.parquet(os.path.join(root, "rejects")).select("resp_id", "reason")
