"""Landed vendor responses for single daily bars: parsing, validation and de-duplication.

A response yields a bar only when its body is valid JSON with status ``OK``, numeric prices and
a ``from`` date equal to the requested bar date.  Every other response is kept as a reject with
its reason.  Retries make several responses per ticker and day; the latest received wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe.functions.calendar import previous_weekday
from marketframe.functions.columns import is_finite
from marketframe.schema import QUOTE_COLUMNS, require_columns

PRICE_FIELDS = ["open", "high", "low", "close"]

# Reject reasons, in the order they are tested.
REJECT_MALFORMED = "malformed"
REJECT_STATUS = "status"
REJECT_STALE = "stale"
REJECT_MISSING = "missing_field"

_TEXT_BODY = T.StructType([T.StructField("status", T.StringType()), T.StructField("from", T.StringType()),
                           T.StructField("_corrupt", T.StringType())])
_PRICE_BODY = T.StructType([T.StructField(f, T.DoubleType()) for f in PRICE_FIELDS]
                           + [T.StructField("_corrupt", T.StringType())])
_VOLUME_BODY = T.StructType([T.StructField("volume", T.DoubleType())])


def parsed_responses(quotes: DataFrame) -> DataFrame:
    """Every response with its parsed bar fields and reject ``reason`` (NULL when accepted)."""
    require_columns(quotes, QUOTE_COLUMNS, "quote payloads")
    opts = {"columnNameOfCorruptRecord": "_corrupt", "mode": "PERMISSIVE", "allowNonNumericNumbers": "false"}
    text = F.from_json(F.col("payload"), _TEXT_BODY, opts)
    typed = F.from_json(F.col("payload"), _PRICE_BODY, opts)
    volume = F.from_json(F.col("payload"), _VOLUME_BODY, {"mode": "PERMISSIVE", "allowNonNumericNumbers": "false"})
    # Parsing stops after the closing brace; within brackets, text behind it is an error.
    bodies = F.try_parse_json(F.concat(F.lit("["), "payload", F.lit("]"))).cast("array<variant>")
    out = quotes.select(
        "resp_id", F.upper(F.regexp_replace("ticker", r"^\s+|\s+$", "")).alias("ticker"), F.col("bar_date").alias("date"),
        "received_at", text.alias("t"), typed.alias("v"), volume["volume"].alias("volume"),
        (F.coalesce(F.size(bodies), F.lit(0)) != 1).alias("not_json"))
    malformed = F.col("t").isNull() | F.col("t._corrupt").isNotNull() | F.col("not_json")
    prices_ok = F.col("v._corrupt").isNull()
    for f in PRICE_FIELDS:
        prices_ok = prices_ok & is_finite(f"v.{f}")
    stale = F.col("t.from").isNotNull() & (F.col("t.from") != F.date_format("date", "yyyy-MM-dd"))
    reason = (F.when(malformed, F.lit(REJECT_MALFORMED))
              .when(F.coalesce(F.col("t.status"), F.lit("")) != "OK", F.lit(REJECT_STATUS))
              .when(stale, F.lit(REJECT_STALE))
              .when(F.col("t.from").isNull() | ~prices_ok, F.lit(REJECT_MISSING)))
    return out.select("resp_id", "ticker", "date", "received_at",
                      *[F.col(f"v.{f}").alias(f) for f in PRICE_FIELDS], "volume",
                      reason.alias("reason"))


def rejects(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNotNull()).select("resp_id", "ticker", "date", "reason")


def accepted_bars(parsed: DataFrame) -> DataFrame:
    """One bar per ``(ticker, date)``: the accepted response received last, ties to the greater id."""
    good = parsed.filter(F.col("reason").isNull())
    winner = F.max_by(F.struct(*PRICE_FIELDS, "volume", "resp_id", "received_at"),
                      F.struct("received_at", "resp_id"))
    return (good.groupBy("ticker", "date").agg(winner.alias("w"))
            .select("ticker", "date", *[F.col(f"w.{c}").alias(c) for c in PRICE_FIELDS + ["volume"]],
                    F.col("w.resp_id").alias("resp_id"), F.col("w.received_at").alias("received_at")))


def utc_day(ts: str) -> F.Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def previous_trading_day(quotes: DataFrame) -> DataFrame:
    """For each request, the last weekday strictly before its UTC date, and whether it is the bar date."""
    out = quotes.select("resp_id", "bar_date", utc_day("requested_at").alias("request_day"))
    out = out.withColumn("previous_trading_day", previous_weekday("request_day"))
    return out.select("resp_id", "request_day", "previous_trading_day",
                      (F.col("previous_trading_day") == F.col("bar_date")).alias("matches"))
