"""Tool calls of chats, linked with their results, ordered, validated and written as canonical JSON.

Everything runs as joins, aggregates and column expressions.  Calls and results meet in a hash join
on their chat and identifier, and those that find no partner are reported.  A call may need the results of others, so calls are placed in rounds: each
round places those whose needs have all been placed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from marketframe.session import checkpoint_root

KINDS = {"string": "STRING", "integer": "BIGINT", "boolean": "BOOLEAN", "number": "BIGINT|DECIMAL.*|DOUBLE|FLOAT",
         "array": "ARRAY.*", "object": "OBJECT.*"}


def call_rounds(calls: DataFrame) -> DataFrame:
    """``call_id`` and the ``round`` in which each of ``calls(call_id, needs)`` can run, from 0.

    Needs that name no call are ignored.  Calls that wait for each other in a circle, and those
    that wait for them, never run and are left out.
    """
    ids = calls.select("call_id").filter(F.col("call_id").isNotNull()).distinct().checkpoint()
    edges = (calls.select("call_id", F.explode("needs").alias("need")).distinct()
             .join(ids.withColumnRenamed("call_id", "need"), "need", "left_semi").checkpoint())
    placed = ids.join(edges, "call_id", "left_anti").withColumn("round", F.lit(0)).checkpoint()
    rounds, newest, number = placed, placed, 0
    while not newest.isEmpty():
        number += 1
        met = newest.select(F.col("call_id").alias("need"))
        touched = edges.join(met, "need", "left_semi").select("call_id").distinct()
        edges = edges.join(met, "need", "left_anti").checkpoint()
        newest = touched.join(edges, "call_id", "left_anti").withColumn("round", F.lit(number)).checkpoint()
        rounds = rounds.union(newest)
    return rounds


def _problems(arguments: Column, parameters: Column) -> Column:
    """What is wrong with parsed arguments: missing, mistyped and unknown ones, in the order of names."""
    kinds = F.create_map(*[F.lit(x) for item in KINDS.items() for x in item])
    values = F.transform_values(arguments, lambda _, v: F.schema_of_variant(v))
    missing = F.transform(F.filter(parameters, lambda p: p["required"] & ~F.map_contains_key(values, p["name"])),
                          lambda p: F.concat(F.lit("missing "), p["name"]))
    fits = lambda p: F.rlike(F.element_at(values, p["name"]), F.concat(F.lit("^("), F.element_at(kinds, p["type"]), F.lit(")$")))
    wrong = F.transform(F.filter(parameters, lambda p: F.map_contains_key(values, p["name"]) & ~fits(p)),
                        lambda p: F.concat(F.lit("not "), p["type"], F.lit(": "), p["name"]))
    unknown = F.transform(F.array_except(F.map_keys(values), F.transform(parameters, lambda p: p["name"])),
                          lambda name: F.concat(F.lit("unknown "), name))
    return F.array_sort(F.concat(missing, wrong, unknown))


def _key(call_id: Column) -> Column:
    """A call's identifier within its chat; null for a null identifier."""
    return F.when(call_id.isNotNull(), F.struct(F.col("conv_id").alias("conv_id"), call_id.alias("call_id")))


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row for each call of ``calls(conv_id, turn, call_id, name, arguments, needs)`` and result.

    ``results(conv_id, call_id, content)`` answers calls of the same chat and ``tools(name, parameters)`` describes them, a
    parameter being a struct of ``name``, ``type`` (a JSON type) and ``required``.

    Returns ``conv_id``, ``position`` (from 1, calls after all they need, else by turn and id; null
    for calls in a circle), ``call_id``, ``problems`` (empty for a valid call) and ``message``: call and
    result as JSON without spaces, keys in order.  Arguments that are no JSON object, unknown tools,
    null identifiers and missing results are problems, not errors.  A call with several different
    results has a row for each, in order of content, and a result without a call has a row without a
    position; both are problems too.  Repeated equal rows of calls or results change nothing.
    """
    checkpoint_root(calls.sparkSession)
    asked = (calls.groupBy("conv_id", "turn", "call_id", "name", "arguments", "needs").agg(F.count(F.lit(1)).alias("times"))
             .drop("times"))
    asked = asked.withColumn("key", _key(F.col("call_id")))
    given = (results.select("conv_id", "call_id", "content").distinct().withColumn("key", _key(F.col("call_id")))
             .withColumnsRenamed({"conv_id": "result_conv", "call_id": "result_call"}))
    answers = given.join(given.groupBy("key").agg(F.count(F.lit(1)).alias("several")), "key", "left").withColumn(
        "answers", F.coalesce("several", F.lit(1))).drop("several")
    needs = F.transform("needs", lambda need: F.struct(F.col("conv_id").alias("conv_id"), need.alias("call_id")))
    rounds = call_rounds(calls.select(_key(F.col("call_id")).alias("call_id"), needs.alias("needs")))
    parsed = F.try_parse_json("arguments")
    is_object = F.coalesce(F.schema_of_variant(parsed).startswith("OBJECT"), F.lit(False))
    linked = (asked.join(tools.dropDuplicates(["name"]), "name", "left")
              .join(rounds.withColumnRenamed("call_id", "key"), "key", "left").withColumn("called", F.lit(True))
              .join(answers, "key", "full").withColumn("called", F.coalesce("called", F.lit(False)))
              .withColumn("conv_id", F.when(F.col("called"), F.col("conv_id")).otherwise(F.col("result_conv")))
              .withColumn("call_id", F.when(F.col("called"), F.col("call_id")).otherwise(F.col("result_call")))
              .withColumn("parsed", F.when(is_object, parsed))
              .withColumn("fields", F.col("parsed").cast("map<string,variant>")))
    problems = (F.when(~F.col("called"), F.array(F.lit("result without a call")))
                .when(F.col("parsed").isNull(), F.array(F.lit("arguments are no JSON object")))
                .when(F.col("parameters").isNull(), F.array(F.lit("unknown tool")))
                .otherwise(_problems(F.col("fields"), F.col("parameters"))))
    answered = (F.when(F.col("answers").isNull(), F.array(F.lit("no result")))
                .when(F.col("called") & (F.col("answers") > 1), F.array(F.lit("several results")))
                .otherwise(F.array().cast("array<string>")))
    order = Window.partitionBy("conv_id").orderBy(F.col("round").asc_nulls_last(), "turn", "call_id", "name", "arguments", "content")
    message = F.to_json(F.struct(F.when(F.col("called"), F.coalesce("parsed", F.to_variant_object(F.struct("arguments")))).alias("arguments"),
                                 F.col("call_id").alias("id"), "name", F.col("content").alias("result")))
    return linked.select("conv_id", F.when(F.col("round").isNotNull(), F.row_number().over(order)).alias("position"), "call_id",
                         F.concat(problems, answered).alias("problems"), message.alias("message"))
