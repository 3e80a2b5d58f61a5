"""Linking tool calls to their results and writing both as canonical JSON, in
DataFrame operations only.

Calls and results meet in a join on conversation and call identifier.  Calls
are ordered so that each follows the calls whose results it uses; arguments are
checked against the parameters each tool declares; and every call and result
becomes one line of JSON with sorted keys and no spaces, so equal messages are
equal strings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from provtypes.operators.lineage import materialise

#: Declared parameter types and how the types of JSON values begin.
TYPES = {"string": "STRING", "integer": "BIGINT", "number": "BIGINT|DECIMAL|DOUBLE", "boolean": "BOOLEAN", "array": "ARRAY", "object": "OBJECT"}


def argument_problems(arguments: Column, parameters: Column) -> Column:
    """What is wrong with a call's arguments, as sorted texts.

    ``parameters`` is an array of ``parameter, type, required``, or null for a
    tool that is not declared.  Null arguments count as an empty object."""
    value = F.try_parse_json(F.coalesce(arguments, F.lit("{}")))
    kind = F.schema_of_variant(value)
    fields = F.when(kind.startswith("OBJECT"), F.expr("1"))
    types = F.create_map(*(F.lit(x) for pair in TYPES.items() for x in pair))

    given = F.when(fields.isNotNull(), F.transform_values(value.cast("map<string, variant>"), lambda _, v: F.schema_of_variant(v)))

    def judged(at: Column) -> Column:
        absent = F.transform(F.filter(parameters, lambda p: p.required & ~F.map_contains_key(at, p.parameter)), lambda p: F.concat(F.lit("missing: "), p.parameter))
        wrong = F.transform(
            F.filter(parameters, lambda p: ~F.coalesce(F.regexp_like(at[p.parameter], F.concat(F.lit("^("), types[p.type], F.lit(")"))), F.lit(True))),
            lambda p: F.concat(F.lit("not "), p.type, F.lit(": "), p.parameter),
        )
        unknown = F.transform(F.array_except(F.map_keys(at), F.transform(parameters, lambda p: p.parameter)), lambda k: F.concat(F.lit("unknown: "), k))
        return F.array_sort(F.concat(absent, wrong, unknown))

    return (
        F.when(parameters.isNull(), F.array(F.lit("tool not declared")))
        .when(value.isNull(), F.array(F.lit("arguments are not JSON")))
        .when(fields.isNull(), F.array(F.lit("arguments are not an object")))
        .otherwise(F.transform(F.array(given), judged)[0])
    )


def _jumped(calls: DataFrame) -> DataFrame:
    """Follows calls that need exactly one other call to the end of their chain.

    ``calls`` has ``conv_id, call_id, to, dist, open``: a call that ``dist`` calls
    lie between, and whether that one needs exactly one call too.  Every round
    doubles the distances, so a chain of ``n`` calls takes ``log2(n)`` rounds.
    Chains that are still open after as many rounds as the largest conversation
    could need run in a circle."""
    size = calls.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
    for _ in range(size.bit_length()):
        if calls.where("open").isEmpty():
            break
        ahead = calls.select("conv_id", F.col("call_id").alias("to"), F.col("to").alias("next"), F.col("dist").alias("more"), F.col("open").alias("still"))
        moved = calls.where("open").join(ahead, ["conv_id", "to"]).select("conv_id", "call_id", F.col("next").alias("to"), (F.col("dist") + F.col("more")).alias("dist"), F.col("still").alias("open"))
        calls = materialise(moved.unionByName(calls.where("not open")), "calls-jumped")
    return calls


def call_steps(calls: DataFrame) -> DataFrame:
    """``conv_id, call_id, step``: calls of a conversation ordered by ``step``,
    then ``turn``, follow every call they need.

    Where all needs point to earlier turns the turns are such an order and
    every step is 0.  In the other conversations the step is the length of the
    longest chain of needs.  Chains of calls with one need each are followed by
    pointer jumping; only calls with several needs are placed in rounds, a round
    placing those whose needs all have steps.  Calls in a circle, or that need one
    in a circle, have no step.  Needs that name no call are ignored."""
    same = ["conv_id", "call_id"]
    own = materialise(calls.where(F.col("call_id").isNotNull()).groupBy(*same).agg(F.min("turn").alias("turn"), F.flatten(F.collect_list("needs")).alias("needs")), "calls")
    ids = own.select("conv_id", F.col("call_id").alias("need"), F.col("turn").alias("need_turn"))
    needs = own.select(*same, "turn", F.explode("needs").alias("need")).distinct().join(ids, ["conv_id", "need"])
    late = F.max(~F.coalesce(F.col("need_turn") < F.col("turn"), F.lit(False)))
    needed = materialise(needs.groupBy(*same).agg(F.collect_list("need").alias("needs"), late.alias("late")), "needs")
    tangled = needed.where("late").select("conv_id").distinct()
    done = own.join(tangled, "conv_id", "left_anti").select(*same, F.lit(0).alias("step"))

    count = F.coalesce(F.size("needs"), F.lit(0))
    graph = materialise(own.select(*same).join(tangled, "conv_id", "left_semi").join(needed.drop("late"), same, "left").withColumn("n", count), "calls-tangled")
    single = F.col("n") == 1
    first = graph.select(*same, F.when(single, F.col("needs")[0]).otherwise(F.col("call_id")).alias("to"), F.when(single, 1).otherwise(0).alias("dist"))
    ends = graph.select("conv_id", F.col("call_id").alias("to"), single.alias("open"))
    chains = _jumped(materialise(first.join(ends, ["conv_id", "to"]).withColumn("open", F.col("open") & (F.col("dist") > 0)), "calls-jumped"))

    # the calls at the ends of chains: those without needs have step 0, the others wait for all of theirs
    placed = materialise(graph.where("n = 0").select("conv_id", F.col("call_id").alias("to"), F.lit(0).alias("step")), "calls-placed")
    several = graph.where("n > 1").select(*same, "n", F.explode("needs").alias("need"))
    waiting = materialise(several.join(chains.withColumnRenamed("call_id", "need"), ["conv_id", "need"]).where("not open").select(*same, "n", "to", "dist"), "calls-waiting")
    while not waiting.isEmpty():
        ready = waiting.join(placed, ["conv_id", "to"]).groupBy(*same).agg(F.count("*").alias("known"), F.any_value("n").alias("n"), F.max(F.col("step") + F.col("dist") + 1).alias("step"))
        ready = materialise(ready.where("known = n").select("conv_id", F.col("call_id").alias("to"), "step"), "calls-ready")
        if ready.isEmpty():
            break
        placed = materialise(placed.unionByName(ready), "calls-placed")
        waiting = materialise(waiting.join(ready.select("conv_id", F.col("to").alias("call_id")), same, "left_anti"), "calls-waiting")
    steps = chains.join(placed, ["conv_id", "to"], "left").select(*same, F.when(~F.col("open"), F.col("step") + F.col("dist")).cast("int").alias("step"))
    return done.unionByName(steps)


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """Every call with its result, and every result without a call.

    ``calls``: ``conv_id, turn, call_id, name, arguments`` (JSON text), ``needs``
    (identifiers of calls whose results it uses).  ``results``: ``conv_id, turn,
    call_id, content``.  ``tools``: ``name, parameter, type, required``, with a
    null parameter for a tool that takes none.

    Returns ``conv_id, call_id, step, turn, result_turn, problems, call_json,
    result_json``.  ``problems`` lists what breaks the link or the declaration:
    also ``no result``, ``no call``, ``result before call``, ``no identifier``,
    ``repeated identifier`` and ``circular needs``.  A call takes the first
    result with its identifier; exact repeats of a row count once.  Null names,
    arguments and contents are written as JSON null."""
    declared = tools.where(F.col("name").isNotNull()).groupBy("name").agg(
        F.collect_set(F.when(F.col("parameter").isNotNull(), F.struct("parameter", "type", F.coalesce("required", F.lit(False)).alias("required")))).alias("parameters")
    )
    calls = calls.select("conv_id", "turn", "call_id", "name", "arguments", "needs").distinct()
    times = calls.groupBy("conv_id", "call_id").agg(F.count("*").alias("n_calls"))
    answers = results.groupBy("conv_id", "call_id").agg(F.min(F.struct(F.col("turn").alias("result_turn"), "content")).alias("r")).select("conv_id", "call_id", "r.*", F.lit(True).alias("answered"))
    same = ["conv_id", "call_id"]
    linked = (
        calls.withColumn("called", F.lit(True))
        .join(times, same, "left").join(call_steps(calls), same, "left").join(declared, "name", "left")
        .join(answers, same, "full")
    )
    called, answered = F.col("called").isNotNull(), F.col("answered").isNotNull()
    told = F.array_compact(F.array(
        F.when(F.col("call_id").isNull(), "no identifier"),
        F.when(~called, "no call"),
        F.when(~answered, "no result"),
        F.when(F.col("result_turn") <= F.col("turn"), "result before call"),
        F.when(F.col("n_calls") > 1, "repeated identifier"),
        F.when(called & F.col("call_id").isNotNull() & F.col("step").isNull(), "circular needs"),
    ))
    value = F.try_parse_json(F.coalesce("arguments", F.lit("{}")))
    line = {"ignoreNullFields": "false"}
    return linked.select(
        "conv_id", "call_id", "step", "turn", "result_turn",
        F.concat(told, F.when(called, argument_problems(F.col("arguments"), F.col("parameters"))).otherwise(F.array().cast("array<string>"))).alias("problems"),
        F.when(called, F.to_json(F.struct(value.alias("arguments"), F.col("call_id").alias("id"), "name", F.lit("tool_call").alias("type")), line)).alias("call_json"),
        F.when(answered, F.to_json(F.struct("content", F.col("call_id").alias("id"), F.lit("tool_result").alias("type")), line)).alias("result_json"),
    )
