"""Tool calls of conversations, linked to their results and written as JSON.

Calls and results meet by identifier.  A call may build on the result of an
earlier one; its depth is the number of calls it builds on, found by pointer
doubling: every round joins each call to the one twice as far up, so even a
conversation that is one long chain takes few rounds and never meets in one
task.  Sorting by depth puts each call after those it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebars.llm.tables import release, small_side, stored

KEY = ["conv_id", "call_id"]
#: Types of a parameter, and how Spark names the type of a parsed value.
TYPES = {"string": "STRING", "integer": "BIGINT", "number": "(BIGINT|DOUBLE|FLOAT|DECIMAL.*)", "boolean": "BOOLEAN", "array": "ARRAY.*", "object": "OBJECT.*"}


def _depths(calls: DataFrame) -> DataFrame:
    """Rows (conv_id, call_id, depth); depth is null in a circle of calls."""
    known = calls.select("conv_id", F.col("call_id").alias("up"))
    linked = calls.select(*KEY, F.col("parent_id").alias("up")).join(known.withColumn("found", F.lit(True)), ["conv_id", "up"], "left")
    now = stored(linked.select(*KEY, F.when(F.col("found"), F.col("up")).alias("up"), F.coalesce(F.col("found").cast("int"), F.lit(0)).alias("depth")))
    longest, reach = now.count(), 1
    while reach <= longest and now.filter("up is not null").limit(1).count():
        above = now.select("conv_id", F.col("call_id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"))
        after = stored(now.join(above, ["conv_id", "up"], "left").select(*KEY, F.col("next").alias("up"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")))
        release(now)
        now, reach = after, 2 * reach
    return now.select(*KEY, F.when(F.col("up").isNull(), F.col("depth")).alias("depth"))


def _problems(calls: DataFrame, schemas: DataFrame) -> DataFrame:
    """Rows (conv_id, call_id, problems) for calls whose arguments break the schema."""
    known = small_side(stored(schemas.select(F.col("name").alias("tool"), "parameter", "type", "required").dropDuplicates(["tool", "parameter"])))
    given = calls.select(*KEY, F.col("name").alias("tool"), F.explode(F.from_json("arguments", "map<string, variant>")).alias("parameter", "value"))
    kinds = F.create_map(*(F.lit(x) for pair in TYPES.items() for x in pair))
    checked = given.join(known, ["tool", "parameter"], "left").withColumn("is", F.schema_of_variant("value"))
    kind = F.coalesce(F.element_at(kinds, F.col("type")), F.lit(".*"))
    problem = F.when(F.col("type").isNull(), F.concat(F.lit("unknown "), "parameter")).when(~F.rlike("is", F.concat(F.lit("^"), kind, F.lit("$"))), F.concat(F.lit("type of "), "parameter"))
    wrong = checked.select(*KEY, problem.alias("problem"))
    needed = calls.select(*KEY, F.col("name").alias("tool")).join(known.filter("required"), "tool")
    missing = needed.join(given.select(*KEY, "parameter"), [*KEY, "parameter"], "left_anti").select(*KEY, F.concat(F.lit("missing "), "parameter").alias("problem"))
    return wrong.filter("problem is not null").unionByName(missing).groupBy(*KEY).agg(F.sort_array(F.collect_set("problem")).alias("problems"))


def _silent_tools(schemas: DataFrame) -> DataFrame:
    """Names of the tools that give no result."""
    return small_side(stored(schemas.groupBy("name").agg(F.bool_or(F.coalesce("answers", F.lit(True))).alias("answers")).filter("not answers").select("name", F.lit(True).alias("silent"))))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """Rows (position, conv_id, call_id, depth, valid, problems, json), one for
    each call, in an order in which every call follows those it builds on.

    ``calls`` has conv_id, call_id, parent_id, turn, name and arguments (JSON
    text); ``results`` conv_id, call_id, turn and content; ``schemas`` a row
    (name, parameter, type, required, answers) for each parameter of a tool;
    ``answers`` is false for tools that give no result.  Of calls or results
    with the same identifier the first by turn counts.  Calls
    without an identifier cannot be linked and are left out.  Problems name
    arguments that are no JSON object or break the schema, a parent that does
    not exist, calls that build on each other in a circle (depth null, placed
    last), and calls without a result that is due.  ``json`` has its keys sorted at every
    level and no white space; arguments that do not parse are null in it.
    ``position`` rises with the order but is not dense.
    """
    calls = calls.filter("conv_id is not null and call_id is not null").select(*KEY, F.struct("turn", "parent_id", "name", "arguments").alias("c"))
    calls = stored(calls.groupBy(*KEY).agg(F.min("c").alias("c")).select(*KEY, "c.*"))
    first = results.groupBy(*KEY).agg(F.min(F.struct("turn", "content")).alias("r")).select(*KEY, F.col("r.content").alias("result"), F.lit(True).alias("answered"))
    ids = calls.select("conv_id", F.col("call_id").alias("parent_id"), F.lit(True).alias("has_parent"))
    linked = calls.join(first, KEY, "left").join(ids, ["conv_id", "parent_id"], "left").join(_depths(calls), KEY).join(_problems(calls, schemas), KEY, "left").join(_silent_tools(schemas), "name", "left")
    parsed = F.try_parse_json("arguments")
    is_object = F.coalesce(F.schema_of_variant(parsed).startswith("OBJECT"), F.lit(False))
    own = F.array_compact(F.array(
        F.when(~is_object, "arguments"), F.when(F.coalesce("answered", "silent").isNull(), "no result"), F.when(F.col("depth").isNull(), "circle"),
        F.when(F.col("parent_id").isNotNull() & F.col("has_parent").isNull(), "no parent")))
    problems = F.concat(own, F.coalesce("problems", F.array().cast("array<string>")))
    record = F.to_json(F.struct(F.when(is_object, parsed).alias("arguments"), F.col("call_id").alias("id"), "name", "result"), {"ignoreNullFields": "false"})
    made = linked.select(*KEY, "depth", "turn", problems.alias("problems"), record.alias("json")).orderBy("conv_id", F.asc_nulls_last("depth"), "turn", "call_id")
    return made.select(F.monotonically_increasing_id().alias("position"), *KEY, "depth", (F.size("problems") == 0).alias("valid"), "problems", "json")
