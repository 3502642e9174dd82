"""Linked tool calls.  All conversations here are made up for the test."""

import json

from pricebars.llm.tool_calls import link_tool_calls

CALLS = "conv_id long, call_id string, parent_id string, turn long, name string, arguments string, result string"
SCHEMAS = [("find", "q", "string", True, True), ("find", "n", "integer", False, None), ("find", "n", "integer", False, None), ("sum", "of", "array", True, True), ("sum", "exact", "boolean", False, True),
           ("note", "q", "string", True, False)]


def link(spark, calls, results):
    schemas = spark.createDataFrame(SCHEMAS, "name string, parameter string, type string, required boolean, answers boolean")
    rows = link_tool_calls(spark.createDataFrame(calls, CALLS), spark.createDataFrame(results, "conv_id long, call_id string, turn long, content string"), schemas).collect()
    return {(r.conv_id, r.call_id): r for r in rows}


def test_linking_validation_and_order(spark):
    calls = [
        (1, "c", "b", 1, "find", '{"q": "x", "n": 2}', None),
        (1, "b", "a", 2, "sum", '{"of": [1, {"z": 1, "a": [2.5]}], "exact": "yes"}', None),
        (1, "a", None, 3, "find", '{"n": 1.5, "zz": null}', None),
        (1, "a", None, 4, "find", '{"q": "copy"}', None),
        (1, None, None, 4, "find", "{}", None),
        (2, "a", "gone", 1, "find", "{broken", None),
        (2, "x", "y", 1, "find", '{"q": "É"}', None), (2, "y", "x", 1, "find", "[1]", None), (2, "z", "y", 1, None, None, None),
    ]
    got = link(spark, calls, [(1, "a", 5, "second"), (1, "a", 4, "first"), (1, "b", 6, None), (1, "c", 7, "r"), (3, "a", 1, "no call")])
    assert len(got) == 7
    problems = {k: set(r.problems) for k, r in got.items()}
    assert problems[1, "c"] == set() and got[1, "c"].valid
    assert problems[1, "b"] == {"type of exact"}
    assert problems[1, "a"] == {"missing q", "type of n", "unknown zz"}
    assert problems[2, "a"] == {"arguments", "no result", "no parent", "missing q"}
    assert {"circle"} <= problems[2, "x"] & problems[2, "y"] & problems[2, "z"]
    assert got[1, "a"].position < got[1, "b"].position < got[1, "c"].position
    assert got[1, "b"].json == '{"arguments":{"exact":"yes","of":[1,{"a":[2.5],"z":1}]},"id":"b","name":"sum","result":null}'
    assert json.loads(got[1, "a"].json)["result"] == "first" and json.loads(got[2, "a"].json)["arguments"] is None


def test_a_tool_without_results(spark):
    got = link(spark, [(1, "a", None, 1, "note", '{"q": "x"}', None), (1, "b", None, 1, "find", '{"q": "x"}', None)], [])
    assert got[1, "a"].valid and got[1, "b"].problems == ["no result"]


def test_a_long_chain(spark):
    calls = [(1, str(i), str(i - 1) if i else None, 0, "find", '{"q": ""}', None) for i in range(300)]
    got = link(spark, calls, [(1, str(i), 0, "") for i in range(300)])
    assert [r.depth for r in sorted(got.values(), key=lambda r: r.position)] == list(range(300))


def test_empty_tables(spark):
    assert link(spark, [], []) == {}
