"""Chat lines of made-up conversations with tool calls."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from flightlake.llm.chat import chat_lines

SCHEMAS = {
    "add": {"type": "object", "required": ["a", "b"], "properties": {"a": {"type": "number"}, "b": {"type": "number"}}},
    "show": {"type": "object", "properties": {"style": {"enum": ["plain"]}}, "additionalProperties": False},
}
COLUMNS = (
    "conv_id long, turn int, role string, text string, "
    "tool_calls array<struct<id string, name string, arguments string>>, tool_call_id string"
)


def lines(spark, rows):
    frame = spark.createDataFrame(rows, COLUMNS).withColumn("line", F.lit("mine"))
    return chat_lines(frame, SCHEMAS).orderBy("conv_id", "turn", "step", "kind", "line").collect()


def test_calls_follow_what_they_need_and_results_follow_calls(spark):
    # Made-up chat turns: the second call feeds the first, and its result comes late.
    calls = [("x", "add", '{"b": {"$ref": "y"}, "a": 1}'), ("y", "add", '{"a":2,"b":0.5}')]
    rows = [
        (1, 0, "user", "Zwei „Äpfel“", None, None),
        (1, 1, "assistant", None, calls, None),
        (1, 2, "tool", "3.5", None, "x"),
        (1, 5, "tool", "2.5", None, "y"),
    ]
    found = lines(spark, rows)
    assert [(r.turn, r.step, r.kind, r.call_id) for r in found] == [
        (0, 0, "message", None),
        (1, 0, "message", None),
        (1, 1, "call", "y"),
        (1, 1, "result", "y"),
        (1, 2, "call", "x"),
        (1, 2, "result", "x"),
    ]
    assert found[0].line == '{"content":"Zwei „Äpfel“","role":"user","type":"message"}'
    assert found[4].line == '{"arguments":{"a":1,"b":{"$ref":"y"}},"id":"x","name":"add","type":"tool_call"}'
    assert not any(r.problem for r in found)


def test_problems_are_named_and_nothing_is_lost(spark):
    # Made-up faulty calls.
    calls = [
        ("1", "add", '{"a": "2", "b": 1}'),
        ("2", "add", "{}"),
        ("3", "show", '{"style": "loud"}'),
        ("4", "show", '{"colour": 1}'),
        ("5", "fly", "{}"),
        ("6", "show", "{"),
        ("7", "add", '{"a": {"$ref": "8"}, "b": 1}'),
        ("8", "add", '{"a": {"$ref": "7"}, "b": 1}'),
        ("9", "show", None),
    ]
    rows = [(1, 0, "assistant", "", calls, None), (1, 1, "tool", "?", None, "nowhere"), (2, 0, None, None, None, None)]
    found = lines(spark, rows + rows[2:])
    assert {r.call_id: r.problem for r in found if r.call_id} == {
        "1": "arguments.a: not of type number",
        "2": "arguments: a is missing",
        "3": "arguments.style: not an allowed value",
        "4": "arguments: colour is unknown",
        "5": "unknown tool",
        "6": "arguments: not JSON",
        "7": "circular reference",
        "8": "circular reference",
        "9": "no result",
        "nowhere": "no such call",
    }
    assert len(found) == len(calls) + 4
    assert all(json.loads(r.line) for r in found)
    assert lines(spark, []) == []


def test_references_reach_earlier_messages_only(spark):
    # Made-up chat turns: calls that take results of an earlier, a later and no call.
    take = lambda call_id, *needs: (call_id, "show", json.dumps({"style": [{"$ref": n} for n in needs]}))
    schemas = {"show": {"type": "object"}}
    rows = [
        (1, 0, "assistant", "", [take("a"), take("early", "b"), take("both", "a", "b", "gone")], None),
        (1, 1, "assistant", "", [take("b", "a"), take("lost", "gone"), take("other", "elsewhere")], None),
        (2, 0, "assistant", "", [take("elsewhere")], None),
    ]
    rows += [(c, 2, "tool", "", None, call[0]) for c, _, _, _, calls, _ in rows for call in calls]
    found = chat_lines(spark.createDataFrame(rows, COLUMNS), schemas).where("kind = 'call'").collect()
    assert {r.call_id: r.problem for r in found} == {
        "a": None,
        "early": "reference to a later call",
        "both": "reference to a later call",
        "b": None,
        "lost": "reference to no call",
        "other": "reference to no call",
        "elsewhere": None,
    }
    assert len(found) == 7


def test_broken_arguments_are_named_and_kept(spark):
    # Made-up arguments: half an emoji, a list in too many lists, and no JSON.
    broken = {"half": '{"a": "\\ud83d"}', "deep": "[" * 50_000 + "]" * 50_000, "none": "{a}"}
    rows = [(1, 0, "assistant", "", [(i, "show", text) for i, text in broken.items()], None)]
    rows += [(1, 1, "tool", "", None, i) for i in broken]
    found = chat_lines(spark.createDataFrame(rows, COLUMNS), {"show": {}}).where("kind = 'call'").collect()
    assert {r.call_id: r.problem for r in found} == {
        "half": "arguments: not valid text",
        "deep": "arguments: nested too deeply",
        "none": "arguments: not JSON",
    }
    assert {r.call_id: json.loads(r.line)["arguments"] for r in found} == broken
