"""Conversations with tool calls as canonical JSON lines, each result right after its call."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.llm.lineage import materialised

#: JSON types by their schema names.
TYPES = {
    "string": str,
    "integer": int,
    "number": (int, float),
    "boolean": bool,
    "object": dict,
    "array": list,
    "null": type(None),
}
LINES = "conv_id {conv}, turn {turn}, step int, kind string, call_id string, line string, problem string"
NEEDS = "needs array<string>"


def canonical(value: Any) -> str:
    """JSON with sorted keys, no blanks and characters as they are."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def references(value: Any) -> Iterator[str]:
    """Identifiers of the calls whose results an argument takes: ``{"$ref": "call id"}``."""
    if isinstance(value, dict):
        if isinstance(value.get("$ref"), str):
            yield value["$ref"]
        for inner in value.values():
            yield from references(inner)
    elif isinstance(value, list):
        for inner in value:
            yield from references(inner)


def misfit(value: Any, schema: Mapping[str, Any], at: str = "arguments") -> str | None:
    """The first way in which a value breaks its schema: type, required, enum, properties, items."""
    if isinstance(value, dict) and set(value) == {"$ref"}:
        return None
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    fits = [isinstance(value, TYPES[k]) and (k == "boolean" or not isinstance(value, bool)) for k in kinds]
    if kinds and not any(fits):
        return f"{at}: not of type {' or '.join(kinds)}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{at}: not an allowed value"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        for name in schema.get("required", []):
            if name not in value:
                return f"{at}: {name} is missing"
        for name in sorted(value):
            if name not in known and schema.get("additionalProperties") is False:
                return f"{at}: {name} is unknown"
            if name in known and (found := misfit(value[name], known[name], f"{at}.{name}")):
                return found
    if isinstance(value, list) and "items" in schema:
        return next(filter(None, (misfit(v, schema["items"], f"{at}[{i}]") for i, v in enumerate(value))), None)
    return None


def ordered_calls(calls: list[Mapping[str, Any]], schemas: Mapping[str, Any]) -> Iterator[tuple]:
    """The calls of one message, each after those whose results it takes: id, line, problem and
    the identifiers of calls outside the message whose results it takes.

    Calls that wait for each other come last, as given.
    """
    waiting = []
    for call in calls:
        arguments, problem, needs = call["arguments"], None, set()
        try:
            parsed = json.loads(arguments or "{}")
            canonical(parsed).encode()  # fails on half a character, such as "\\ud83d"
            needs = set(references(parsed))
            known = call["name"] in schemas
            problem = misfit(parsed, schemas[call["name"]]) if known else "unknown tool"
            arguments = parsed
        except UnicodeEncodeError:
            problem = "arguments: not valid text"
        except ValueError:
            problem = "arguments: not JSON"
        except RecursionError:
            problem = "arguments: nested too deeply"
        line = canonical({"arguments": arguments, "id": call["id"], "name": call["name"], "type": "tool_call"})
        waiting.append((call["id"], needs, line, problem))
    own_ids = {call_id for call_id, *_ in waiting}
    while waiting:
        open_ids = {call_id for call_id, *_ in waiting}
        ready = [w for w in waiting if not w[1] & open_ids]
        if not ready:
            ready = [(i, needs, line, "circular reference") for i, needs, line, _ in waiting]
            waiting = []
        waiting = [w for w in waiting if w[1] & open_ids]
        yield from ((call_id, line, problem, sorted(needs - own_ids)) for call_id, needs, line, problem in ready)


def chat_lines(messages: DataFrame, schemas: Mapping[str, Any]) -> DataFrame:
    """One canonical JSON line per message, tool call and tool result.

    ``messages`` has ``conv_id``, ``turn``, ``role``, ``text``, ``tool_calls`` (array of ``id``,
    ``name``, ``arguments`` as JSON) and, for role ``tool``, the ``tool_call_id`` it answers.
    ``schemas`` has the JSON schema of each tool's arguments. Other columns are not read.

    Returns ``conv_id``, ``turn``, ``step``, ``kind`` (message, call or result), ``call_id``,
    ``line`` and ``problem``. Sorted by conversation, turn, step and kind, the lines are the
    conversation: calls follow their message, in an order in which each finds the results it takes,
    and a result has the turn and step of its call. Nothing is dropped: calls that break their
    schema, take the result of a later call or of none, or have no result, and results without a call,
    keep their line and name the problem.
    When an identifier repeats in a conversation, results and references go to its first call. Null texts are
    JSON nulls.

    Calls and results meet by conversation and identifier, so a long conversation is spread out.
    """
    schemas = dict(schemas)
    columns = ["conv_id", "turn", "step", "kind", "call_id", "line", "problem"]

    def serialise(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            lines = []
            for conv, turn, role, text, calls, answers in frame.itertuples(index=False, name=None):
                if role == "tool":
                    line = canonical({"content": text, "id": answers, "type": "tool_result"})
                    lines.append((conv, turn, 0, "result", answers, line, None, None))
                    continue
                line = canonical({"content": text, "role": role, "type": "message"})
                lines.append((conv, turn, 0, "message", None, line, None, None))
                own = [] if calls is None else [c for c in calls if c is not None]
                for step, (call_id, line, problem, needs) in enumerate(ordered_calls(own, schemas), 1):
                    lines.append((conv, turn, step, "call", call_id, line, problem, needs))
            yield pd.DataFrame(lines, columns=[*columns, "needs"])

    read = messages.select("conv_id", "turn", "role", "text", "tool_calls", "tool_call_id")
    types = dict(read.dtypes)
    schema = f"{LINES}, {NEEDS}".format(conv=types["conv_id"], turn=types["turn"])
    lines = materialised(read.mapInPandas(serialise, schema))

    calls, results = lines.where("kind = 'call'"), lines.where("kind = 'result'")
    identity = ["conv_id", "call_id"]
    first = calls.groupBy(identity).agg(F.min(F.struct("turn", "step")).alias("of"))
    placed = results.join(first, identity, "left").select(
        "conv_id",
        F.coalesce("of.turn", "turn").alias("turn"),
        F.coalesce("of.step", "step").alias("step"),
        "kind",
        "call_id",
        "line",
        F.when(F.col("of").isNull(), "no such call").alias("problem"),
    )
    answered = results.select(*identity, F.lit(True).alias("answered")).distinct()
    taking = calls.where("size(needs) > 0")
    taker = ["conv_id", "turn", "step", "needs"]
    broken = (
        taking.select(*taker, F.explode("needs").alias("need"))
        .join(first.withColumnRenamed("call_id", "need"), ["conv_id", "need"], "left")
        .where(F.col("of").isNull() | (F.col("of") >= F.struct("turn", "step")))
        .groupBy(taker)
        .agg(F.min(F.when(F.col("of").isNull(), "reference to no call").otherwise("reference to a later call")))
        .toDF(*(f"of_{name}" for name in taker), "broken")
    )
    same = [F.col(name).eqNullSafe(F.col(f"of_{name}")) for name in taker]
    taking = taking.join(broken, same, "left").withColumn("problem", F.coalesce("problem", "broken"))
    calls = calls.where("size(needs) = 0").select(columns).unionByName(taking.select(columns))
    checked = calls.join(answered, identity, "left").withColumn(
        "problem", F.coalesce("problem", F.when(F.col("answered").isNull(), "no result"))
    )
    return lines.where("kind = 'message'").select(columns).unionByName(checked.select(columns)).unionByName(placed)
