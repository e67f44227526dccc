"""Linking tool calls in chats to their results, as training text.

Calls and results meet by their identifier.  A call may name others whose results it uses; calls
are put in an order in which those come first.  Arguments are checked against the tool's schema,
and each linked call is written as canonical JSON: equal content gives equal text.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.tables import shared_root

TYPES: dict[str, Any] = {
    "object": dict,
    "array": list,
    "string": str,
    "boolean": bool,
    "null": type(None),
    "integer": int,
    "number": (int, float),
}


def canonical_json(value: Any) -> str:
    """JSON with sorted keys and no optional white space; half a surrogate pair stays escaped."""
    text = json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)
    return re.sub("[\ud800-\udfff]", lambda x: f"\\u{ord(x[0]):04x}", text)


def read_json(text: str) -> Any:
    """The value of a JSON text.  NaN and infinities aren't JSON; what nests too deeply to be read is an error too."""

    def refuse(name: str) -> None:
        raise ValueError(f"{name} isn't JSON")

    try:
        value = json.loads(text, parse_constant=refuse)
        canonical_json(value)
    except RecursionError:
        raise ValueError("the JSON nests too deeply") from None
    return value


def is_of(value: Any, kind: str) -> bool:
    """Whether a value has a JSON type: true and false are no numbers, and 1.0 is an integer."""
    if isinstance(value, bool):
        return kind == "boolean"
    return isinstance(value, TYPES[kind]) or kind == "integer" and isinstance(value, float) and value.is_integer()


def fault(value: Any, schema: dict, place: str = "arguments") -> str | None:
    """The first way in which a value breaks a schema, or None.

    Knows the keywords type (a name or a list of them), enum, required, properties, additionalProperties (true or false) and items.
    """
    kinds = schema.get("type") or []
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(is_of(value, kind) for kind in kinds):
        return f"{place} is no {' or '.join(kinds)}"
    if "enum" in schema and not any(value == x and isinstance(value, bool) == isinstance(x, bool) for x in schema["enum"]):
        return f"{place} is none of the allowed values"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        for name in schema.get("required", []):
            if name not in value:
                return f"{place}.{name} is missing"
        for name in sorted(value):
            if name not in known and schema.get("additionalProperties") is False:
                return f"{place}.{name} is unknown"
            if found := fault(value[name], known.get(name, {}), f"{place}.{name}"):
                return found
    if isinstance(value, list) and "items" in schema:
        for i, item in enumerate(value):
            if found := fault(item, schema["items"], f"{place}[{i}]"):
                return found
    return None


def order_calls(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, after_turn, step): sorting by the last two puts calls behind those they use.

    A call comes after the latest turn among itself and all calls that it uses, directly or not;
    `step` counts on from there.  Calls that already stand behind what they use need one round;
    each further round follows references to later calls by one.  Calls on a cycle, or that use
    one, get nulls once `step` exceeds the number of calls in their chat.
    """
    shared_root(calls.sparkSession)
    own = calls.groupBy("conv_id", "call_id").agg(F.min("turn").alias("turn"))
    sizes = own.groupBy("conv_id").agg(F.count("*").alias("calls"))
    state = own.join(sizes, "conv_id").withColumn("place", F.struct("turn", F.lit(0).alias("step"))).drop("turn").checkpoint()
    uses = calls.select("conv_id", "call_id", F.explode("uses").alias("used")).distinct().checkpoint()
    while True:
        before = state.select("conv_id", F.col("call_id").alias("used"), F.col("place").alias("behind"))
        behind = uses.join(before, ["conv_id", "used"]).groupBy("conv_id", "call_id").agg(F.max("behind").alias("behind"))
        later = F.struct(F.col("behind.turn").alias("turn"), (F.col("behind.step") + 1).alias("step"))
        moved = F.col("behind").isNotNull() & (later > F.col("place")) & (F.col("place.step") <= F.col("calls"))
        state = state.join(behind, ["conv_id", "call_id"], "left").select(
            "conv_id", "call_id", "calls", F.when(moved, later).otherwise(F.col("place")).alias("place"), moved.alias("moved")
        )
        state = state.checkpoint()
        if state.where("moved").isEmpty():
            break
        state = state.drop("moved")
    ended = F.col("place.step") <= F.col("calls")
    return state.select(
        "conv_id", "call_id", F.when(ended, F.col("place.turn")).alias("after_turn"), F.when(ended, F.col("place.step")).alias("step")
    )


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row for each call, in an order in which calls follow those they use.

    `calls` has conv_id, call_id, turn, name, arguments (JSON) and uses (call ids, may be null);
    `results` has conv_id, call_id, turn and content.  Of several results of one call the earliest
    counts; results without a call are left out, and so are calls with a null identifier.
    Repeated calls stay.  Returns conv_id, call_id, turn, after_turn, step, `fault` (null if the
    arguments fit the tool's schema) and `linked`: the call with its result as canonical JSON, in
    which broken arguments stay text.  Other columns of the input are ignored.
    """
    calls = calls.select("conv_id", "call_id", "turn", "name", "arguments", "uses").where("conv_id is not null and call_id is not null")
    first = results.groupBy("conv_id", "call_id").agg(F.min(F.struct("turn", "content")).alias("result"))
    linked = calls.drop("uses").join(first.select("conv_id", "call_id", "result.content"), ["conv_id", "call_id"], "left")
    linked = linked.join(order_calls(calls), ["conv_id", "call_id"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            faults, texts = [], []
            for row in batch.select(["call_id", "name", "arguments", "content"]).to_pylist():
                schema = schemas.get(row["name"])
                try:
                    row["arguments"] = read_json(row["arguments"] or "null")
                    faults.append("the tool is unknown" if schema is None else fault(row["arguments"], schema))
                except ValueError:
                    faults.append("arguments aren't JSON")
                texts.append(canonical_json(row))
            yield pa.RecordBatch.from_arrays(
                [*batch.select(keep).columns, pa.array(faults, pa.string()), pa.array(texts, pa.string())], [*keep, "fault", "linked"]
            )

    keep = ["conv_id", "call_id", "turn", "after_turn", "step"]
    schema = linked.select(*keep, F.lit("").alias("fault"), F.lit("").alias("linked")).schema
    out = linked.mapInArrow(write, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema))
    return out.orderBy("conv_id", "after_turn", "step", "turn", "call_id")
