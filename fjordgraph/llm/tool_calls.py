"""Linking tool calls in conversations to their results.

Calls and results meet in a hash join on conversation and call id. A call may use another call's result by
the argument value ``{"$result": "<call id>"}``; calls are ordered so that each comes after those it uses.
Self-joins of these references double the distance they span, so a chain of a thousand calls takes ten.
Arguments are checked against the tool's JSON schema, and every linked call is written as canonical JSON:
sorted keys, no spaces, characters as they are.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored

REFERENCE = "$result"
_TYPES = {
    "object": dict, "array": list, "string": str, "boolean": bool, "integer": int, "number": (int, float), "null": type(None),
}


def canonical_json(value: Any) -> str:
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def references(value: Any) -> list[str]:
    """Ids of the calls whose results ``value`` uses."""
    if isinstance(value, dict):
        if set(value) == {REFERENCE} and isinstance(value[REFERENCE], str):
            return [value[REFERENCE]]
        return [r for v in value.values() for r in references(v)]
    return [r for v in value for r in references(v)] if isinstance(value, list) else []


def _is_a(value: Any, kind: str) -> bool:
    return isinstance(value, _TYPES[kind]) and not (isinstance(value, bool) and kind in ("integer", "number"))


def schema_errors(value: Any, schema: dict | bool, at: str = "$") -> list[str]:
    """What in ``value`` breaks the schema: types, required and unknown properties, choices, bounds, items.

    A reference to another call's result fits any schema. ``true`` allows everything, ``false`` nothing.
    """
    if schema is True or isinstance(value, dict) and set(value) == {REFERENCE}:
        return []
    if schema is False:
        return [f"{at}: not allowed"]
    kind = schema.get("type", [])
    kinds = kind if isinstance(kind, list) else [kind]
    if kinds and not any(_is_a(value, k) for k in kinds):
        return [f"{at}: not of type {' or '.join(kinds)}"]
    errors = [] if "enum" not in schema or value in schema["enum"] else [f"{at}: not among the choices"]
    if _is_a(value, "number"):
        if value < schema.get("minimum", value) or value > schema.get("maximum", value):
            errors.append(f"{at}: out of bounds")
    if isinstance(value, dict):
        known = schema.get("properties", {})
        errors += [f"{at}.{name}: missing" for name in schema.get("required", []) if name not in value]
        for name in sorted(value):
            if name in known:
                errors += schema_errors(value[name], known[name], f"{at}.{name}")
            elif schema.get("additionalProperties") is False:
                errors.append(f"{at}.{name}: unknown")
    if isinstance(value, list) and "items" in schema:
        errors += [e for i, v in enumerate(value) for e in schema_errors(v, schema["items"], f"{at}[{i}]")]
    return errors


def _checked(value: Any, schema: str | None) -> list[str]:
    if schema is None:
        return ["unknown tool"]
    try:
        return schema_errors(value, json.loads(schema))
    except (ValueError, TypeError, AttributeError, KeyError, RecursionError):
        return ["the tool's schema can't be used"]


def _read_call(row: tuple) -> tuple[list[str], list[str], str]:
    """Errors, ids of the calls used, and the record. Arguments that can't be written as JSON stay as their text."""
    call_id, name, arguments, schema, result = row
    frame = {"id": call_id, "name": name, "result": result}
    try:
        value = json.loads(arguments or "{}")
        # Fails for numbers beyond all bounds, halves of characters and what is nested too deeply.
        record = canonical_json({**frame, "arguments": value})
        record.encode("utf-8")
        errors, used = [e.encode("utf-8", "replace").decode() for e in _checked(value, schema)], sorted(set(references(value)))
    except (ValueError, RecursionError):
        missing = ["unknown tool"] if schema is None else []
        return [*missing, "arguments are not JSON"], [], canonical_json({**frame, "arguments": arguments})
    return errors, used, record


def _steps(calls: DataFrame) -> DataFrame:
    """``(conv_id, call_id, step)``: 0 for calls that use no result, else one more than the latest they use.

    References to unknown calls are ignored. Calls on a circle, or behind one, are left out: from them a
    path leads on for more calls than the conversation has.
    """
    key = ["conv_id", "call_id"]
    known = calls.select(*key)
    uses = calls.select(*key, F.explode("uses").alias("used")).distinct()
    real = known.withColumnRenamed("call_id", "used")
    ways = [stored(uses.join(real, ["conv_id", "used"], "left_semi").select(*key, "used"), "call_uses")]
    most = calls.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
    # The n-th table leads from each call to those that it uses over 2 ** n references.
    while not ways[-1].isEmpty() and 2 ** (len(ways) - 1) <= most:
        far = ways[-1].select("conv_id", F.col("call_id").alias("used"), F.col("used").alias("beyond"))
        ways.append(stored(ways[-1].join(far, ["conv_id", "used"]).select(*key, F.col("beyond").alias("used")).distinct(), "call_uses"))
    placed = known.join(ways.pop(), key, "left_anti").select(*key, F.col("call_id").alias("at"), F.lit(0).alias("step"))
    for distance, way in reversed(list(enumerate(ways))):
        on = way.select("conv_id", F.col("call_id").alias("at"), "used")
        moved = stored(placed.join(on, ["conv_id", "at"]).select(*key, F.col("used").alias("at"), (F.col("step") + 2**distance).alias("step")).distinct(), "call_steps")
        placed = placed.join(moved, key, "left_anti").select(*moved.columns).union(moved)
    return placed.select(*key, "step").distinct()


def link_tool_calls(turns: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per tool call and per result without a call.

    ``turns`` has ``conv_id, turn, text``, ``calls`` (array of ``id, name, arguments``) on turns that call
    tools, and ``call_id`` on turns that hold a result. ``tools`` has ``name`` and ``parameters``, a JSON
    schema. Other columns are ignored.

    Columns: ``conv_id, turn, position, call_id, name, result_turn, step, status, errors, record``. Reading a
    conversation by ``step, turn, position`` gives every call after those it uses; ``step`` is null on
    circles. ``status`` is ``linked``, ``no_result``, ``no_call``, ``invalid`` (see ``errors``), ``circular``,
    ``repeated_id`` (a later call with an id already used in the conversation) or ``no_id``. The first of
    several results for one call counts, and the smallest of several schemas for one tool. Arguments that are
    no JSON, hold a number beyond all bounds or half a character, or are nested too deeply, and tools whose
    schema can't be used make a call ``invalid``. Null arguments are an empty object. Repeated turns count as
    one for calls that have an id; an empty table gives an empty result.
    """
    calls = turns.select("conv_id", "turn", F.posexplode("calls").alias("position", "call")).select(
        "conv_id", "turn", "position", F.col("call.id").alias("call_id"), F.col("call.name").alias("name"), F.col("call.arguments").alias("arguments")
    )
    key = ["conv_id", "call_id"]
    place = F.struct("turn", "position")
    ids = calls.where("conv_id IS NOT NULL AND call_id IS NOT NULL")
    first = ids.groupBy(*key).agg(F.min(F.struct("turn", "position", "name", "arguments")).alias("call")).select(*key, "call.*")
    results = turns.where("conv_id IS NOT NULL AND call_id IS NOT NULL").groupBy(*key).agg(F.min(F.struct("turn", "text")).alias("result"))
    linked = first.join(results.hint("shuffle_hash"), key, "full_outer")
    described = linked.join(tools.groupBy("name").agg(F.min("parameters").alias("parameters")), "name", "left")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = batch[["call_id", "name", "arguments", "parameters", "text"]].astype(object)
            found = [_read_call(r) for r in rows.where(rows.notna(), None).itertuples(index=False, name=None)]
            batch[["errors", "uses", "record"]] = pd.DataFrame(found, columns=["errors", "uses", "record"], index=batch.index)
            yield batch.drop(columns=["arguments", "parameters", "text"])

    plain = described.select(*key, "turn", "position", "name", "arguments", "parameters", F.col("result.turn").alias("result_turn"), F.col("result.text").alias("text"))
    kinds = dict(plain.dtypes)
    schema = ", ".join(f"{c} {kinds[c]}" for c in [*key, "turn", "position", "name", "result_turn"])
    checked = stored(plain.where("position IS NOT NULL").mapInPandas(read, f"{schema}, errors array<string>, uses array<string>, record string"), "tool_calls")
    status = (
        F.when(F.size("errors") > 0, "invalid").when(F.col("step").isNull(), "circular").when(F.col("result_turn").isNull(), "no_result").otherwise("linked")
    )
    columns = ["conv_id", "turn", "position", "call_id", "name", "result_turn", "step", "status", "errors", "record"]
    good = checked.join(_steps(checked), key, "left").withColumn("status", status).select(*columns)
    orphans = plain.where("position IS NULL").withColumn("status", F.lit("no_call"))
    later = ids.join(first.select(*key, place.alias("kept")), key).where(place != F.col("kept")).withColumn("status", F.lit("repeated_id"))
    nameless = calls.where("conv_id IS NULL OR call_id IS NULL").withColumn("status", F.lit("no_id"))
    for rest in (orphans, later, nameless):
        good = good.unionByName(rest.select(*[c for c in rest.columns if c in columns]), allowMissingColumns=True)
    return good
