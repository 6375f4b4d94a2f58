"""Linking tool calls to their results, ordering them and checking their arguments, in built-in functions only.

The input tables, of which other columns are ignored:

* calls: ``conv_id``, ``turn``, ``call_id``, ``name``, ``arguments`` (JSON text) and ``depends_on`` (call ids)
* results: ``conv_id``, ``call_id`` and ``content``
* tools: ``name`` and ``parameters``, a JSON Schema of the arguments
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldora.operators.keyed import union_by_name
from saldora.operators.skew import lookup_join, materialize_lookup
from saldora.operators.staging import materialize, materialize_with_metrics

_CALL_KEY = ["conv_id", "call_id"]
# Calls that share an id are compared by these first, so ordering picks the same one without reading arguments.
_ORDERING_COLUMNS = ["turn", "depends_on"]
# The keywords of JSON Schema that are checked, at any depth of the arguments. Others are ignored.
_RULE_SCHEMA = """struct<type: string, enum: array<variant>, minimum: double, maximum: double, maxLength: bigint,
    properties: map<string, variant>, required: array<string>, additionalProperties: boolean, items: variant>"""
_NODE_SCHEMA = (
    f"struct<path: string, value: variant, kind: string, rule: {_RULE_SCHEMA}>"
)
# JSON Schema's name for each type of variant.
_JSON_TYPES = {
    "VOID": "null",
    "BOOLEAN": "boolean",
    "STRING": "string",
    "BIGINT": "integer",
    "DECIMAL": "number",
    "DOUBLE": "number",
    "ARRAY": "array",
    "OBJECT": "object",
}


def link_tool_calls(
    calls: DataFrame, results: DataFrame, tools: DataFrame
) -> DataFrame:
    """One row per conversation and call id: whether it was ``called`` and ``answered``, with what, and in which order.

    ``arguments`` is canonical JSON, with sorted keys and no spacing, or the original text if that is not JSON.
    ``depth`` is the longest chain of calls in the same turn that the call waits for, so ``turn``, ``depth`` and
    ``call_id`` give a topological order. It is null for calls in or behind a cycle and for results without a call.

    Nothing is dropped for being faulty; ``problems`` names what is wrong. Repeated rows count once. If different
    calls or results share an id, the smallest is used. A null id is an id like any other, but is a problem, and
    nothing can depend on it. The result is stored, so reading it again repeats no check.
    """
    schemas, small = materialize_lookup(
        tools.groupBy("name").agg(F.min("parameters").alias("parameters")), width=20
    )
    # Every level of a schema opens a brace, so their number bounds its depth.
    levels = F.regexp_count(F.coalesce("parameters", F.lit("")), F.lit("[{]")).alias(
        "levels"
    )
    declared = schemas.select(
        "name",
        F.try_parse_json("parameters").try_cast(_RULE_SCHEMA).alias("rule"),
        levels,
    )
    # All three sides are grouped by the join's key, so arguments and contents cross the network once.
    paired = (
        _deduplicate_by_id(calls, "call", *_ORDERING_COLUMNS, "name", "arguments")
        .join(_resolve_dependencies(calls), "id", "left")
        .join(
            _deduplicate_by_id(results, "result", "content").hint("shuffle_hash"),
            "id",
            "full",
        )
        .withColumn("name", F.col("call.name"))
    )
    called = F.isnotnull("call")
    answered = F.isnotnull("result")
    link_problems = _true_condition_names(
        missing_id=F.isnull("id.call_id"),
        conflicting_calls=F.col("calls_differ"),
        conflicting_results=F.col("results_differ"),
        missing_result=~answered,
        orphan_result=~called,
        unmet_dependency=F.col("unmet"),
        cyclic_dependency=F.col("cyclic"),
    )
    problems = F.concat(
        link_problems, F.when(called, _validate_arguments()).otherwise(F.array())
    )
    checked = lookup_join(paired, declared, ["name"], small=small, count_keys_in=calls)
    return materialize(
        checked.withColumn("parsed", F.try_parse_json("call.arguments")).select(
            "id.*",
            "call.turn",
            "name",
            F.coalesce(F.to_json("parsed"), "call.arguments").alias("arguments"),
            "result.content",
            called.alias("called"),
            answered.alias("answered"),
            F.when(called & F.isnull("cyclic"), F.coalesce("depth", F.lit(0))).alias(
                "depth"
            ),
            F.sort_array(problems).alias("problems"),
        )
    )


def _deduplicate_by_id(rows: DataFrame, name: str, *columns: str) -> DataFrame:
    """The smallest values of each ``id``. As a struct, the id also joins where a part of it is null."""
    # A hash skips nulls, so it is told where they are.
    digest = F.xxhash64(*columns, *map(F.isnull, columns)).alias("digest")
    return (
        rows.select(
            F.struct(*_CALL_KEY).alias("id"), F.struct(*columns).alias(name), digest
        )
        .groupBy("id")
        .agg(
            F.min(name).alias(name),
            (F.min("digest") < F.max("digest")).alias(f"{name}s_differ"),
        )
    )


def _resolve_dependencies(calls: DataFrame) -> DataFrame:
    """``depth``, ``unmet`` and ``cyclic`` of each ``id`` that waits. The order of turns meets needs of earlier ones."""
    placed = materialize(
        _deduplicate_by_id(calls, "call", *_ORDERING_COLUMNS).select("id.*", "call.*")
    )
    needs = placed.select(
        *_CALL_KEY, "turn", F.explode(F.array_distinct("depends_on")).alias("needed")
    )
    offered = placed.selectExpr(
        "conv_id", "call_id AS needed", "turn AS needed_turn", "true AS found"
    )
    edges = materialize(lookup_join(needs, offered, ["conv_id", "needed"], small=False))
    same_turn = F.expr("found IS NOT NULL AND turn <=> needed_turn")
    unmet = edges.filter(
        ~same_turn & F.expr("(needed_turn < turn) IS NOT TRUE")
    ).selectExpr(*_CALL_KEY, "true AS unmet")
    return (
        union_by_name(
            [
                unmet,
                *_pending_calls_by_depth(
                    edges.filter(same_turn).select(*_CALL_KEY, "needed")
                ),
            ]
        )
        .groupBy(F.struct(*_CALL_KEY).alias("id"))
        .agg(*(F.max(name).alias(name) for name in ("depth", "unmet", "cyclic")))
    )


def _pending_calls_by_depth(edges: DataFrame) -> list[DataFrame]:
    """Kahn's algorithm by layers: for each ``depth``, the calls that still wait when all shallower ones are done.

    A step keeps the edges whose needed call waits itself. When that removes none, the rest are ``cyclic``.
    There are as many steps as the longest chain within one turn has calls.
    """
    layers, remaining = [], None
    for depth in count(1):
        layers.append(edges.select(*_CALL_KEY, F.lit(depth).alias("depth")))
        blocked = edges.selectExpr("conv_id", "call_id AS needed").distinct()
        edges, measured = materialize_with_metrics(
            edges.join(blocked, ["conv_id", "needed"], "semi"), edges=F.count("*")
        )
        if measured["edges"] in (0, remaining):
            return [*layers, edges.select(*_CALL_KEY, F.lit(True).alias("cyclic"))]
        remaining = measured["edges"]


def _validate_arguments() -> Column:
    """What is wrong with the ``parsed`` arguments according to the tool's ``rule``, as ``fault:stops[2].city``.

    Arguments and schema are walked together, a level at a time, so the expression's size does not depend on either.
    """

    def descend(walk: Column, _: Column) -> Column:
        ruled = F.filter(walk["nodes"], lambda node: node["rule"].isNotNull())
        problems = F.concat(walk["problems"], F.flatten(F.transform(ruled, _faults)))
        return F.struct(
            F.flatten(F.transform(ruled, _child_nodes)).alias("nodes"),
            problems.alias("problems"),
        )

    root = _make_node(
        F.lit(None).cast("string"), F.col("parsed"), F.col("rule"), F.lit("object")
    )
    start = F.struct(F.array(root), F.array()).cast(
        f"struct<nodes: array<{_NODE_SCHEMA}>, problems: array<string>>"
    )
    return (
        F.when(F.isnull("levels"), F.lit(["unknown_tool"]))
        .when(_object_as_map(F.col("parsed")).isNull(), F.lit(["malformed_arguments"]))
        .otherwise(
            F.array_compact(
                F.aggregate(F.array_repeat(F.lit(0), F.col("levels")), start, descend)[
                    "problems"
                ]
            )
        )
    )


def _make_node(path: Column, value: Column, rule: Column, kind: Column) -> Column:
    return F.struct(
        path.alias("path"), value.alias("value"), kind.alias("kind"), rule.alias("rule")
    )


def _child_nodes(node: Column) -> Column:
    """The members of an object or the elements of an array, each with the part of the schema that rules it."""
    path = node["path"]
    value = node["value"]
    rule = node["rule"]

    def member(entry: Column) -> Column:
        name, content = entry["key"], entry["value"]
        schema = F.try_element_at(rule["properties"], name)
        return _make_node(
            F.concat_ws(".", path, name),
            content,
            schema.try_cast(_RULE_SCHEMA),
            _json_type(content),
        )

    def element(content: Column, index: Column) -> Column:
        place = F.format_string("%s[%s]", path, index)
        return _make_node(
            place, content, rule["items"].try_cast(_RULE_SCHEMA), _json_type(content)
        )

    return (
        F.when(
            node["kind"] == "object",
            F.transform(F.map_entries(_object_as_map(value)), member),
        )
        .when(
            node["kind"] == "array",
            F.transform(value.try_cast("array<variant>"), element),
        )
        .otherwise(F.array())
    )


def _faults(node: Column) -> Column:
    """The problems of one value, without those of its children; nulls stand for checks that passed."""
    path, value, kind, rule = (
        node[field] for field in ("path", "value", "kind", "rule")
    )
    number = F.when(kind.isin("integer", "number"), value.try_cast("double"))
    # A list of types reaches here as its JSON text, in which no type's name is part of another's.
    fits = (
        rule["type"].contains(kind)
        | (rule["type"].contains("number") & (kind == "integer"))
        | (
            rule["type"].contains("integer")
            & (kind == "number")
            & (number == F.rint(number))
        )
    )
    choices = F.transform(
        rule["enum"], lambda choice: F.coalesce(F.to_json(choice), F.lit("null"))
    )
    fault = (
        F.when(~fits, "wrong_type")
        .when(
            ~F.array_contains(choices, F.coalesce(F.to_json(value), F.lit("null"))),
            "not_in_enum",
        )
        .when((number < rule["minimum"]) | (number > rule["maximum"]), "out_of_range")
        .when(
            (kind == "string")
            & (F.length(value.try_cast("string")) > rule["maxLength"]),
            "too_long",
        )
    )

    def for_each(name: str, members: Column) -> Column:
        named = F.transform(
            members,
            lambda member: F.concat(F.lit(f"{name}:"), F.concat_ws(".", path, member)),
        )
        return F.coalesce(named, F.array())

    given = F.map_keys(_object_as_map(value))
    declared = F.coalesce(F.map_keys(rule["properties"]), F.array())
    return F.concat(
        F.array(F.concat(fault, F.lit(":"), path)),
        for_each("missing_argument", F.array_except(rule["required"], given)),
        for_each(
            "unexpected_argument",
            F.when(~rule["additionalProperties"], F.array_except(given, declared)),
        ),
    )


def _object_as_map(value: Column) -> Column:
    """A JSON object as a map; null for any other value."""
    return value.try_cast("map<string, variant>")


def _json_type(value: Column) -> Column:
    names = F.create_map(
        *(F.lit(name) for pair in _JSON_TYPES.items() for name in pair)
    )
    variant_type = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    return F.coalesce(F.try_element_at(names, variant_type), F.lit("null"))


def _true_condition_names(**conditions: Column) -> Column:
    """The names of the conditions that hold."""
    return F.array_compact(
        F.array(*(F.when(holds, name) for name, holds in conditions.items()))
    )
