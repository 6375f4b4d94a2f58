"""Tests for tool call linking and transcripts. All conversations, tools and calls are synthetic."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from saldora.llm.tool_calls import link_tool_calls
from saldora.llm.transcripts import build_canonical_transcripts
from saldora.operators.staging import materialize
from saldora.sources.ledger import from_records
from tests.support import collect_sorted_rows

CALL_SCHEMA = "conv_id bigint, turn bigint, call_id string, name string, arguments string, depends_on array<string>"
RESULT_SCHEMA = "conv_id bigint, call_id string, content string"
TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
WEATHER_TOOL_SCHEMA = {
    "properties": {
        "city": {"type": "string", "maxLength": 5},
        "days": {"type": "integer", "minimum": 1, "maximum": 7},
        "unit": {"enum": ["C", "F", 1]},
        "near": {"type": ["object", "null"]},
    },
    "required": ["city"],
    "additionalProperties": False,
}
TRIP_TOOL_SCHEMA = {
    "type": "object",
    "properties": {
        "stops": {"type": "array", "items": {"type": "object", **WEATHER_TOOL_SCHEMA}},
        "grid": {"items": {"items": {"type": "integer"}}},
    },
    "additionalProperties": {},
}


def table(spark, rows, schema):
    conflicting_columns = (
        "depth",
        "problems",
        "id",
        "call",
        "message",
        "part",
        "size",
        "schema",
    )
    return from_records(spark, rows, schema).withColumns(
        dict.fromkeys(conflicting_columns, F.lit("extra"))
    )


def run_link_tool_calls(spark, calls, results=None):
    results = (
        [(call[0], call[2], "done") for call in calls] if results is None else results
    )
    schemas = [
        ("weather", json.dumps(WEATHER_TOOL_SCHEMA)),
        ("trip", json.dumps(TRIP_TOOL_SCHEMA)),
        ("any", None),
    ]
    tools_df = table(spark, schemas, "name string, parameters string")
    return link_tool_calls(
        table(spark, calls, CALL_SCHEMA), table(spark, results, RESULT_SCHEMA), tools_df
    )


def test_validates_arguments_against_schema(spark):
    cases = {
        '{"city": "Oslo", "days": 2.0, "unit": "C", "near": null}': [],
        '{"city": "Oslo", "unit": 1, "near": {"x": 1}}': [],
        '{"days": 9, "near": []}': [
            "missing_argument:city",
            "out_of_range:days",
            "wrong_type:near",
        ],
        '{"city": null, "days": "2", "unit": "1"}': [
            "not_in_enum:unit",
            "wrong_type:city",
            "wrong_type:days",
        ],
        '{"city": "Bergen", "days": 1.5, "x": 0}': [
            "too_long:city",
            "unexpected_argument:x",
            "wrong_type:days",
        ],
        **dict.fromkeys(
            ['{"city": ', "[1]", '{"city": "a", "city": "b"}', "", None],
            ["malformed_arguments"],
        ),
    }
    linked_df = run_link_tool_calls(
        spark,
        [
            (1, turn, f"c{turn}", "weather", arguments, None)
            for turn, arguments in enumerate(cases)
        ],
    )
    assert [
        problems for _, problems in collect_sorted_rows(linked_df, "turn", "problems")
    ] == list(cases.values())


def test_reports_nested_argument_errors_by_path(spark):
    cases = {
        '{"stops": [{"city": "Oslo"}], "grid": [[1, 2], []], "free": {"a": [null]}}': [],
        '{"stops": [{"city": "Oslo", "x": 1}, {"days": 9}, null]}': [
            "missing_argument:stops[1].city",
            "out_of_range:stops[1].days",
            "unexpected_argument:stops[0].x",
            "wrong_type:stops[2]",
        ],
        '{"stops": {"city": 1}, "grid": [[1], [2, "3"]]}': [
            "wrong_type:grid[1][1]",
            "wrong_type:stops",
        ],
    }
    linked_df = run_link_tool_calls(
        spark,
        [
            (1, turn, f"c{turn}", "trip", arguments, None)
            for turn, arguments in enumerate(cases)
        ],
    )
    assert [
        problems for _, problems in collect_sorted_rows(linked_df, "turn", "problems")
    ] == list(cases.values())


@pytest.mark.usefixtures("as_if_huge")
def test_computes_longest_path_depth_and_flags_invalid_dependencies(spark):
    dependencies = {
        "a": "bd",
        "b": "c",
        "c": "d",
        "d": "e",
        "p": "q",
        "q": "p",
        "r": "qd",
        "s": "s",
        "t": "?",
        "u": "z",
    }
    calls = [
        (1, 5, call_id, "any", "{}", list(depends_on))
        for call_id, depends_on in dependencies.items()
    ]
    calls += [
        (1, 4, "e", "any", "{}", []),
        (1, 6, "z", "other", "{}", []),
        (2, 5, "a", "any", "{}", ["b"]),
    ]
    assert collect_sorted_rows(
        run_link_tool_calls(spark, calls), "conv_id", "call_id", "depth", "problems"
    ) == [
        *((1, call_id, depth, []) for call_id, depth in zip("abcde", (3, 2, 1, 0, 0))),
        *((1, call_id, None, ["cyclic_dependency"]) for call_id in "pqrs"),
        *((1, call_id, 0, ["unmet_dependency"]) for call_id in "tu"),
        (1, "z", 0, ["unknown_tool"]),
        (2, "a", 0, ["unmet_dependency"]),
    ]


def test_handles_duplicate_conflicting_missing_and_null_ids(spark):
    calls = [(1, "same", "{}")] * 2 + [
        (1, "two", "{}"),
        (1, "two", "{ }"),
        (1, "open", "{}"),
        (None, None, "{}"),
    ]
    results = [(1, "same", None)] * 2 + [
        (1, "two", "x"),
        (1, "two", "y"),
        (2, "open", ""),
        (None, None, "z"),
    ]
    linked_df = run_link_tool_calls(
        spark,
        [
            (conv_id, None, call_id, "any", arguments, None)
            for conv_id, call_id, arguments in calls
        ],
        results,
    )
    assert collect_sorted_rows(
        linked_df, "conv_id", "call_id", "content", "problems"
    ) == [
        (None, None, "z", ["missing_id"]),
        (1, "open", None, ["missing_result"]),
        (1, "same", None, []),
        (1, "two", "x", ["conflicting_calls", "conflicting_results"]),
        (2, "open", "", ["orphan_result"]),
    ]


def test_conflicting_calls_use_dependencies_of_retained_call(spark):
    calls = [
        (1, 1, "a", "weather", '{"city": "Oslo"}', ["b"]),
        (1, 1, "a", "any", "{}", ["c"]),
    ]
    assert collect_sorted_rows(
        run_link_tool_calls(spark, [*calls, (1, 1, "b", "any", "{}", [])]),
        "call_id",
        "name",
        "depth",
        "problems",
    ) == [
        ("a", "weather", 1, ["conflicting_calls"]),
        ("b", "any", 0, []),
    ]


def test_builds_canonical_transcripts_and_splits_long_conversations(spark):
    calls = [
        (1, 1, "a", "any", '{ "z": [1, {"y": null, "b": "é"}], "a": true }', ["b"]),
        (1, 1, "b", "any", "{", []),
    ]
    linked_df = materialize(run_link_tool_calls(spark, calls))
    turns = [
        (1, 2, "user", 'x"\n' * 50_000),
        (1, 1, "assistant", None),
        (1, None, None, "?"),
    ]
    turns += [(None, 0, "user", "")] * 2
    expected = [
        {"role": "assistant", "content": ""},
        {
            "role": "assistant",
            "tool_calls": [{"id": "b", "name": "any", "arguments": "{"}],
        },
        {"role": "tool", "tool_call_id": "b", "content": "done"},
        {
            "role": "assistant",
            "tool_calls": [
                {"id": "a", "name": "any", "arguments": json.loads(calls[0][4])}
            ],
        },
        {"role": "tool", "tool_call_id": "a", "content": "done"},
        {"role": "user", "content": turns[0][3]},
        {"role": "unknown", "content": "?"},
    ]
    null_id_row, transcript_row = collect_sorted_rows(
        build_canonical_transcripts(table(spark, turns, TURN_SCHEMA), linked_df)
    )
    canonical_json = json.dumps(
        expected, sort_keys=True, separators=(",", ":"), ensure_ascii=False
    )
    assert transcript_row == (
        1,
        0,
        canonical_json,
        7,
        2,
        ["malformed_arguments"],
        False,
    ) and null_id_row[3:] == (2, 0, [], True)
    parts_df = build_canonical_transcripts(
        table(spark, turns, TURN_SCHEMA), linked_df, part_messages=3
    ).filter("conv_id = 1")
    assert [json.loads(row[2]) for row in collect_sorted_rows(parts_df)] == [
        expected[:3],
        expected[3:6],
        expected[6:],
    ]


def test_empty_input_returns_no_transcripts(spark):
    assert build_canonical_transcripts(
        table(spark, [], TURN_SCHEMA), run_link_tool_calls(spark, [])
    ).isEmpty()
