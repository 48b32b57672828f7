"""Tests for linking, ordering, validating and serializing tool calls. All turns are synthetic."""

import json

import pytest

from shelfcast.llm.json_values import (
    to_canonical_json,
    parse,
    validate_schema_keywords,
    find_violations,
)
from shelfcast.llm.tool_calls import link_tool_calls, build_transcripts
from tests.llm.corpus import table

BASE_TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TOOL_TURN_SCHEMA = (
    f"{BASE_TURN_SCHEMA}, tool_calls array<struct<id: string, name: string, arguments: string>>,"
    " tool_call_id string"
)
ADD_TOOL_SCHEMA = {
    "type": "object",
    "properties": {"a": {"type": "integer", "minimum": 0}, "b": {"type": "integer"}},
    "required": ["a"],
    "additionalProperties": False,
}


def add(call_id: str | None, uses: str | None = None) -> tuple:
    return call_id, "add", json.dumps({"a": {"$result": uses} if uses else 1})


def linked(spark, *turns: tuple) -> list:
    """Link (role, payload) turns. A payload is text, a list of calls or the answered call's ID."""
    rows = [
        (
            1,
            turn_index,
            role,
            payload if role == "user" else None,
            payload if role == "assistant" else None,
            payload if role == "tool" else None,
        )
        for turn_index, (role, payload) in enumerate(turns)
    ]
    linked_df = link_tool_calls(
        table(spark, reversed(rows), TOOL_TURN_SCHEMA), {"add": ADD_TOOL_SCHEMA}
    )
    return linked_df.orderBy("position").collect()


def test_orders_calls_by_dependency_and_results_after_their_calls(spark):
    rows = linked(
        spark,
        ("tool", "b"),
        ("user", "sum please"),
        ("assistant", [add("c", uses="b"), add("b", uses="a"), add("a"), add("d")]),
        ("tool", "d"),
        ("tool", "c"),
        ("user", "and?"),
        ("tool", "a"),
        ("assistant", [add("e", uses="c")]),
        ("tool", "e"),
    )
    assert [row.position for row in rows] == list(range(12))
    assert "".join(row.call_id or "-" for row in rows) == "-aaddbbcc-ee"
    assert [row.kind for row in rows[1:3]] == ["call", "result"]
    assert not any(row.problems for row in rows)
    assert rows[1].json == (
        '{"role":"assistant","tool_call":{"arguments":{"a":1},"id":"a","name":"add"}}'
    )


def test_reports_validation_errors_without_dropping_rows(spark):
    calls = [
        add("ring", uses="ring"),
        add("early", uses="late"),
        ("typo", "ad", "{"),
        ("wrong", "add", '{"b": true, "c": 1}'),
        add(None),
    ]
    results = [
        ("tool", call_id)
        for call_id in ("ring", "early", "typo", "wrong", "typo", "nobody")
    ]
    rows = linked(
        spark, ("assistant", calls), *results, ("assistant", [add("late"), add("typo")])
    )
    assert len(rows) == 13
    assert [(row.call_id, *row.problems) for row in rows if row.problems] == [
        ("early", "unresolved_reference"),
        ("typo", "unknown_tool", "invalid_json"),
        ("wrong", "$.a:required", "$.b:type", "$.c:unexpected"),
        (None, "missing_id", "unanswered_call"),
        ("ring", "circular_reference"),
        ("typo", "repeated_result"),
        ("nobody", "orphan_result"),
        ("late", "unanswered_call"),
        ("typo", "repeated_id"),
    ]


def test_equivalent_json_has_same_canonical_form():
    variants = ['{"b": [1.0, "\\u00e9\\n"], "a": 1e2}', '{"a":100,"b":[1,"é\\u000a"]}']
    assert {to_canonical_json(parse(text)) for text in variants} == {
        '{"a":100,"b":[1,"é\\n"]}'
    }


@pytest.mark.parametrize(
    "text", ["NaN", "1e999", '{"a":1,"a":2}', '"\\ud800"', "[" * 100_000], ids=len
)
def test_rejects_json_without_canonical_form(text):
    with pytest.raises(ValueError):
        parse(text)


@pytest.mark.parametrize(
    ("value", "schema", "broken"),
    [
        (
            [1, "x", 2.5],
            {"items": {"type": "number"}, "maxItems": 2},
            ["$:maxItems", "$[1]:type"],
        ),
        (True, {"enum": [1, "a"]}, ["$:enum"]),
        ("ab", {"pattern": "^b", "minLength": 2, "minimum": 5}, ["$:pattern"]),
        (None, {"anyOf": [{"type": "string"}, {"type": ["null", "array"]}]}, []),
        ({"a": -1}, ADD_TOOL_SCHEMA, ["$.a:minimum"]),
    ],
)
def test_finds_schema_violations(value, schema, broken):
    assert list(find_violations(value, schema)) == broken


def test_rejects_unsupported_schema_keyword():
    with pytest.raises(ValueError, match="oneOf"):
        validate_schema_keywords({"properties": {"a": {"oneOf": []}}})


def test_splits_long_conversation_into_ordered_parts(spark):
    turns_df = table(
        spark, [(1, n, "user", str(n)) for n in range(3000)], BASE_TURN_SCHEMA
    )
    parts = (
        build_transcripts(link_tool_calls(turns_df, {}), 1000).orderBy("part").collect()
    )
    texts = [
        message["content"]
        for row in parts
        for message in json.loads(row.json)["messages"]
    ]
    assert len(parts) == 3 and texts == [str(n) for n in range(3000)]
    assert all(to_canonical_json(parse(row.json)) == row.json for row in parts)


def test_handles_edge_case_rows(spark):
    rows = [
        (None, None, None, "last", None, None),
        (None, 1, "assistant", None, [None, ("a", "add", None)], None),
        (None, 0, "tool", "x" * 500_000, None, "a"),
        (2, 0, "user", None, [], None),
        (2, 0, "user", None, [], None),
        (2, 0, "user", "tie", None, None),
    ]
    messages_df = table(
        spark,
        [(*row, 0, 0) for row in rows],
        f"{TOOL_TURN_SCHEMA}, place int, json int",
    )
    actual = (
        link_tool_calls(messages_df, {"add": {}})
        .orderBy("conv_id", "position")
        .collect()
    )
    assert [(row.conv_id, row.position, row.kind, *row.problems) for row in actual] == [
        (None, 0, "call", "missing_id", "unknown_tool", "unanswered_call"),
        (None, 1, "call"),
        (None, 2, "result"),
        (None, 3, "text", "unknown_role"),
        (2, 0, "text"),
        (2, 1, "text"),
    ]
    assert build_transcripts(link_tool_calls(messages_df.limit(0), {})).collect() == []
