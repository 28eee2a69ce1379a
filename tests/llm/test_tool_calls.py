"""Test tool call linking, ordering and validation. All conversations are synthetic."""

import json

import pytest
from pyspark.sql.functions import parse_json

from tests.llm.corpus import with_conflicting_columns
from tests.support import make_df, get_physical_plan, settings
from tracewright.llm.json_schema import find_schema_violations
from tracewright.llm.tool_calls import CALLS_TYPE, format_conversations

MESSAGE_SCHEMA = f"conv_id long, turn long, role string, text string, tool_calls {CALLS_TYPE}, tool_call_id string"
TOOLS = [
    ("add", '{"required": ["a"], "properties": {"a": {"type": "number"}}}')
] * 2 + [("free", None), (None, "{}")]


def make_message(conv_id, turn, text, role="user"):
    return conv_id, turn, role, text, None, None


def make_tool_call(call_id, *depends_on, name="add", arguments='{"a": 1}'):
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": list(depends_on) or None,
    }


def make_tool_request(conv_id, turn, *calls, text=None):
    return conv_id, turn, "assistant", text, list(calls), None


def make_tool_response(conv_id, turn, call_id, text="ok"):
    return conv_id, turn, "tool", text, None, call_id


def assert_violations(spark, cases):
    cases_df = make_df(
        spark,
        "value string, schema string",
        [(json.dumps(value), json.dumps(schema)) for value, schema, _ in cases],
    )
    result_rows = cases_df.select(
        find_schema_violations(parse_json("value"), parse_json("schema"))
    ).collect()
    assert [row[0] for row in result_rows] == [expected for _, _, expected in cases]


ROWS = [
    make_message(1, 0, 'é "x"\n'),
    make_tool_request(
        1,
        1,
        make_tool_call("c", arguments='{ "b": {"z": [1, null], "y": 2.50}, "a": 1 }'),
        text="wait",
    ),
    make_tool_response(1, 2, "c"),
    make_tool_request(
        2,
        1,
        make_tool_call("d", "b", "c"),
        make_tool_call("c", "a"),
        make_tool_call("b"),
        make_tool_call("a"),
    ),
    *(
        make_tool_response(2, turn, call_id)
        for turn, call_id in zip((0, 2, 3, 5000), "dcab")
    ),
    make_message(2, 4, "thanks"),
    make_tool_request(
        3,
        0,
        make_tool_call("a", "b"),
        make_tool_call("b", "a"),
        make_tool_call("c", "later", "absent"),
        make_tool_call("d", name="other"),
        make_tool_call(None),
    ),
    make_tool_request(
        3,
        1,
        make_tool_call("later", "c", arguments="{oops"),
        make_tool_call("c", arguments='{"a": "1"}'),
        make_tool_call("e", name="free"),
    ),
    *(
        make_tool_response(3, 2 + i, call_id)
        for i, call_id in enumerate(["a", "b", "c", "d", "later", "a", "stray"])
    ),
    make_message(None, 1, "x" * 2_000_000),
    make_message(None, 1, None, role=None),
    make_tool_request(None, 2, make_tool_call("a")),
    make_tool_request(None, 3, text=""),
    make_tool_response(None, 4, "a", text=None),
    make_message(4, None, "no turn"),
]


@pytest.fixture(scope="module")
def formatted(spark):
    messages_df = with_conflicting_columns(
        make_df(spark, MESSAGE_SCHEMA, ROWS[::-1] + ROWS), "json", "place", "link"
    )
    result_df = format_conversations(
        messages_df, make_df(spark, "name string, parameters string", TOOLS)
    )
    return {(row.conv_id, row.part): row for row in result_df.collect()}


def test_outputs_canonical_json_and_deduplicates_rows(formatted):
    calls = [
        {
            "id": "c",
            "name": "add",
            "arguments": {"a": 1, "b": {"y": 2.5, "z": [1, None]}},
        }
    ]
    messages = [
        {"role": "user", "content": 'é "x"\n'},
        {"role": "assistant", "content": "wait", "tool_calls": calls},
        {"role": "tool", "content": "ok", "tool_call_id": "c"},
    ]
    canonical_json = json.dumps(
        {"messages": messages},
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
    )
    assert tuple(formatted[1, 0]) == (1, 0, canonical_json, 3, 1, 1, [], True, 0)


def test_calls_are_topologically_sorted_and_results_follow_call_order(formatted):
    tool_request, *later_messages = json.loads(formatted[2, 0].json)["messages"]
    assert [call["id"] for call in tool_request["tool_calls"]] == list("bacd")
    assert [message.get("tool_call_id") for message in later_messages] == [
        *"bacd",
        None,
    ]
    assert formatted[2, 0].valid


def test_reports_all_validation_errors_without_dropping_data(formatted):
    assert sorted(formatted[3, 0].problems) == [
        "a: cyclic dependency",
        "a: repeated result",
        "b: cyclic dependency",
        "c: $.a: type",
        "c: reused id",
        "c: unmet dependency absent",
        "c: unmet dependency later",
        "d: unknown tool",
        "e: no result",
        "later: arguments are not JSON",
        "no id",
        "stray: result without a call",
    ]
    assert (
        formatted[3, 0][3:6] == (9, 8, 5)
        and '"arguments":"{oops"' in formatted[3, 0].json
    )


def test_preserves_nulls_tied_turns_and_long_texts(formatted):
    assert set(formatted) == {(1, 0), (2, 0), (3, 0), (None, 0), (4, None)}
    assert (
        formatted[None, 0][3:] == (5, 1, 1, [], True, 0)
        and len(formatted[None, 0].json) > 2_000_000
    )


def test_splits_long_conversation_using_hash_joins_without_python_udfs(spark):
    rows = [
        make_tool_request(1, turn, make_tool_call(f"c{turn}"))
        for turn in range(0, 40, 2)
    ]
    rows += [make_tool_response(1, turn + 21, f"c{turn}") for turn in range(0, 40, 2)]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        tools_df = make_df(spark, "name string, parameters string", TOOLS)
        parts_df = format_conversations(
            make_df(spark, MESSAGE_SCHEMA, rows), tools_df, turns_per_part=10
        )
        assert sorted(parts_df.select("part", "n_messages", "valid").collect()) == [
            (part, 10, True) for part in range(4)
        ]
        assert "ShuffledHashJoin" in get_physical_plan(
            parts_df
        ) and "Python" not in get_physical_plan(parts_df)


def test_splits_skewed_turns_into_pieces_preserving_order(spark):
    rows = [
        make_message(None, turn, f"remark {i}")
        for turn in (None, 0, 1)
        for i in range(200)
    ]
    rows += [
        make_tool_request(None, 1, make_tool_call("a")),
        make_tool_response(None, 2, "a"),
        *[make_message(1, 0, "a"), make_message(1, 1, "b")] * 100,
    ]
    messages_df = make_df(spark, MESSAGE_SCHEMA, rows)
    tools_df = make_df(spark, "name string, parameters string", TOOLS)
    split_rows, unsplit_rows = (
        format_conversations(messages_df, tools_df, messages_per_piece=size)
        .orderBy("conv_id", "part", "piece")
        .collect()
        for size in (20, 1000)
    )

    def flatten_messages(pieces):
        return [
            message
            for piece in pieces
            for message in json.loads(piece.json)["messages"]
        ]

    assert (
        len(unsplit_rows) == 3
        and flatten_messages(split_rows) == flatten_messages(unsplit_rows)
        and len(flatten_messages(split_rows)) == 604
    )
    assert max(piece.n_messages for piece in split_rows) <= 40
    assert [piece.n_messages for piece in split_rows if piece.conv_id == 1] == [2]


def test_empty_input_returns_no_rows(spark):
    tools_df = make_df(spark, "name string, parameters string", [])
    assert (
        format_conversations(make_df(spark, MESSAGE_SCHEMA, []), tools_df).collect()
        == []
    )


def test_validates_schema_keywords_at_any_depth(spark):
    nested_schema = {
        "properties": {
            "a": {
                "items": {"required": ["b"], "properties": {"b": {"type": "boolean"}}}
            }
        }
    }
    cases = [
        (2.0, {"type": "integer", "minimum": 2, "maximum": 2}, []),
        (2.5, {"type": "integer", "maximum": 2}, ["$: type", "$: maximum"]),
        (
            "1",
            {"type": ["number", "null"], "minimum": 5, "minLength": 2},
            ["$: type", "$: minLength"],
        ),
        (
            {"a": None},
            {"required": ["a"], "properties": {"a": {"type": ["number", "null"]}}},
            [],
        ),
        ({"a": None}, {"properties": {"a": {"type": "string"}}}, ["$.a: type"]),
        ({"y": 1, "x": 2}, {"enum": [{"x": 2, "y": 1}]}, []),
        (
            "1",
            {"enum": [1, None], "const": 1, "maxLength": 0},
            ["$: enum", "$: const", "$: maxLength"],
        ),
        (
            [1, 2],
            {"type": "array", "maxItems": 1, "items": {"minimum": 2}},
            ["$: maxItems", "$[0]: minimum"],
        ),
        (
            {"a": 1, "b": 2},
            {"properties": {"a": {}}, "additionalProperties": False},
            ["$.b: not allowed"],
        ),
        (
            {"a": [{"b": True}, {}, {"b": 0}]},
            nested_schema,
            ["$.a[1].b: required", "$.a[2].b: type"],
        ),
    ]
    assert_violations(spark, cases)


def test_validates_bounds_patterns_and_positional_items(spark):
    item_schemas = [{"type": "number"}, {"type": "string"}]
    cases = [
        (
            2,
            {"exclusiveMinimum": 2, "exclusiveMaximum": 2},
            ["$: exclusiveMinimum", "$: exclusiveMaximum"],
        ),
        (0.3, {"multipleOf": 0.1, "exclusiveMinimum": 0}, []),
        (1_000_000_000_001, {"multipleOf": 2}, ["$: multipleOf"]),
        (1, {"multipleOf": 0}, []),
        ("ab12", {"pattern": "[0-9]+$", "format": "word"}, []),
        ("12ab", {"pattern": "[0-9]+$"}, ["$: pattern"]),
        (
            [{"a": 1, "b": 2}, {"b": 2, "a": 1.0}],
            {"uniqueItems": True},
            ["$: uniqueItems"],
        ),
        ([1, "1"], {"uniqueItems": True, "prefixItems": item_schemas}, []),
        (
            [1, 2, 3],
            {"prefixItems": item_schemas, "items": False},
            ["$[1]: type", "$[2]: not allowed"],
        ),
        ([1, 2, 3], {"items": item_schemas}, ["$[1]: type"]),
        (
            {"a": 1},
            {"minProperties": 2, "maxProperties": 0},
            ["$: minProperties", "$: maxProperties"],
        ),
    ]
    assert_violations(spark, cases)


def test_validates_schema_composition_and_resolves_refs(spark):
    nullable_schema = {
        "properties": {"a": {"anyOf": [{"$ref": "#/$defs/count"}, {"type": "null"}]}}
    }
    nullable_schema["$defs"] = {"count": {"type": "integer", "minimum": 0}}
    one_of_schema = {"oneOf": [{"type": "integer"}, {"minimum": 2}]}
    recursive_schema = {
        "required": ["name"],
        "properties": {"parts": {"items": {"$ref": "#"}}},
    }
    cases = [
        ({"a": 3}, nullable_schema, []),
        ({"a": None}, nullable_schema, []),
        ({"a": -1}, nullable_schema, ["$.a: anyOf"]),
        (1, one_of_schema, []),
        (3, one_of_schema, ["$: oneOf"]),
        (0.5, one_of_schema, ["$: oneOf"]),
        (
            3,
            {"allOf": [{"maximum": 2}, {"not": {"const": 3}}]},
            ["$: maximum", "$: not"],
        ),
        (
            1,
            {"$ref": "#/definitions/word", "definitions": {"word": {"type": "string"}}},
            ["$: type"],
        ),
        (
            {"name": 1, "parts": [{"name": 2, "parts": [{}]}]},
            recursive_schema,
            ["$.parts[0].parts[0].name: required"],
        ),
    ]
    assert_violations(spark, cases)


def test_reports_unsupported_constraints_as_violations(spark):
    cases = [
        ([1], {"contains": {"const": 1}}, ["$: contains not checked"]),
        ([1], {"not": {"contains": {"const": 1}}}, ["$: contains not checked"]),
        ("a", {"pattern": "("}, ["$: pattern not checked"]),
        (1, {"$ref": "other.json"}, ["$: $ref not checked"]),
        (1, {"$ref": "#"}, ["$: $ref not checked"]),
        (1, {"allOf": [{"$ref": "#"}]}, ["$: allOf not checked"]),
        ({"if": 1}, {"properties": {"if": {"type": "integer"}}}, []),
    ]
    assert_violations(spark, cases)
