"""Validate JSON values against JSON Schemas, both given as variant columns, using only Spark SQL.

Constraints that cannot be checked are reported, so a value never passes because part of its schema was
ignored. This applies to `_UNSUPPORTED_KEYWORDS`, combinators (allOf, anyOf, oneOf, not) nested deeper
than `_MAX_COMBINATOR_DEPTH`, patterns that Java cannot compile, and any `$ref` that does not point directly
to the root or to an entry in its `$defs` or `definitions`. As in draft 7, sibling keywords of a `$ref` are
ignored. Annotations, such as description and format, impose no constraints.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    arrays_overlap,
    coalesce,
    concat,
    flatten,
    format_string,
    get,
    left,
    length,
    lit,
    map_entries,
    map_keys,
    regexp_count,
    regexp_like,
    rint,
    sequence,
    split,
    substring_index,
    to_json,
    transform,
    try_divide,
    try_element_at,
    try_reflect,
    try_variant_get,
    when,
)

from tracewright.operators.frames import make_struct

_OBJECT = "map<string, variant>"
_ARRAY = "array<variant>"
_NODES_TYPE = (
    "array<struct<path: string, value: variant, schema: variant, types: array<string>>>"
)

_COMBINATORS = ["allOf", "anyOf", "oneOf", "not"]
_UNSUPPORTED_KEYWORDS = (
    "$dynamicRef $ref additionalItems contains dependencies dependentRequired dependentSchemas if patternProperties "
    "propertyNames unevaluatedItems unevaluatedProperties".split()
)
_UNCHECKED_SUFFIX = " not checked"

# Spark expressions cannot recurse, so each level of combinator nesting inlines its own copy of the validator.
_MAX_COMBINATOR_DEPTH = 2


def find_schema_violations(value: Column, schema: Column) -> Column:
    """Return a value's schema violations, such as `$.limit: maximum`, outermost first."""
    return _validate_tree(
        _make_node(lit("$"), value, schema, schema), schema, _MAX_COMBINATOR_DEPTH
    )


def _validate_tree(
    start_node: Column, root_schema: Column, remaining_depth: int
) -> Column:
    """Return the violations of a node and its descendants, in breadth-first order."""

    def validate_level(acc: Column, _: Column) -> Column:
        violations = transform(
            acc["nodes"],
            lambda node: _validate_node(node, root_schema, remaining_depth),
        )
        children = transform(acc["nodes"], lambda node: _child_nodes(node, root_schema))
        return make_struct(
            nodes=flatten(children), found=concat(acc["found"], flatten(violations))
        )

    initial = make_struct(nodes=array(start_node), found=array()).cast(
        f"struct<nodes: {_NODES_TYPE}, found: array<string>>"
    )
    # The number of opening brackets is an upper bound on the nesting depth.
    levels = sequence(lit(0), regexp_count(to_json(start_node["value"]), lit(r"[{\[]")))
    return aggregate(levels, initial, validate_level, lambda acc: acc["found"])


def _make_node(
    path: Column, value: Column, schema: Column, root_schema: Column
) -> Column:
    """Build a node holding a value, its path, its JSON types and its schema after resolving any `$ref`."""
    ref = try_variant_get(schema, "$['$ref']", "string")
    name, resolved = substring_index(ref, "/", -1), when(ref.isNull(), None).when(
        ref == "#", root_schema
    )
    for section in ("$defs", "definitions"):
        definition = try_element_at(
            try_variant_get(root_schema, f"$['{section}']", _OBJECT), name
        )
        resolved = resolved.when(ref == concat(lit(f"#/{section}/"), name), definition)
    return make_struct(
        path=path,
        value=value,
        schema=coalesce(resolved, schema),
        types=_infer_json_types(value),
    )


def _child_nodes(node: Column, root_schema: Column) -> Column:
    """Return a node for each object property or array item that has a subschema."""

    def make_property_child(entry: Column) -> Column:
        declared_schema = try_element_at(
            _get_keyword(node, "properties", _OBJECT), entry["key"]
        )
        schema = coalesce(
            declared_schema, _get_keyword(node, "additionalProperties", "variant")
        )
        return make_struct(
            path=concat(node["path"], lit("."), entry["key"]),
            value=entry["value"],
            schema=schema,
        )

    def make_item_child(value: Column, index: Column) -> Column:
        positional_schemas = coalesce(
            _get_keyword(node, "prefixItems", _ARRAY),
            _get_keyword(node, "items", _ARRAY),
        )
        schema = coalesce(
            get(positional_schemas, index), _get_keyword(node, "items", "variant")
        )
        return make_struct(
            path=format_string("%s[%d]", node["path"], index),
            value=value,
            schema=schema,
        )

    properties = transform(
        map_entries(node["value"].try_cast(_OBJECT)), make_property_child
    )
    items = transform(node["value"].try_cast(_ARRAY), make_item_child)
    children = F.filter(
        concat(_or_empty(properties), _or_empty(items)),
        lambda child: child["schema"].isNotNull(),
    )
    return transform(
        children,
        lambda child: _make_node(
            child["path"], child["value"], child["schema"], root_schema
        ),
    )


def _infer_json_types(value: Column) -> Column:
    """Return a value's JSON types. A whole number is both `number` and `integer`."""

    def infer_from_first_char(first_char: Column) -> Column:
        return (
            when(first_char == "{", lit(["object"]))
            .when(first_char == "[", lit(["array"]))
            .when(first_char == '"', lit(["string"]))
            .when(first_char.isin("t", "f"), lit(["boolean"]))
            .when(first_char == "n", lit(["null"]))
            .when(value.try_cast("double") % 1 == 0, lit(["number", "integer"]))
            .otherwise(lit(["number"]))
        )

    return _evaluate_once(left(to_json(value), lit(1)), infer_from_first_char)


def _validate_node(node: Column, root_schema: Column, remaining_depth: int) -> Column:
    def get_failed_checks(checks: Mapping[str, Column]) -> Column:
        return array(*(when(is_violated, name) for name, is_violated in checks.items()))

    json_type = node["types"][0]
    type_specific_failures = (
        when(json_type == "number", get_failed_checks(_check_number_constraints(node)))
        .when(json_type == "string", get_failed_checks(_check_string_constraints(node)))
        .when(json_type == "array", get_failed_checks(_check_array_constraints(node)))
        .when(
            json_type == "object",
            get_failed_checks(
                _check_size_constraints(
                    node, "Properties", F.size(node["value"].try_cast(_OBJECT))
                )
            ),
        )
    )
    unsupported_keywords = lit(
        _UNSUPPORTED_KEYWORDS
        if remaining_depth
        else _UNSUPPORTED_KEYWORDS + _COMBINATORS
    )
    unchecked = array_intersect(
        map_keys(node["schema"].try_cast(_OBJECT)), unsupported_keywords
    )
    required = _get_keyword(node, "required", "array<string>")
    missing = array_except(required, map_keys(node["value"].try_cast(_OBJECT)))
    return concat(
        _format_messages(
            node,
            "%s: %s",
            concat(
                get_failed_checks(_check_general_constraints(node)),
                _or_empty(type_specific_failures),
            ),
        ),
        _format_messages(node, f"%s: %s{_UNCHECKED_SUFFIX}", unchecked),
        _format_messages(node, "%s.%s: required", missing),
        (
            _validate_combinators(node, root_schema, remaining_depth)
            if remaining_depth
            else array()
        ),
    )


def _check_general_constraints(node: Column) -> dict[str, Column]:
    allowed_types = coalesce(
        _get_keyword(node, "type", "array<string>"),
        split(_get_keyword(node, "type", "string"), ","),
    )
    enum_values = transform(
        _get_keyword(node, "enum", _ARRAY), lambda value: to_json(value)
    )
    return {
        "not allowed": ~node["schema"].try_cast("boolean"),
        "type": ~arrays_overlap(allowed_types, node["types"]),
        "enum": ~array_contains(enum_values, to_json(node["value"])),
        "const": to_json(_get_keyword(node, "const", "variant"))
        != to_json(node["value"]),
    }


def _check_number_constraints(node: Column) -> dict[str, Column]:
    number = node["value"].try_cast("double")
    quotient = try_divide(number, _get_keyword(node, "multipleOf", "double"))
    return {
        "minimum": number < _get_keyword(node, "minimum", "double"),
        "maximum": number > _get_keyword(node, "maximum", "double"),
        "exclusiveMinimum": number <= _get_keyword(node, "exclusiveMinimum", "double"),
        "exclusiveMaximum": number >= _get_keyword(node, "exclusiveMaximum", "double"),
        # Allow for floating-point error: 0.3 / 0.1 is just below 3.
        "multipleOf": F.abs(quotient - rint(quotient)) > 1e-15 * F.abs(quotient),
    }


def _check_string_constraints(node: Column) -> dict[str, Column]:
    text = node["value"].try_cast("string")
    pattern = _get_keyword(node, "pattern", "string")
    # Matching against a malformed pattern would fail the job, so check that it compiles first.
    compiled = when(
        pattern.isNotNull(),
        try_reflect(lit("java.util.regex.Pattern"), lit("compile"), pattern),
    )
    return {
        **_check_size_constraints(node, "Length", length(text)),
        "pattern": ~regexp_like(text, compiled),
        f"pattern{_UNCHECKED_SUFFIX}": pattern.isNotNull() & compiled.isNull(),
    }


def _check_array_constraints(node: Column) -> dict[str, Column]:
    items = node["value"].try_cast(_ARRAY)
    distinct_items = array_distinct(transform(items, lambda item: to_json(item)))
    violates_uniqueness = _get_keyword(node, "uniqueItems", "boolean") & (
        F.size(distinct_items) < F.size(items)
    )
    return {
        **_check_size_constraints(node, "Items", F.size(items)),
        "uniqueItems": violates_uniqueness,
    }


def _check_size_constraints(
    node: Column, keyword_suffix: str, size: Column
) -> dict[str, Column]:
    min_key = f"min{keyword_suffix}"
    max_key = f"max{keyword_suffix}"
    return {
        min_key: _get_keyword(node, min_key, "long") > size,
        max_key: _get_keyword(node, max_key, "long") < size,
    }


def _validate_combinators(
    node: Column, root_schema: Column, remaining_depth: int
) -> Column:
    """Return allOf, anyOf, oneOf and not violations by validating the value against each subschema."""

    def get_branches(keyword: str) -> Column:
        single_schema = array_compact(array(_get_keyword(node, keyword, "variant")))
        schemas = (
            single_schema
            if keyword == "not"
            else _or_empty(_get_keyword(node, keyword, _ARRAY))
        )
        return transform(
            schemas, lambda schema: make_struct(keyword=keyword, schema=schema)
        )

    def validate_branch(branch: Column) -> Column:
        violations = _validate_tree(
            _make_node(node["path"], node["value"], branch["schema"], root_schema),
            root_schema,
            remaining_depth - 1,
        )
        return make_struct(keyword=branch["keyword"], found=violations)

    def combine_results(results: Column) -> Column:
        def get_violations(*keywords: str) -> Column:
            return F.filter(results, lambda result: result["keyword"].isin(*keywords))[
                "found"
            ]

        def count_matches(keyword: str) -> Column:
            matches = F.filter(
                get_violations(keyword), lambda violations: F.size(violations) == 0
            )
            return when(F.size(get_violations(keyword)) > 0, F.size(matches))

        checks = {
            "anyOf": count_matches("anyOf") == 0,
            "oneOf": count_matches("oneOf") != 1,
            "not": count_matches("not") > 0,
        }
        failures = _format_messages(
            node,
            "%s: %s",
            array(*(when(is_violated, name) for name, is_violated in checks.items())),
        )
        # oneOf and not can pass because a branch fails, which is inconclusive if that branch was not fully checked.
        unchecked = F.filter(
            flatten(get_violations("oneOf", "not")),
            lambda message: message.endswith(_UNCHECKED_SUFFIX),
        )
        return when(
            F.size(results) > 0,
            concat(flatten(get_violations("allOf")), failures, unchecked),
        )

    return _or_empty(
        _evaluate_once(
            transform(concat(*map(get_branches, _COMBINATORS)), validate_branch),
            combine_results,
        )
    )


def _get_keyword(node: Column, name: str, data_type: str) -> Column:
    return try_variant_get(node["schema"], f"$.{name}", data_type)


def _format_messages(node: Column, template: str, names: Column) -> Column:
    """Return one message per non-null name, formatting the template with the node's path and the name."""
    return transform(
        array_compact(_or_empty(names)),
        lambda name: format_string(template, node["path"], name),
    )


def _or_empty(values: Column) -> Column:
    return coalesce(values, array())


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once. Spark does no subexpression elimination inside lambdas."""
    return transform(array(value), func)[0]
