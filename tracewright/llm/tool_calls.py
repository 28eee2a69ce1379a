"""Link tool calls to their results and serialize conversations as canonical JSON, using only Spark SQL.

Messages within a conversation are sorted in dependency order: turn order is preserved, the calls in a
message follow the calls they depend on, and results follow the message that made the calls, in call
order, regardless of where they were logged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_size,
    arrays_overlap,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    floor,
    isnull,
    lit,
    parse_json,
    pmod,
    posexplode,
    shiftright,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_parse_json,
    when,
    xxhash64,
    zeroifnull,
)

from tracewright.llm.json_schema import find_schema_violations
from tracewright.operators.frames import make_struct, union_by_name
from tracewright.sources.scratch import materialize

CALLS_TYPE = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"

# Rank of any message that is not a linked result. It sorts before the results of its calls, whose ranks start at 0.
_MESSAGE_RANK = -1


def format_conversations(
    messages: DataFrame,
    tools: DataFrame,
    turns_per_part: int = 1024,
    messages_per_piece: int = 4096,
) -> DataFrame:
    """Return one row (conv_id, part, json, n_messages, n_calls, n_linked, problems, valid, piece) per conversation.

    `messages` has conv_id, turn, role, text, tool_calls (`CALLS_TYPE`) and, for results, tool_call_id.
    `tools` has a name and its JSON Schema in `parameters`; duplicate names resolve to the maximum value.
    The JSON is compact, has sorted keys and omits null fields. Conversations are split into one row per
    `turns_per_part` turns so that none has to fit in a single task; calls are still linked across parts.
    A part that exceeds `messages_per_piece` messages because of tied turns is split further into rows
    ordered by ascending `piece`. For unsplit parts, `piece` is 0.

    Invalid records are retained. `problems` reports unknown tools, arguments that are not JSON (kept as a
    string) or violate their schema, unsupported constraints (see `json_schema`), calls missing an id or a
    result, reused ids, orphaned or repeated results, and unknown, forward or cyclic dependencies.
    Identical rows are deduplicated, and distinct rows in the same turn are ordered by content hash.
    A null conv_id is treated as a regular conversation, and null turns go into a null part. The tool_calls
    of a result and any extra columns are ignored.
    """
    keyed = _with_sort_key(messages)
    is_result = col("tool_call_id").isNotNull()
    has_calls = coalesce(array_size("tool_calls") > 0, lit(False))
    calls = materialize(_validate_calls(keyed.filter(~is_result & has_calls), tools))
    results = keyed.filter(is_result).withColumn("link", _link(col("tool_call_id")))
    links = materialize(_link_calls_to_results(calls, results)).hint("shuffle_hash")

    text_entries = keyed.filter(~is_result & ~has_calls).select(
        "conv_id", "place", _message_json().alias("json")
    )
    entries = union_by_name(
        text_entries,
        _build_call_entries(calls, links),
        _build_result_entries(results, links),
    )
    problems = coalesce("problems", array()).alias("problems")
    entry = struct(
        "place",
        "json",
        problems,
        *(zeroifnull(name).alias(name) for name in ("n_calls", "n_linked")),
    )
    entries = _assign_parts_and_pieces(
        entries, keyed, turns_per_part, messages_per_piece
    )
    parts = entries.groupBy("conv_id", "part", "piece").agg(
        sort_array(collect_set(entry)).alias("entries")
    )

    problems = flatten("entries.problems")
    return parts.select(
        "conv_id",
        "part",
        concat(lit('{"messages":'), _json_array(col("entries.json")), lit("}")).alias(
            "json"
        ),
        size("entries").cast("long").alias("n_messages"),
        *(
            _array_sum(col("entries")[name]).alias(name)
            for name in ("n_calls", "n_linked")
        ),
        problems.alias("problems"),
        (size(problems) == 0).alias("valid"),
        "piece",
    )


def topological_sort_calls(calls: Column) -> Column:
    """Sort a message's calls with Kahn's algorithm into (done, pending), where pending calls are blocked by a cycle.

    Each pass appends the calls with no pending dependencies to `done`, preserving their input order.
    """

    def append_ready_calls(state: Column, _: Column) -> Column:
        def is_blocked(call: Column) -> Column:
            return coalesce(
                arrays_overlap(call["depends_on"], state["pending"]["id"]), lit(False)
            )

        ready = F.filter(state["pending"], lambda call: ~is_blocked(call))
        next_state = make_struct(
            done=concat(state["done"], ready),
            pending=F.filter(state["pending"], is_blocked),
        )
        return when(size(state["pending"]) == 0, state).otherwise(next_state)

    initial = make_struct(done=array(), pending=calls).cast(
        f"struct<done: {CALLS_TYPE}, pending: {CALLS_TYPE}>"
    )
    return aggregate(calls, initial, append_ready_calls)


def _with_sort_key(messages: DataFrame) -> DataFrame:
    dtypes = {
        "role": "string",
        "text": "string",
        "tool_calls": CALLS_TYPE,
        "tool_call_id": "string",
    }
    df = messages.select(
        "conv_id",
        "turn",
        *(col(name).cast(dtype).alias(name) for name, dtype in dtypes.items()),
    )
    content_hash = xxhash64(*dtypes, *(col(name).isNull() for name in dtypes))
    return df.withColumn(
        "place",
        make_struct(
            turn=col("turn").cast("long"), content=content_hash, rank=_MESSAGE_RANK
        ),
    )


def _assign_parts_and_pieces(
    entries: DataFrame,
    messages: DataFrame,
    turns_per_part: int,
    messages_per_piece: int,
) -> DataFrame:
    """Add `part` and `piece`. Oversized parts are split by turn, then by content hash range to preserve sort order."""
    turn = col("place.turn")
    n_ranges = col("n_ranges")
    part_key = make_struct(
        conv_id=col("conv_id"), part=floor(turn / turns_per_part)
    ).alias("section")
    grouped = (
        messages.select(part_key, "place.turn", "place.content")
        .distinct()
        .groupBy("section")
    )
    oversized = materialize(
        grouped.agg(ceil(F.count("*") / messages_per_piece).alias("n_ranges")).filter(
            n_ranges > 1
        )
    )

    hash_fraction = shiftright("place.content", 32) / float(1 << 32) + 0.5
    piece = zeroifnull(pmod(turn, lit(turns_per_part))) * n_ranges + floor(
        hash_fraction * n_ranges
    )
    joined = entries.select("*", part_key).join(oversized, "section", "left")
    return joined.withColumns({"part": col("section.part"), "piece": zeroifnull(piece)})


def _link(call_id: Column) -> Column:
    """Build a call's join key. Using a struct makes the join null-safe for conversation ids."""
    return make_struct(conv_id=col("conv_id"), id=call_id)


def _validate_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Return one row per call with its rank within the message, its JSON and its call-level validation errors."""
    ordered = messages.withColumn("order", topological_sort_calls(col("tool_calls")))
    ordered = ordered.select(
        "*", posexplode(concat("order.done", "order.pending")).alias("rank", "call")
    )
    calls = ordered.select(
        "conv_id",
        "role",
        when(col("rank") == 0, col("text")).alias("text"),
        col("place").withField("rank", col("rank")).alias("place"),
        (col("rank") >= size("order.done")).alias("cyclic"),
        "call.*",
    )
    # Materialize so Spark knows the table size: it broadcasts a small table and splits skewed keys for a large one.
    schemas = tools.groupBy("name").agg(
        F.max("parameters").alias("parameters"), lit(True).alias("known")
    )
    schemas = materialize(schemas)
    parsed = {
        "value": try_parse_json("arguments"),
        "schema": try_parse_json("parameters"),
    }
    calls = calls.join(schemas, "name", "left").withColumns(parsed)

    value = col("value")
    errors = _collect_errors(
        {
            "no id": col("id").isNull(),
            "unknown tool": col("known").isNull(),
            "schema is not JSON": col("parameters").isNotNull()
            & col("schema").isNull(),
            "arguments are not JSON": value.isNull(),
            "cyclic dependency": col("cyclic"),
        }
    )
    violations = coalesce(
        when(value.isNotNull(), find_schema_violations(value, col("schema"))), array()
    )
    arguments = coalesce(value, col("arguments").cast("variant"))
    json = to_json(make_struct(arguments=arguments, id=col("id"), name=col("name")))
    derived = {
        "link": _link(col("id")),
        "json": json,
        "faults": concat(errors, violations),
    }
    return calls.withColumns(derived).select(
        "conv_id", "role", "text", "place", "depends_on", *derived
    )


def _link_calls_to_results(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Return the sort keys of the first call and first result per call id. Unique join keys avoid hash join skew."""
    first_calls = (
        calls.filter(col("link.id").isNotNull())
        .groupBy("link")
        .agg(F.min("place").alias("called"))
    )
    first_results = results.groupBy("link").agg(F.min("place").alias("answered"))
    return first_calls.join(first_results.hint("shuffle_hash"), "link", "left")


def _build_call_entries(calls: DataFrame, links: DataFrame) -> DataFrame:
    sort_key = col("place")
    first_call = col("called")
    link_errors = _collect_errors(
        {
            "reused id": first_call != sort_key,
            "no result": (first_call == sort_key) & isnull("answered"),
        }
    )
    problems = _prefix_with_call_id(col("link.id"), concat("faults", link_errors))
    linked = calls.join(links, "link", "left").withColumn("problems", problems)

    deps = calls.select(
        "conv_id",
        "place",
        col("link.id").alias("caller"),
        explode("depends_on").alias("needed"),
    )
    unmet_deps = deps.withColumn("link", _link(col("needed"))).join(
        links, "link", "left"
    )
    unmet_deps = unmet_deps.filter(
        first_call.isNull()
        | (first_call.dropFields("rank") > sort_key.dropFields("rank"))
    )
    error = array(concat_ws(" ", lit("unmet dependency"), "needed"))
    unmet_deps = unmet_deps.select(
        "conv_id", "place", _prefix_with_call_id(col("caller"), error).alias("problems")
    )

    message_key = sort_key.withField("rank", lit(_MESSAGE_RANK)).alias("message")
    sorted_calls = sort_array(
        collect_set(struct("place.rank", "json", "problems"))
    ).alias("calls")
    grouped = union_by_name(linked, unmet_deps).groupBy("conv_id", message_key)
    grouped = grouped.agg(
        F.max("role").alias("role"), F.max("text").alias("text"), sorted_calls
    )
    serialized_calls = array_compact("calls.json")
    return grouped.select(
        "conv_id",
        col("message").alias("place"),
        _message_json(tool_calls=parse_json(_json_array(serialized_calls))).alias(
            "json"
        ),
        flatten("calls.problems").alias("problems"),
        size(serialized_calls).alias("n_calls"),
    )


def _build_result_entries(results: DataFrame, links: DataFrame) -> DataFrame:
    is_linked = col("answered") == col("place")
    errors = _collect_errors(
        {"result without a call": isnull("called"), "repeated result": ~is_linked}
    )
    return results.join(links, "link", "left").select(
        "conv_id",
        when(is_linked, col("called")).otherwise(col("place")).alias("place"),
        _message_json(tool_call_id=col("tool_call_id")).alias("json"),
        _prefix_with_call_id(col("tool_call_id"), errors).alias("problems"),
        is_linked.cast("int").alias("n_linked"),
    )


def _message_json(**extra_fields: Column) -> Column:
    return to_json(make_struct(content=col("text"), role=col("role"), **extra_fields))


def _json_array(items: Column) -> Column:
    return concat(lit("["), array_join(items, ","), lit("]"))


def _collect_errors(checks: dict[str, Column]) -> Column:
    return array_compact(
        array(*(when(condition, error) for error, condition in checks.items()))
    )


def _prefix_with_call_id(call_id: Column, errors: Column) -> Column:
    return transform(errors, lambda error: concat_ws(": ", call_id, error))


def _array_sum(counts: Column) -> Column:
    return aggregate(counts, lit(0).cast("long"), lambda total, count: total + count)
