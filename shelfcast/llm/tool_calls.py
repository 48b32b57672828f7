"""Link, order and validate tool calls in chat logs, and serialize them as canonical JSON.

A *message* has `conv_id`, `turn`, `role` and `text`. It may carry `tool_calls`, an array of `id`,
`name` and `arguments` (a JSON string), or be a *result*, whose `tool_call_id` identifies its call.
Inside arguments, `{"$result": "<id>"}` references the result of another call.

Logs list parallel calls in arbitrary order and results in arrival order. The output is sorted
topologically: a call comes after the results it depends on, and is followed by its own result.
Linking joins on conversation id and call id, so no task has to hold a whole conversation.
"""

import graphlib
from collections.abc import Iterator, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass, field
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    flatten,
    floor,
    lit,
    shiftright,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.llm.json_values import (
    Schema,
    to_canonical_json,
    parse,
    validate_schema_keywords,
    find_violations,
)
from shelfcast.llm.offsets import with_offset
from shelfcast.sources.scratch import materialize

ROLES = ("system", "user", "assistant", "tool")
REFERENCE = "$result"

_OPTIONAL_COLUMNS = {
    "tool_calls": "array<struct<id: string, name: string, arguments: string>>",
    "tool_call_id": "string",
}
_EVENT_SCHEMA = (
    "conv_id bigint, place struct<undated: boolean, turn: bigint, message: bigint, step: int>,"
    " kind string, call_id string, uses array<string>, json string, problems array<string>"
)
_TURNS_PER_BUCKET = 1024


@dataclass
class _Call:
    id: str | None
    name: str | None
    arguments: Any
    uses: set[str] = field(default_factory=set)
    problems: list[str] = field(default_factory=list)


def link_tool_calls(messages: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """Return one row per text, call and result, with its `position` in the conversation.

    The other columns are `conv_id`, `kind`, `call_id`, the canonical `json` and `problems`.
    `tools` maps tool names to JSON Schemas. Invalid rows are kept and flagged in `problems` with
    unknown_role, missing_id, repeated_id, unknown_tool, invalid_json, a schema violation such as
    "$.limit:minimum", circular_reference, unresolved_reference (to a missing call or a later
    message), unanswered_call, repeated_result or orphan_result. When calls or results share an id,
    the earliest is linked. An unlinked result stays at its original turn.

    The tool columns are optional and extra columns are ignored. Null text is treated as empty, null
    turns sort last, and null conversation ids form one conversation. Identical rows are
    deduplicated, and ties within a turn are broken by content hash. Empty input gives empty output.
    """
    for schema in tools.values():
        validate_schema_keywords(schema)
    linked = _link_results_to_calls(materialize(_extract_events(messages, tools)))
    # Messages with a null turn are ordered only by hash, so bucket them by its high bits.
    turn_bucket = floor(col("place.turn") / _TURNS_PER_BUCKET)
    bucket = struct(
        "place.undated", coalesce(turn_bucket, shiftright("place.message", 54))
    )
    order_by = ["place", "kind"]
    positioned = with_offset(
        linked, "position", lit(1), col("conv_id"), bucket, order_by
    )
    return positioned.select(
        "conv_id", "position", "kind", "call_id", "json", "problems"
    )


def build_transcripts(linked: DataFrame, messages_per_part: int = 512) -> DataFrame:
    """Aggregate the output of `link_tool_calls` into one canonical JSON document per conversation.

    Conversations longer than `messages_per_part` are split into multiple rows, numbered by `part`.
    """
    sorted_json = sort_array(collect_list(struct("position", "json")))["json"]
    problems = sort_array(array_distinct(flatten(collect_list("problems"))))
    part = floor(col("position") / messages_per_part).alias("part")
    return linked.groupBy("conv_id", part).agg(
        count("*").alias("n_messages"),
        count_if(col("kind") == "call").alias("n_calls"),
        problems.alias("problems"),
        concat(lit('{"messages":['), array_join(sorted_json, ","), lit("]}")).alias(
            "json"
        ),
    )


def _extract_events(messages: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """Split messages into text, call and result events, and run the per-message checks."""
    schema = to_arrow_schema(StructType.fromDDL(_EVENT_SCHEMA))

    def split_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            events = [
                {
                    "conv_id": row["conv_id"],
                    "place": {**row["place"], "step": step},
                    **event,
                }
                for row in batch.to_pylist()
                for step, event in enumerate(_iter_message_events(row, tools))
            ]
            yield pa.RecordBatch.from_pylist(events, schema)

    missing_cols = {
        name: lit(None).cast(data_type)
        for name, data_type in _OPTIONAL_COLUMNS.items()
        if name not in messages.columns
    }
    content_cols = ["role", "text", *_OPTIONAL_COLUMNS]
    sort_key = struct(
        col("turn").isNull().alias("undated"),
        "turn",
        xxhash64(to_json(struct(*content_cols))).alias("message"),
    )
    deduped = (
        messages.withColumns(missing_cols)
        .select("conv_id", "turn", *content_cols)
        .distinct()
    )
    return deduped.withColumn("place", sort_key).mapInArrow(
        split_messages, _EVENT_SCHEMA
    )


def _iter_message_events(message: dict, tools: Mapping[str, Schema]) -> Iterator[dict]:
    role = message["role"]
    call_id = message["tool_call_id"]
    body = {"role": role, "content": message["text"] or ""}
    calls = [
        _parse_and_validate_call(call or {}, tools)
        for call in message["tool_calls"] or []
    ]
    if role == "tool" or call_id is not None:
        result = {**body, "role": "tool", "tool_call_id": call_id}
        yield {
            "kind": "result",
            "call_id": call_id,
            "json": to_canonical_json(result),
            "problems": [],
        }
    elif body["content"] or not calls:
        problems = [] if role in ROLES else ["unknown_role"]
        yield {"kind": "text", "json": to_canonical_json(body), "problems": problems}
    for call in _topological_sort(calls):
        request = {"id": call.id, "name": call.name, "arguments": call.arguments}
        yield {
            "kind": "call",
            "call_id": call.id,
            "uses": sorted(call.uses),
            "json": to_canonical_json({"role": "assistant", "tool_call": request}),
            "problems": call.problems,
        }


def _parse_and_validate_call(raw_call: dict, tools: Mapping[str, Schema]) -> _Call:
    """Parse and validate a call. Invalid JSON arguments stay a string; null ones become `{}`."""
    call = _Call(
        raw_call.get("id"), raw_call.get("name"), raw_call.get("arguments") or "{}"
    )

    def mask_references(value: Any) -> Any:
        if isinstance(value, list):
            return [mask_references(item) for item in value]
        if not isinstance(value, dict):
            return value
        if value.keys() == {REFERENCE}:
            call.uses.add(str(value[REFERENCE]))
            return ...
        return {name: mask_references(item) for name, item in value.items()}

    if call.id is None:
        call.problems.append("missing_id")
    if call.name not in tools:
        call.problems.append("unknown_tool")
    try:
        arguments = parse(call.arguments)
        call.problems += sorted(
            find_violations(mask_references(arguments), tools.get(call.name, {}))
        )
        call.arguments = arguments
    except (ValueError, RecursionError):
        call.problems.append("invalid_json")
    return call


def _topological_sort(calls: Sequence[_Call]) -> Iterator[_Call]:
    """Yield calls in dependency order, breaking ties by input order.

    Calls blocked by a cycle come last and are flagged as circular_reference.
    """
    first_index_by_id = {
        call.id: index for index, call in reversed(list(enumerate(calls)))
    }
    pending = {
        index: [
            first_index_by_id[dep_id]
            for dep_id in call.uses
            if dep_id in first_index_by_id
        ]
        for index, call in enumerate(calls)
    }
    sorter = graphlib.TopologicalSorter(pending)
    with suppress(graphlib.CycleError):
        sorter.prepare()
    while ready := sorted(sorter.get_ready()):
        sorter.done(*ready)
        for index in ready:
            del pending[index]
            yield calls[index]
    for index in pending:
        calls[index].problems.append("circular_reference")
        yield calls[index]


def _link_results_to_calls(events: DataFrame) -> DataFrame:
    """Give each linked result its call's sort key, and flag problems that span multiple events."""
    sort_key = col("place")
    is_call = col("kind") == "call"
    is_result = col("kind") == "result"
    keyed = events.withColumn("link", struct("conv_id", "call_id"))
    first_occurrences = (
        keyed.where(col("call_id").isNotNull())
        .groupBy("link")
        .agg(
            F.min(when(is_call, sort_key)).alias("first_call"),
            F.min(when(is_result, sort_key)).alias("first_result"),
        )
        .hint("shuffle_hash")
    )
    event_key = struct("conv_id", "place")
    unresolved = (
        events.select("conv_id", "place", explode("uses").alias("call_id"))
        .withColumn("link", struct("conv_id", "call_id"))
        .join(first_occurrences, "link", "left")
        .where(~(_message_key("first_call") <= _message_key("place")).eqNullSafe(True))
        .select(event_key.alias("event"), lit(True).alias("unresolved"))
        .distinct()
    )

    is_orphan = is_result & col("first_call").isNull()
    checks = {
        "repeated_id": is_call & (sort_key != col("first_call")),
        "unresolved_reference": col("unresolved"),
        "unanswered_call": is_call & col("first_result").isNull(),
        "repeated_result": is_result & ~is_orphan & (sort_key != col("first_result")),
        "orphan_result": is_orphan,
    }
    problems = array_compact(
        array(*[when(cond, name) for name, cond in checks.items()])
    )
    is_linked = is_result & ~is_orphan & (sort_key == col("first_result"))
    tool_events = (
        keyed.where(is_call | is_result)
        .join(first_occurrences, "link", "left")
        .withColumn("event", event_key)
        .join(unresolved, "event", "left")
        .withColumns(
            {
                "problems": concat("problems", problems),
                "place": when(is_linked, col("first_call")).otherwise(sort_key),
            }
        )
    )
    text_events = events.where(col("kind") == "text")
    return text_events.union(materialize(tool_events.select(events.columns)))


def _message_key(sort_key_col: str) -> Column:
    return col(sort_key_col).dropFields("step")
