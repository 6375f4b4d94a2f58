"""Serialising conversations and their linked tool calls as canonical JSON, in built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldora.operators.keyed import union_by_name
from saldora.operators.running import with_running_totals
from saldora.operators.skew import lookup_join, materialize_lookup
from saldora.operators.staging import materialize

_SORT_COLUMNS = ["untimed", "turn", "step", "call_id", "is_result", "message"]
_MAX_STEP = 2**31 - 1


def build_canonical_transcripts(
    turns: DataFrame, linked: DataFrame, part_messages: int = 1000
) -> DataFrame:
    """``conv_id``, ``part``, ``messages`` as a JSON array, ``n_messages``, ``n_calls``, ``problems`` and ``valid``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``linked`` comes from ``link_tool_calls``. A turn is
    followed by its calls in topological order, each with its result. Keys are sorted and nothing is spaced, so
    equal conversations give equal text. Calls that have no order end their turn, and null turns and results
    without a call end the conversation. Tied turns go by their JSON, and repeated turns all stay. A null text
    is empty, a null role is ``unknown``, and rows without a conversation form one.

    A conversation of more than ``part_messages`` comes in numbered parts, so none has to fit in one task.
    """
    turns = turns.select("conv_id", "turn", "role", "text", _conversation_key())
    linked = linked.withColumn("conversation", _conversation_key())
    tool_sizes = linked.selectExpr(
        "conversation", "int(called) + int(answered) AS size"
    )
    sizes = union_by_name([turns.selectExpr("conversation", "1 AS size"), tool_sizes])
    long, small = materialize_lookup(
        sizes.groupBy("conversation")
        .agg(F.sum("size").alias("size"))
        .filter(F.col("size") > part_messages)
    )
    if long.isEmpty():
        parts = _build_messages(turns, linked)
    else:
        # The rows are divided before they are serialised, so that no message is made twice.
        sized = [
            lookup_join(rows, long, ["conversation"], small=small)
            for rows in (turns, linked)
        ]
        uncut = materialize(
            _build_messages(*(rows.filter("size IS NOT NULL") for rows in sized))
        )
        numbered = with_running_totals(
            uncut, ["conversation"], _SORT_COLUMNS, number=F.lit(1)
        )
        cut = numbered.withColumn("part", F.expr(f"(number - 1) DIV {part_messages}"))
        parts = union_by_name(
            [_build_messages(*(rows.filter("size IS NULL") for rows in sized)), cut]
        )
    in_order = F.sort_array(F.collect_list(F.struct(*_SORT_COLUMNS)))["message"]
    return (
        parts.groupBy("conv_id", "part")
        .agg(
            F.concat(F.lit("["), F.array_join(in_order, ","), F.lit("]")).alias(
                "messages"
            ),
            F.count("*").alias("n_messages"),
            F.count_if(~F.col("is_result")).alias("n_calls"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_list("problems")))).alias(
                "problems"
            ),
        )
        .withColumn("valid", F.size("problems") == 0)
    )


def _conversation_key() -> Column:
    """A key that joins also where the id is null."""
    return F.to_json(F.array("conv_id")).alias("conversation")


def _build_messages(turns: DataFrame, linked: DataFrame) -> DataFrame:
    return union_by_name([_turn_messages(turns), _tool_messages(linked)]).withColumns(
        {
            "conversation": _conversation_key(),
            "untimed": F.isnull("turn"),
            "part": F.lit(0).cast("bigint"),
        }
    )


def _turn_messages(turns: DataFrame) -> DataFrame:
    message = _sorted_struct(
        role=F.coalesce("role", F.lit("unknown")), content=F.coalesce("text", F.lit(""))
    )
    return turns.select(
        "conv_id", "turn", F.lit(-1).alias("step"), F.to_json(message).alias("message")
    )


def _tool_messages(linked: DataFrame) -> DataFrame:
    arguments = F.coalesce(
        F.try_parse_json("arguments"), F.col("arguments").cast("variant")
    )
    call = _sorted_struct(id=F.col("call_id"), name=F.col("name"), arguments=arguments)
    request = _sorted_struct(role=F.lit("assistant"), tool_calls=F.array(call))
    reply = _sorted_struct(
        role=F.lit("tool"),
        tool_call_id=F.col("call_id"),
        content=F.coalesce("content", F.lit("")),
    )
    both = F.array(
        _sorted_struct(
            is_result=F.lit(False), message=F.when(F.col("called"), F.to_json(request))
        ),
        _sorted_struct(
            is_result=F.lit(True), message=F.when(F.col("answered"), F.to_json(reply))
        ),
    )
    step = F.coalesce("depth", F.lit(_MAX_STEP)).alias("step")
    return linked.select(
        "conv_id", "turn", step, "call_id", "problems", F.inline(both)
    ).filter("message IS NOT NULL")


def _sorted_struct(**members: Column) -> Column:
    return F.struct(*(members[name].alias(name) for name in sorted(members)))
