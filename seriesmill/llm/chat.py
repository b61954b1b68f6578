"""Format conversations with any chat template and locate turn spans without knowing the template's markup.

The template renders successive prefixes of a conversation, and the text that each output appends is the new turn.
If an output does not start with the previous output, the template rewrites history.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterable, Iterator
from itertools import batched, chain, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seriesmill.llm import chat_markup
from seriesmill.llm.documents import text_or_empty
from seriesmill.operators.timeline import Timeline

Message = dict[str, str]
Template = Callable[[list[Message]], str]

_SPAN_SCHEMA = "role: string, start: long, end: long, content_start: long, content_end: long, loss: boolean"
_FORMATTED_SCHEMA = f"""conv_id long, part long, whole boolean, text string, spans array<struct<{_SPAN_SCHEMA}>>,
    rewrites_history boolean"""
_SUMMARY_SCHEMA = """conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
    formatted_chars long, rewrites_history boolean"""
_NO_CONTENT = {"content_start": None, "content_end": None, "loss": False}
_OFFSET_FIELDS = ("start", "end", "content_start", "content_end")
_CONTEXT_TURNS = 2
_ALL_TURNS = 1 << 62
_ROWS_PER_BATCH = 256


def _common_prefix_length(left: str, right: str) -> int:
    """Return the length of the longest common prefix of two strings."""
    if right.startswith(left):
        return len(left)
    return bisect_left(
        range(len(left)), True, key=lambda i: not right.startswith(left[: i + 1])
    )


def _locate_content(
    template: Template, history: list[Message], role: str, output: str
) -> tuple[int, int] | None:
    """Find the last turn's content offsets from the common prefix and suffix of two probe renderings, or return None."""
    probe_a, probe_b = (
        template([*history, {"role": role, "content": probe}]) for probe in "01"
    )
    prefix_len = _common_prefix_length(probe_a, probe_b)
    suffix = probe_a[prefix_len + 1 :]
    affixes_match = (
        probe_a != probe_b
        and suffix == probe_b[prefix_len + 1 :]
        and output.startswith(probe_a[:prefix_len])
        and output.endswith(suffix)
    )
    return (
        (prefix_len, len(output) - len(suffix))
        if affixes_match and prefix_len + len(suffix) <= len(output)
        else None
    )


def render_turns(
    template: Template,
    context: list[Message],
    turns: list[Message],
    loss_roles: Collection[str],
) -> dict:
    """Render ``turns`` after ``context`` and return the added text, its spans and whether earlier output changed."""
    history = list(context)
    spans = []
    rewrites_history = False
    output = template(history) if history else ""
    base_offset = len(output)
    for turn in turns:
        prev_output = output
        output = template([*history, turn])
        prefix_len = _common_prefix_length(prev_output, output)
        if prefix_len < len(prev_output):
            rewrites_history, base_offset = True, min(base_offset, prefix_len)
            for span in spans:
                span.update(
                    _NO_CONTENT if (span["content_end"] or 0) > prefix_len else {}
                )
                span.update(
                    start=min(span["start"], prefix_len),
                    end=min(span["end"], prefix_len),
                )
        spans.append(
            {
                "role": turn["role"],
                "start": prefix_len,
                "end": len(output),
                **_NO_CONTENT,
            }
        )
        if content_span := _locate_content(template, history, turn["role"], output):
            spans[-1].update(
                content_start=content_span[0],
                content_end=content_span[1],
                loss=turn["role"] in loss_roles,
            )
        history.append(turn)
    for span in spans:
        span.update(
            {
                field: span[field] - base_offset
                for field in _OFFSET_FIELDS
                if span[field] is not None
            }
        )
    return {
        "text": output[base_offset:],
        "spans": spans,
        "rewrites_history": rewrites_history,
    }


def _map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[dict]], schema: StructType
) -> DataFrame:
    """Stream each partition's rows through ``func``, converting only a small batch to Python objects at a time."""
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(i, _ROWS_PER_BATCH)
            for batch in batches
            for i in range(0, len(batch), _ROWS_PER_BATCH)
        )
        for rows in batched(
            func(row for chunk in chunks for row in chunk.to_pylist()), _ROWS_PER_BATCH
        ):
            yield pa.RecordBatch.from_pylist(list(rows), arrow_schema)

    return df.mapInArrow(map_partition, schema)


def _split_conversations(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Split conversations into rows of (conv_id, part, whole, context, messages).

    A part's context holds the conversation's opening turns and the turns immediately before the part.
    """
    valid_turns = turns.where(F.col("conv_id").isNotNull())
    normalised = valid_turns.select(
        F.col("conv_id").cast("long"),
        "turn",
        text_or_empty("role"),
        text_or_empty("text"),
    )
    numbered = Timeline.of(normalised, ["conv_id"], "turn", "role", "text").number(
        normalised, "length"
    )
    turn_part = f"pos div {turns_per_part}"
    last_part = f"(length - 1) div {turns_per_part}"
    last_context_part = f"if(pos < {_CONTEXT_TURNS}, {last_part}, least((pos + {_CONTEXT_TURNS}) div {turns_per_part}, {last_part}))"
    exploded = numbered.withColumn(
        "part", F.expr(f"explode(sequence({turn_part}, {last_context_part}))")
    )

    def collect_messages(condition: str) -> Column:
        message = F.struct("role", F.col("text").alias("content")).alias("message")
        return F.sort_array(
            F.collect_list(F.when(F.expr(condition), F.struct("pos", message)))
        )["message"]

    return exploded.groupBy("conv_id", "part").agg(
        (F.max("length") <= turns_per_part).alias("whole"),
        collect_messages(f"part > {turn_part}").alias("context"),
        collect_messages(f"part = {turn_part}").alias("messages"),
    )


def format_conversations(
    turns: DataFrame,
    template: Template = chat_markup.render,
    loss_roles: Collection[str] = ("assistant",),
    turns_per_part: int = 64,
    stateless: bool = False,
) -> DataFrame:
    """Render rows of (conv_id, turn, role, text) as (conv_id, part, whole, text, spans, rewrites_history).

    Each turn has a span in code points, with its content offsets and a loss mask flag. If a later output overwrites a
    turn, its span is truncated to the unchanged prefix. Content that the template overwrites, omits or repeats has
    null offsets and is excluded from the loss.

    A template may count turns, depend on much earlier turns or rewrite history, and sampling its output cannot rule
    that out. Each conversation is therefore rendered from its full prefixes as one row marked ``whole``, which takes
    quadratic time in the number of turns.

    The exceptions are the default markup and templates declared ``stateless``, which must be append-only and need no
    context beyond the first two turns and the previous two. For these, conversations longer than ``turns_per_part``
    are rendered in parts of that size. Concatenating them in ``part`` order gives the same text, while bounding the
    work and memory for a conversation of any length.

    Null roles and texts are treated as empty, and null turn numbers sort first. Ties are broken by role and text, and
    duplicate rows are kept as separate turns. Rows with a null ``conv_id`` are dropped. Texts are not truncated, other
    columns are ignored, and empty input produces an empty result.
    """

    def render_parts(parts: Iterator[dict]) -> Iterator[dict]:
        return (
            part | render_turns(template, part["context"], part["messages"], loss_roles)
            for part in parts
        )

    splittable = stateless or template is chat_markup.render
    return _map_rows(
        _split_conversations(turns, turns_per_part if splittable else _ALL_TURNS),
        render_parts,
        StructType.fromDDL(_FORMATTED_SCHEMA),
    )


def _summarise_conversation(conv_id: int, parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    rewrites_history = False
    for part in parts:
        for role, content in chat_markup.parse(part["text"]):
            turns_hash.update(f"{role}\n{content}\n".encode())
            n_turns += 1
        for span in part["spans"]:
            if span["loss"]:
                content = chat_markup.unescape(
                    part["text"][span["content_start"] : span["content_end"]]
                )
                loss_hash.update(content.encode())
                loss_chars += len(content)
        formatted_chars += len(part["text"])
        rewrites_history |= part["rewrites_history"]
    return {
        "conv_id": conv_id,
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
        "rewrites_history": rewrites_history,
    }


def audit_formatted(formatted: DataFrame) -> DataFrame:
    """Parse conversations in the default markup and compute checksums to verify their content and loss masks.

    Returns one row per conversation with the number of parsed turns, the SHA-256 of their roles and contents (each
    followed by a newline), and the length and SHA-256 of the unescaped text included in the loss. Unsplit conversations
    are hashed before the shuffle. Only split conversations have their text shuffled, so that their parts can be hashed
    incrementally in order.
    """
    summary_schema = StructType.fromDDL(_SUMMARY_SCHEMA)

    def summarise_unsplit(parts: Iterator[dict]) -> Iterator[dict]:
        for part in parts:
            if part["whole"]:
                part.update(
                    summary=_summarise_conversation(part["conv_id"], [part]),
                    text=None,
                    spans=None,
                )
            yield part

    def finalise_summaries(parts: Iterator[dict]) -> Iterator[dict]:
        for conv_id, conv_parts in groupby(parts, lambda part: part["conv_id"]):
            first_part = next(conv_parts)
            yield first_part["summary"] or _summarise_conversation(
                conv_id, chain([first_part], conv_parts)
            )

    preaggregated = _map_rows(
        formatted,
        summarise_unsplit,
        StructType.fromDDL(_FORMATTED_SCHEMA).add("summary", summary_schema),
    )
    return _map_rows(
        preaggregated.repartition("conv_id").sortWithinPartitions("conv_id", "part"),
        finalise_summaries,
        summary_schema,
    )
