"""Format conversations with a chat template and compute the spans for the loss mask.

A template is an opaque function from turns to a string. Turn spans are found by rendering one more
turn at a time, and content spans by rendering with placeholder texts. No substring search is used,
so repeated text or text that resembles the markup cannot produce wrong offsets. If a rendering does
not start with the previous one, the template rewrites history; this is flagged, and content spans
are then located in the final rendering instead.
"""

import re
from collections.abc import Callable, Collection, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, row_number

from bandwatch.llm.batches import Columns, rows_to_columns, map_batches
from bandwatch.operators.lookup import broadcast_if_small
from bandwatch.workspace import materialize

Turn = tuple[str, str]
Template = Callable[[Sequence[Turn]], str]

# Turns are ranked in blocks of this many turn numbers, so no task sorts a whole conversation.
TURNS_PER_BLOCK = 256

_CONTROL_TOKEN_PATTERN = re.compile(r"<(?=\\*/?(?:turn|role)>)")
_ESCAPED_CONTROL_TOKEN_PATTERN = re.compile(r"<\\(?=\\*/?(?:turn|role)>)")
_TAGGED_TURN_PATTERN = re.compile(r"<turn><role>(.*?)</role>(.*?)</turn>\n", re.DOTALL)
_SPANS_SCHEMA = """ARRAY<STRUCT<role: STRING, start: BIGINT, stop: BIGINT,
                         content_start: BIGINT, content_stop: BIGINT, loss: BOOLEAN>>"""


def escape_control_tokens(text: str) -> str:
    """Insert a backslash into each control token, including tokens that are already escaped."""
    return _CONTROL_TOKEN_PATTERN.sub(r"<\\", text) if "<" in text else text


def unescape_control_tokens(text: str) -> str:
    return _ESCAPED_CONTROL_TOKEN_PATTERN.sub("<", text)


def tagged(turns: Sequence[Turn]) -> str:
    """Render the default template, escaping tags in roles and texts. Inverse of `parse_tagged`."""
    return "".join(
        f"<turn><role>{escape_control_tokens(role)}</role>{escape_control_tokens(text)}</turn>\n"
        for role, text in turns
    )


def parse_tagged(formatted: str) -> list[Turn]:
    return [
        (unescape_control_tokens(role), unescape_control_tokens(text))
        for role, text in _TAGGED_TURN_PATTERN.findall(formatted)
    ]


def format_conversations(
    turns: DataFrame,
    template: Template = tagged,
    loss_roles: Collection[str] = ("assistant",),
    turns_per_part: int = 64,
) -> DataFrame:
    """Format turns as training examples (`conv_id`, `part`, `text`, `spans`, `rewrites_history`).

    `turns` has `conv_id`, `turn`, `role` and `text`; other columns are ignored. Each conversation
    is split into parts of `turns_per_part` turns, numbered from 0 and rendered independently, which
    bounds the turns per example without dropping any. `spans` holds the code point offsets of each
    turn and its content, and `loss` marks the content of `loss_roles`.

    Turns are ordered by number with nulls last, then by role and text. Duplicate rows are kept as
    separate turns. A null role or text is treated as empty, and rows with a null `conv_id` form one
    conversation. Texts are never truncated, and empty input produces empty output.
    """

    def render_part(turns: list[dict]) -> tuple:
        text, spans, rewrites_history = locate_turns(
            [(t["role"], t["text"]) for t in turns], template
        )
        labeled_spans = [
            (t["role"], *span, t["role"] in loss_roles) for t, span in zip(turns, spans)
        ]
        return text, labeled_spans, rewrites_history

    def render_batch(batch: pa.RecordBatch) -> Columns:
        return *batch.columns[:2], *rows_to_columns(
            map(render_part, batch["turns"].to_pylist()), 3
        )

    parts = (
        _with_turn_index(turns)
        .groupBy("conv_id", expr(f"place div {turns_per_part} AS part"))
        .agg(expr("sort_array(collect_list(struct(place, role, text))) AS turns"))
    )
    schema = f"conv_id BIGINT, part BIGINT, text STRING, spans {_SPANS_SCHEMA}, rewrites_history BOOLEAN"
    return map_batches(parts, render_batch, schema)


def locate_turns(
    turns: list[Turn], template: Template
) -> tuple[str, list[tuple], bool]:
    """Return the rendered text, the turn spans, and whether the template rewrites history.

    Each span is (start, stop, content start, content stop). If the template rewrites history, a
    turn's span runs from the end of the previous content to the end of its own, and a turn omitted
    from the final text has an empty span.
    """
    text, spans = "", []
    for count in range(1, len(turns) + 1):
        previous_text = text
        text = template(turns[:count])
        if not text.startswith(previous_text):
            return template(turns), _locate_spans_in_final_text(turns, template), True
        content_span = _locate_content_span(
            turns[:count], count - 1, text, template
        ) or (len(text), len(text))
        spans.append((len(previous_text), len(text), *content_span))
    return text, spans, False


def _locate_spans_in_final_text(turns: list[Turn], template: Template) -> list[tuple]:
    text, spans, stop = template(turns), [], 0
    for index in range(len(turns)):
        content_span = _locate_content_span(turns, index, text, template) or (
            stop,
            stop,
        )
        spans.append((min(stop, content_span[0]), content_span[1], *content_span))
        stop = content_span[1]
    return spans


def _locate_content_span(
    turns: list[Turn], index: int, text: str, template: Template
) -> tuple[int, int] | None:
    """Find a turn's content span in `text` by diffing renderings with two different placeholders."""
    text_a, text_b = (
        template([*turns[:index], (turns[index][0], placeholder), *turns[index + 1 :]])
        for placeholder in "01"
    )
    if text_a == text_b:
        return None
    start = min(
        _common_prefix_length(text_a, text_b), _common_prefix_length(text_a, text)
    )
    suffix_length = min(
        _common_prefix_length(text_a[::-1], text_b[::-1]),
        _common_prefix_length(text_a[::-1], text[::-1]),
    )
    return start, max(start, len(text) - suffix_length)


def _common_prefix_length(a: str, b: str) -> int:
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (
            (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
        )
    return low


def _with_turn_index(turns: DataFrame) -> DataFrame:
    """Return the turns with `place`, their zero-based index within the conversation."""
    normalized = turns.selectExpr(
        "conv_id",
        "turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
        f"coalesce(turn div {TURNS_PER_BLOCK}, {2**63 - 1}) AS block",
    )
    running_count = F.sum("count").over(Window.partitionBy("conv_id").orderBy("block"))
    offsets = (
        normalized.groupBy("conv_id", "block")
        .count()
        .select("conv_id", "block", running_count - col("count"))
        .toDF("of_conv", "of_block", "earlier")
        .filter("earlier > 0")
    )
    block_window = Window.partitionBy("conv_id", "block").orderBy(
        "turn", "role", "text"
    )
    return (
        normalized.withColumn("within", row_number().over(block_window) - 1)
        .join(
            broadcast_if_small(materialize(offsets, "turn-offsets")),
            expr("conv_id <=> of_conv AND block = of_block"),
            "left",
        )
        .selectExpr("conv_id", "role", "text", "within + coalesce(earlier, 0) AS place")
    )
