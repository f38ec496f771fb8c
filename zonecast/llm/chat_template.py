"""Render canonical turns as training text with a loss mask, and parse that text back into turns.

A control token inside a message is escaped with a backslash after its first character, and backslashes are
doubled. Message content therefore cannot open or close a turn, and the round trip is lossless.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, udf

from zonecast.llm.chat_layouts import LAYOUTS, Layout, normalize_turns
from zonecast.llm.rows import unpack_row, pack_row

BOS_TOKEN = "<s>"
# Opening and closing delimiters by role. Any other role is rendered as `[ROLE]role[TURN]text[/TURN]`.
TURN_DELIMITERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}
CUSTOM_ROLE_DELIMITERS = ("[ROLE]", "[TURN]", "[/TURN]")

_CONTROL_TOKEN_PATTERN = "|".join(
    map(
        re.escape,
        [
            BOS_TOKEN,
            *(token for delimiters in TURN_DELIMITERS.values() for token in delimiters),
            *CUSTOM_ROLE_DELIMITERS,
        ],
    )
)
_CONTROL_TOKEN_RE = re.compile(f"({_CONTROL_TOKEN_PATTERN})")
_NEEDS_ESCAPE_RE = re.compile(rf"\\|{_CONTROL_TOKEN_PATTERN}")
_ESCAPE_SEQUENCE_RE = re.compile(r"\\(.)", re.DOTALL)
_ROLE_BY_DELIMITERS = {delimiters: role for role, delimiters in TURN_DELIMITERS.items()}


def escape(text: str) -> str:
    return _NEEDS_ESCAPE_RE.sub(lambda match: f"{match[0][0]}\\{match[0][1:]}", text)


def unescape(text: str) -> str:
    return _ESCAPE_SEQUENCE_RE.sub(r"\1", text)


def render(
    turns: list[tuple[str, str]] | None,
) -> tuple[str, list[tuple[int, int]]] | None:
    """Return the formatted conversation and the span of each assistant message in it."""
    if turns is None:
        return None
    parts = [BOS_TOKEN]
    spans = []
    length = len(BOS_TOKEN)
    for role, text in turns:
        prefix, suffix = TURN_DELIMITERS.get(role) or (
            f"{CUSTOM_ROLE_DELIMITERS[0]}{escape(role)}{CUSTOM_ROLE_DELIMITERS[1]}",
            CUSTOM_ROLE_DELIMITERS[2],
        )
        parts.append(f"{prefix}{escape(text)}{suffix}")
        if role == "assistant":
            spans.append((length + len(prefix), length + len(parts[-1]) - len(suffix)))
        length += len(parts[-1])
    return "".join(parts), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """Parse text produced by ``render`` back into ``(role, text)`` turns."""
    # The split puts text at even indices and control tokens at odd indices.
    parts = _CONTROL_TOKEN_RE.split(formatted)
    turns = []
    index = 3
    while index < len(parts):
        if parts[index] == CUSTOM_ROLE_DELIMITERS[0]:
            role = unescape(parts[index + 1])
            index = index + 2
        else:
            role = _ROLE_BY_DELIMITERS[parts[index], parts[index + 2]]
        turns.append((role, unescape(parts[index + 1])))
        index += 4
    return turns


def format_chats(
    records: DataFrame, column: str = "record", layouts: dict[str, Layout] = LAYOUTS
) -> DataFrame:
    """Add the columns from ``normalize_turns``, the ``formatted`` text and its ``loss_spans``.

    Spans are end-exclusive code point offsets that cover exactly the assistant messages. Messages and
    conversations are never truncated. Both columns are null where ``turns`` is null; see ``normalize_turns``
    for other edge cases.
    """
    render_udf = udf(
        render,
        "formatted string, loss_spans array<struct<start: int, end: int>>",
        useArrow=True,
    )
    df = normalize_turns(records, column, layouts).select(
        pack_row(), render_udf("turns").alias("rendered")
    )
    return unpack_row(
        df, {name: col("rendered")[name] for name in ("formatted", "loss_spans")}
    )


def parse_formatted_chat(formatted: Column | str, loss_spans: Column | str) -> Column:
    """Return the parsed ``turns`` and the unescaped ``loss_text`` within ``loss_spans``; null for null text."""

    def parse_row(text: str | None, spans: list | None) -> tuple | None:
        return (
            None
            if text is None
            else (
                parse(text),
                "".join(unescape(text[start:end]) for start, end in spans),
            )
        )

    schema = "turns array<struct<role: string, text: string>>, loss_text string"
    return udf(parse_row, schema, useArrow=True)(formatted, loss_spans)
