"""Normalize chat records of many layouts into canonical turns using schema fingerprinting.

A record's fingerprint is a hash of its nested field paths, limited to those that some layout declares, so ids
and other metadata do not change it. The fingerprint selects a declared layout, which Spark applies as a column
expression. Adding a layout only requires a declaration.
"""

import hashlib
import json
from collections.abc import Iterable, Sequence
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    flatten,
    lit,
    map_keys,
    sha2,
    sort_array,
    struct,
    transform,
    try_element_at,
    udf,
    when,
)

from zonecast.llm.rows import unpack_row, pack_row


def _make_turn(role: Column, text: Column) -> Column:
    return struct(role.alias("role"), text.alias("text"))


def _lookup(mapping: dict[str, str], key: Column) -> Column:
    entries = create_map(*(lit(part) for pair in mapping.items() for part in pair))
    return try_element_at(entries.cast("map<string, string>"), key)


def _values_at_path(record: Column, path: str) -> Column:
    return coalesce(try_element_at(record, lit(path)), array())


class TextTurn(NamedTuple):
    """Builds one ``role`` turn by joining ``fields`` with blank lines. ``required`` applies only to the first field."""

    role: str
    fields: tuple[str, ...]
    required: bool = True

    def paths(self) -> dict[str, bool]:
        return {name: self.required and name == self.fields[0] for name in self.fields}

    def turns(self, record: Column) -> Column:
        parts = flatten(
            concat(*(_values_at_path(record, name) for name in self.fields))
        )
        turn = _make_turn(lit(self.role), concat_ws("\n\n", array_remove(parts, "")))
        return F.filter(
            array(turn), lambda turn: (turn.text != "") | lit(self.required)
        )


class Messages(NamedTuple):
    """Builds one turn per array element from the values at the ``role`` and ``texts`` paths."""

    role: str
    texts: tuple[str, ...]
    renamed_roles: dict[str, str] = {}

    def paths(self) -> dict[str, bool]:
        return dict.fromkeys((self.role, *self.texts), True)

    def turns(self, record: Column) -> Column:
        def message_to_turn(message: Column) -> Column:
            role, *texts = (
                concat_ws("", message[f"field_{index}"])
                for index in range(len(self.paths()))
            )
            return _make_turn(
                coalesce(_lookup(self.renamed_roles, role), role), concat(*texts)
            )

        fields = (
            _values_at_path(record, path).alias(f"field_{index}")
            for index, path in enumerate(self.paths())
        )
        return transform(arrays_zip(*fields), message_to_turn)


class History(NamedTuple):
    """Builds turns from an optional chat history, stored at ``path`` as an array of ``[question, answer]`` pairs."""

    path: str

    def paths(self) -> dict[str, bool]:
        return {self.path: False}

    def turns(self, record: Column) -> Column:
        def pair_to_turns(pair: Column) -> Column:
            return transform(
                pair,
                lambda text, index: _make_turn(
                    lit(["user", "assistant"])[index % 2], text
                ),
            )

        return flatten(transform(_values_at_path(record, self.path), pair_to_turns))


class IgnoredPath(NamedTuple):
    """A ``path`` that another layout reads, and that this layout allows but ignores."""

    path: str

    def paths(self) -> dict[str, bool]:
        return {self.path: False}

    def turns(self, record: Column) -> Column:
        return array()


Layout = Sequence[TextTurn | Messages | History | IgnoredPath]

_SYSTEM = TextTurn("system", ("system", "system_prompt"), required=False)
_HISTORY = History("history[][]")
# Records with a message list often duplicate the first question in `prompt`.
_PREAMBLE = [_SYSTEM, IgnoredPath("prompt")]
# Common layouts of public chat and instruction datasets.
LAYOUTS: dict[str, Layout] = {
    "messages": [*_PREAMBLE, Messages("messages[].role", ("messages[].content",))],
    "message_parts": [
        *_PREAMBLE,
        Messages("messages[].role", ("messages[].content[].text",)),
    ],
    "mixed_messages": [
        *_PREAMBLE,
        Messages(
            "messages[].role", ("messages[].content", "messages[].content[].text")
        ),
    ],
    "speakers": [
        *_PREAMBLE,
        Messages(
            "conversations[].from",
            ("conversations[].value",),
            {"human": "user", "gpt": "assistant"},
        ),
    ],
    "contents": [
        TextTurn("system", ("systemInstruction.parts[].text",), required=False),
        Messages(
            "contents[].role", ("contents[].parts[].text",), {"model": "assistant"}
        ),
    ],
    "prompt_messages": [
        Messages("prompt[].role", ("prompt[].content",)),
        Messages("completion[].role", ("completion[].content",)),
    ],
    "instruction": [
        _SYSTEM,
        _HISTORY,
        TextTurn("user", ("instruction", "input")),
        TextTurn("assistant", ("output",)),
    ],
    "instruction_response": [
        _SYSTEM,
        TextTurn("user", ("instruction", "context")),
        TextTurn("assistant", ("response",)),
    ],
    "prompt": [
        _SYSTEM,
        TextTurn("user", ("prompt",)),
        TextTurn("assistant", ("completion",)),
    ],
    "prompt_response": [
        _SYSTEM,
        _HISTORY,
        TextTurn("user", ("prompt",)),
        TextTurn("assistant", ("response",)),
    ],
    "question": [
        _SYSTEM,
        TextTurn("user", ("question", "context")),
        TextTurn("assistant", ("answer",)),
    ],
    "question_response": [
        _SYSTEM,
        TextTurn("user", ("question",)),
        TextTurn("assistant", ("response",)),
    ],
}


def values_by_path(record: str | None) -> dict[str, list[list[str]]] | None:
    """Flatten a JSON document into strings keyed by paths such as ``messages[].role``; None for invalid JSON.

    Each path maps to one list per element of its outermost array, or a single list if it is not in an array.
    """
    try:
        stack = [("", None, json.loads(record or "", parse_int=str, parse_float=str))]
        flattened = {}
    except (ValueError, RecursionError):
        return None
    while stack:
        path, outer_index, value = stack.pop()
        if isinstance(value, dict):
            stack.extend(
                (f"{path}.{name}" if path else name, outer_index, child)
                for name, child in value.items()
            )
        elif isinstance(value, list):
            indices = reversed(range(len(value)))
            stack.extend(
                (f"{path}[]", i if outer_index is None else outer_index, value[i])
                for i in indices
            )
        else:
            value_lists = flattened.setdefault(_sanitize_surrogates(path), [])
            value_lists.extend(
                [] for _ in range(len(value_lists), (outer_index or 0) + 1)
            )
            value_lists[outer_index or 0].append(
                _sanitize_surrogates("" if value is None else str(value))
            )
    return flattened


def _sanitize_surrogates(text: str) -> str:
    """Replace lone surrogates, which JSON allows but UTF-8 cannot encode."""
    return text.encode(errors="replace").decode()


def _fingerprint(paths: Iterable[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def _layouts_by_fingerprint(layouts: dict[str, Layout]) -> dict[str, str]:
    """Map fingerprints to layout names, with one fingerprint per subset of a layout's optional paths."""
    layout_names = {}
    for name, layout in layouts.items():
        paths = {
            path: required for rule in layout for path, required in rule.paths().items()
        }
        optional = [path for path, required in paths.items() if not required]
        for omitted in (
            subset
            for size in range(len(optional) + 1)
            for subset in combinations(optional, size)
        ):
            if (
                existing := layout_names.setdefault(
                    _fingerprint(set(paths) - set(omitted)), name
                )
            ) != name:
                raise ValueError(
                    f"The layouts {existing} and {name} cannot be told apart"
                )
    return layout_names


def normalize_turns(
    records: DataFrame, column: str = "record", layouts: dict[str, Layout] = LAYOUTS
) -> DataFrame:
    """Add the ``fingerprint``, ``layout`` and ``turns`` (role, text) of the JSON records in ``column``.

    No shuffle is needed, other columns may be null, and duplicate rows get the same result. A null role or
    text becomes an empty string. Null, malformed or unrecognised records are kept with null ``turns``; use
    ``field_paths`` to declare a missing layout. Empty input gives an empty result.
    """
    declared_paths = lit(
        sorted(
            {
                path
                for layout in layouts.values()
                for rule in layout
                for path in rule.paths()
            }
        )
    )
    values = udf(values_by_path, "map<string, array<array<string>>>", useArrow=True)(
        column
    )
    df = records.select(pack_row(), values.alias("record"))
    df = df.withColumn("field_paths", sort_array(map_keys("record")))
    df = df.withColumn(
        "fingerprint",
        sha2(array_join(array_intersect(declared_paths, "field_paths"), "\n"), 256),
    )
    df = df.withColumn(
        "layout", _lookup(_layouts_by_fingerprint(layouts), col("fingerprint"))
    )

    def build_turns(layout: Layout) -> Column:
        return concat(*(rule.turns(col("record")) for rule in layout))

    turns = coalesce(
        *(
            when(col("layout") == name, build_turns(layout))
            for name, layout in layouts.items()
        )
    )
    new_columns = {name: col(name) for name in ("field_paths", "fingerprint", "layout")}
    return unpack_row(df, new_columns | {"turns": turns})
