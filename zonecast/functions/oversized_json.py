"""A strict fallback parser for the rare JSON documents that exceed the limits of Spark's parser.

Spark rejects numbers of over 1,000 digits, nesting of over 1,000 levels and very long strings.
This parser has no such limits and runs in linear time.
"""

import json
import math
import re
import sys
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Shorter documents cannot exceed any of Spark's parser limits.
MIN_OVERSIZED_LENGTH = 1000

_TOKEN = re.compile(
    r"""(?P<string>"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+")
    | (?P<number>-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)
    | (?P<word>true|false|null) | [^ \t\n\r]""",
    re.VERBOSE,
)
_VALUE_TRANSITIONS = {
    "string": [],
    "number": [],
    "word": [],
    "{": ["first_field"],
    "[": ["first_item"],
}
# Transition table: state -> token -> states to push. The last state listed is matched first.
_GRAMMAR = {
    "object": {"{": ["first_field"]},
    "value": _VALUE_TRANSITIONS,
    "first_field": {"}": [], "string": ["next_field", "value", "colon"]},
    "field": {"string": ["next_field", "value", "colon"]},
    "colon": {":": []},
    "next_field": {"}": [], ",": ["field"]},
    "first_item": {"]": []}
    | {
        token: ["next_item", *next_states]
        for token, next_states in _VALUE_TRANSITIONS.items()
    },
    "next_item": {"]": [], ",": ["next_item", "value"]},
    "end": {},
}


def top_level_numbers(text: str) -> dict[str, float | None] | None:
    """Map each top-level field to its finite numeric value or None. Return None if ``text`` is not a JSON object."""
    stack = ["end", "object"]
    fields = {}
    field_name = None
    for token in _TOKEN.finditer(text):
        state = stack.pop()
        next_states = _GRAMMAR[state].get(token.lastgroup or token[0])
        if next_states is None:
            return None
        if len(stack) == 1 and token["string"]:
            field_name = json.loads(token[0])
        elif len(stack) == 2 and state == "value":
            number = float(token["number"] or "nan")
            fields[field_name] = number if math.isfinite(number) else None
        stack += next_states
    return fields if stack == ["end"] else None


def parse_numeric_fields(text: Column, field_names: Sequence[str]) -> Column:
    """Parse the given fields into a struct with ``top_level_numbers``. Null inputs add almost no overhead."""

    def parse_batch(texts: pa.Array) -> pa.Array:
        struct_type = pa.struct([(name, pa.float64()) for name in field_names])
        encoded = pc.dictionary_encode(texts)
        return pa.array(
            map(top_level_numbers, encoded.dictionary.to_pylist()), struct_type
        ).take(encoded.indices)

    return arrow_udf(
        parse_batch, ", ".join(f"`{name}` DOUBLE" for name in field_names)
    )(text)
