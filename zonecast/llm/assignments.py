"""A tolerant lexer that extracts assignments from source code and configuration files.

It does not fully parse any language. It recognises ``name = value`` (also ``:``, ``:=``, ``+=`` and ``=>``, with
quoted, indexed, typed or multiple targets), ``name`` and ``value`` entries, setter calls, XML elements,
``#define`` and ``ENV`` lines, command-line flags and passwords in URLs. A value is a concatenation of string
literals, bare words and references. A reference to a previously assigned name resolves to that name's literals,
so a secret is found however many variables it passes through.
"""

import re
from collections import deque
from collections.abc import Callable, Iterator
from typing import NamedTuple

_NAME = r"[A-Za-z_][\w.-]{0,79}"
# Each branch begins with a literal character, which lets the regex engine skip quickly through prose.
_ASSIGNMENT = re.compile(
    rf"""=(?<![=!<>]=)(?!=)>?
    | :(?<!::)(?!:|//)=?
    | <(?P<element>{_NAME})>
    | \#define[ \t]+(?P<macro>{_NAME})[ \t]
    | ENV[ \t]+(?P<variable>{_NAME})[ \t]
    | --(?P<flag>{_NAME})[ \t](?!-)
    | \((?<=\w\()(?:[ \t]*["'](?P<argument>{_NAME})["'][ \t]*,)?""",
    re.VERBOSE,
)
# Matched backwards from the operator: an optional type or array size, closing quotes or brackets, then the name.
_REVERSED_TARGET = re.compile(
    r"""(\+?)[ \t]*(?:\]?(?:rts|gnirt[sS]|setyb)(?:\[\w+|&)?[ \t]*:|gnirts[ \t]+|\]\d*\[)?\]?["']?([\w.-]+)"""
)
_MULTIPLE_TARGETS = re.compile(
    r"[ \t]*(?:(?:var|let|const|local) )?\(?(\w+(?:, ?\w+)+)\)? "
)
_COMMA = re.compile(r"[ \t]*,")
# Setter-style calls. The target is the name in the first argument, falling back to the function name.
_SETTER = re.compile(r"(?i)\b(?:define|put|getenv|(?:set|with|add)\w*)\Z")
_URL_PASSWORD = re.compile(r"""://[^\s:/@]*:([^\s/@"']+)@""")
_OPERAND = re.compile(
    r"""[ \t]*(?:\(\s*|[|>]-?\r?\n\s*)?(?:
        (?:[\w.]+\([ \t]*["']\w+["'][ \t]*,[ \t]*)?[rbfu]{0,2}
        (?:\"\"\"([^"]*+)\"\"\" | '''([^']*+)''' | "((?:[^"\\\n]|\\.)*+)" | '((?:[^'\\\n]|\\.)*+)' | `([^`]*+)`)
        | (?P<bare>(?:[^\s"'`,;&<>(){}\[\]$]|\$\{[\w.]+\}|\$)++)(?P<call>[(\[])?
    )""",
    re.VERBOSE,
)
_CONCAT_OPERATOR = re.compile(
    r"""[ \t]*(?:\+|\.\.?(?=[\s"'$])|\|\|)\s*|[ \t]+(?=["'])"""
)
_INTERPOLATION = re.compile(r"[$#]?\{([A-Za-z_][\w.]*)\}|\$([A-Za-z_]\w*)")
_LOOKBEHIND_CHARS = 120
# Values with more parts than this are stored by reference, which keeps the cost of long chains linear.
_MAX_INLINE_PARTS = 16


class Literal(NamedTuple):
    """A literal's span, with the name and value of an assignment it contributes to."""

    start: int
    end: int
    name: str
    value: str
    quoted: bool


class _Value(NamedTuple):
    """A parsed value whose ``parts`` are ``(start, end, quoted)`` spans or nested values."""

    parts: tuple


class _ParseResult(NamedTuple):
    """A parsed value, the offset up to which its bare words consumed the text, and its end offset."""

    value: _Value
    consumed: int
    end: int


def _reference_parts(value: _Value) -> tuple:
    return value.parts if len(value.parts) <= _MAX_INLINE_PARTS else (value,)


def _resolve_interpolations(
    text: str, start: int, end: int, quoted: bool, constants: dict[str, _Value]
) -> tuple:
    """Split a literal into parts, resolving ``$name`` and ``{name}`` references to known names."""
    parts = []
    for reference in _INTERPOLATION.finditer(text, start, end):
        if resolved := constants.get(reference[reference.lastindex]):
            parts += [(start, reference.start(), quoted), *_reference_parts(resolved)]
            start = reference.end()
    parts.append((start, end, quoted))
    return tuple(
        part for part in parts if isinstance(part, _Value) or part[1] > part[0]
    )


def _parse_value(
    text: str, position: int, constants: dict[str, _Value], bare: bool = True
) -> _ParseResult:
    """Parse the value at ``position``. If ``bare`` is false, ignore bare words that are not known names."""
    parts = []
    consumed = position
    value_end = position
    while operand := _OPERAND.match(text, position):
        quoted = operand["bare"] is None
        value_end = operand.end()
        start, end = operand.span(operand.lastindex if quoted else "bare")
        consumed = consumed if quoted else end
        if operand["call"]:
            break
        names = [] if quoted else operand["bare"].split("+")
        if names and all(name in constants for name in names):
            parts += [
                part for name in names for part in _reference_parts(constants[name])
            ]
        elif quoted or bare:
            parts += _resolve_interpolations(text, start, end, quoted, constants)
        if not (concat_match := _CONCAT_OPERATOR.match(text, value_end)):
            break
        position = concat_match.end()
    return _ParseResult(_Value(tuple(parts)), consumed, value_end)


def _parse_value_list(
    text: str, position: int, count: int, constants: dict[str, _Value]
) -> list[_ParseResult]:
    """Parse ``count`` comma-separated values, or return an empty list if there are fewer."""
    results = [_parse_value(text, position, constants, bare=False)]
    while len(results) < count and (comma := _COMMA.match(text, results[-1].end)):
        results.append(_parse_value(text, comma.end(), constants, bare=False))
    return results if len(results) == count else []


def _parse_statement(
    text: str, operator: re.Match, constants: dict[str, _Value]
) -> tuple[dict[str, _Value], int]:
    """Return the assignments made by ``operator`` and the offset at which to resume scanning.

    Quoted literals and call arguments are not skipped, because they can contain nested assignments.
    """
    prefix = text[max(operator.start() - _LOOKBEHIND_CHARS, 0) : operator.start()]
    position = operator.end()
    name, is_append = operator.lastgroup and operator[operator.lastgroup], False
    if operator[0].startswith("("):
        if not (setter := _SETTER.search(prefix)):
            return {}, position
        return {
            name or setter[0]: _parse_value(text, position, constants, bare=False).value
        }, position
    if operator[0] in ("=", ":=") and (
        targets := _MULTIPLE_TARGETS.fullmatch(prefix.rpartition("\n")[2])
    ):
        names = targets[1].replace(" ", "").split(",")
        if results := _parse_value_list(text, position, len(names), constants):
            return {
                name: result.value for name, result in zip(names, results)
            }, results[0].consumed
    if not name:
        if not (target := _REVERSED_TARGET.match(prefix[::-1])):
            return {}, position
        name, is_append = target[2][::-1].lstrip("-."), bool(target[1])
    value, position, _ = _parse_value(text, position, constants)
    return {
        name: (
            _Value((constants[name], *value.parts))
            if is_append and name in constants
            else value
        )
    }, position


def _iter_assignments(text: str) -> Iterator[tuple[str, _Value]]:
    constants, position, entry_name = {}, 0, None
    url_passwords = deque(match.span(1) for match in _URL_PASSWORD.finditer(text))
    while True:
        operator = _ASSIGNMENT.search(text, position)
        while url_passwords and (not operator or url_passwords[0][0] <= operator.end()):
            yield "url_password", _Value(
                _resolve_interpolations(
                    text, *url_passwords.popleft(), False, constants
                )
            )
        if not operator:
            return
        assignments, position = _parse_statement(text, operator, constants)
        for name, value in assignments.items():
            # In an entry such as `name: X, value: Y`, treat Y as assigned to X.
            target = entry_name if entry_name and name.lower() == "value" else name
            match name.lower(), value.parts:
                case "name" | "key", [(int(start), int(end), _)]:
                    entry_name = text[start:end]
                case _:
                    entry_name = None
            constants[name] = constants[target] = value
            yield target, value


def find_assigned_literals(
    text: str, name_filter: Callable[[str], object]
) -> list[Literal]:
    """Return the literals assigned, directly or through other variables, to names matching ``name_filter``."""
    literals, visited = [], {}
    for name, value in _iter_assignments(text):
        stack = [value] if name_filter(name) else []
        spans = []
        while stack:
            part = stack.pop()
            if not isinstance(part, _Value):
                spans.append(part)
            elif id(part) not in visited:
                visited[id(part)] = part
                stack.extend(reversed(part.parts))
        for chunk_start in range(0, len(spans), _MAX_INLINE_PARTS):
            chunk = spans[chunk_start : chunk_start + _MAX_INLINE_PARTS]
            joined = "".join(text[start:end] for start, end, _ in chunk)
            literals.extend(
                Literal(start, end, name, joined, quoted)
                for start, end, quoted in chunk
            )
    return literals
