"""Credential detection and redaction.

Literals are scored by the names they are assigned to, after constant propagation, and by how
much their value looks like a secret. Matches of three regex patterns are also reported, regardless of context.
"""

import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, udf

from zonecast.llm.assignments import find_assigned_literals
from zonecast.llm.rows import text_or_empty

_KEYWORDS = "password|passwd|secret|token|api_?key"
# Maps each kind to (regex, minimum secret length). The capture group is the secret.
PATTERNS = {
    "assign": (
        rf"""(?ai)(?=[psta])(?:{_KEYWORDS})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f][0-9a-f]{31,})", 32),
}
KINDS = [*PATTERNS, "literal"]

# Confidence that a variable whose name ends with the pattern holds a secret, highest first.
NAME_WEIGHTS = {
    "pass(word|wd|phrase)|secret|(api|access|secret|private|signing|encryption|master)_?key": 1.0,
    "token|credentials?|authorization|(?<![a-z])(pwd|pass|auth|bearer)": 0.9,
    "(?<![a-z])(key|salt|cookie|signature)": 0.55,
}
# Optional suffix allowed after a NAME_WEIGHTS pattern.
_SUFFIX = r"(_?(\d+|value|str|hex|b64|prod|dev|live))?"
# Placeholders rather than real secrets: templates, masks, config lookups and dummy values such as "changeme".
PLACEHOLDERS = (
    r"(?i)^(?:[$%#]?[<{\[(].*[>}\])]s?|\$\w+|[x*.#_-]+|none|null|true|false|required|optional|change_?me|password)$"
    r"|^(?:your|insert|enter)[ _-]|^(?:os\.environ|process\.env|self|this|config|settings|args|request)\."
)
MASK = "[SECRET]"

_SECRETS_SCHEMA = "array<struct<kind: string, start: int, end: int, name: string, score: double, match_start: int>>"
_COMPILED_PATTERNS = {
    kind: (re.compile(pattern), min_length)
    for kind, (pattern, min_length) in PATTERNS.items()
}


def _score_variable_name(name: str) -> float:
    normalized = re.sub(r"(?<=[a-z0-9])(?=[A-Z])|[.-]", "_", name).lower()
    if re.search("(^|_)pub(lic)?_", normalized):
        return 0.0
    return next(
        (
            weight
            for pattern, weight in NAME_WEIGHTS.items()
            if re.search(f"({pattern}){_SUFFIX}$", normalized)
        ),
        0.0,
    )


def _score_secret_value(value: str, is_quoted: bool) -> float:
    """Score a value, favoring long ones with mixed character classes. Unquoted words and variables score zero."""
    if len(value) < 6 or re.search(PLACEHOLDERS, value):
        return 0.0
    has_mixed_chars = re.search("[A-Za-z]", value) and re.search(
        r"[0-9]|[!#$%&*+/=?@^~]\w", value
    )
    if re.search(r"\s", value):
        return (0.6 if has_mixed_chars else 0.5) * is_quoted
    if has_mixed_chars:
        return 1.0 if len(value) >= 20 else 0.8
    return 0.6 * is_quoted


def _scan_for_secrets(
    text: str, threshold: float
) -> list[tuple[str, int, int, str | None, float, int]]:
    findings = [
        (kind, *match.span(1), None, 1.0, match.start())
        for kind, (pattern, min_length) in _COMPILED_PATTERNS.items()
        for match in pattern.finditer(text)
        if match.end(1) - match.start(1) >= min_length
    ]
    # A literal assigned to several names is reported once, under the highest-scoring name.
    best_by_span = {}
    for literal in find_assigned_literals(text, _score_variable_name):
        score, span = (
            _score_variable_name(literal.name)
            * _score_secret_value(literal.value, literal.quoted),
            literal[:2],
        )
        if score >= threshold:
            best_by_span[span] = max(best_by_span.get(span, ()), (score, literal.name))
    findings += [
        ("literal", *span, name, score, span[0])
        for span, (score, name) in best_by_span.items()
    ]
    return sorted(
        findings, key=lambda secret: (secret[1], KINDS.index(secret[0]), secret[2])
    )


def find_secrets(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add a ``secrets`` array with the ``kind``, ``start``, ``end``, target ``name`` and ``score`` of each finding.

    Findings are sorted by start, then kind. ``match_start`` is the start of the full match: the keyword for
    ``assign``, otherwise ``start``. Offsets are in code points, end exclusive.

    The full text is scanned, no other column is read, and there is no shuffle, so other columns may be null and
    duplicate rows get the same result. Null or empty text has no secrets. Empty input returns an empty result.
    """
    scan_udf = udf(
        lambda text: _scan_for_secrets(text, threshold), _SECRETS_SCHEMA, useArrow=True
    )
    return docs.withColumn("secrets", scan_udf(text_or_empty()))


def redact_secrets(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Mask each contiguous span of ``text`` reported by ``find_secrets``, keeping the same rows and columns."""

    def redact_text(text: str) -> str | None:
        parts, position = [], 0
        for _, start, end, *_ in _scan_for_secrets(text, threshold):
            if start > position or not parts:
                parts += [text[position:start], MASK]
            position = max(position, end)
        # Return None when there are no secrets to avoid serializing unchanged text back to the JVM.
        return "".join([*parts, text[position:]]) if parts else None

    return docs.withColumn(
        "text",
        coalesce(udf(redact_text, "string", useArrow=True)(text_or_empty()), "text"),
    )
