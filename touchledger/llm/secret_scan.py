"""Detect credentials in full texts using regex patterns and by tracing literals to variables with sensitive names.

Constants are propagated, so in ``a = "x7Gq"; b = a + "2LmP"; db_password = b`` both literals are found.
"""

import re
from collections.abc import Iterable
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame

from touchledger.llm.assignments import Assignment, parse_assignments
from touchledger.llm.batches import map_texts
from touchledger.llm.spans import SPANS_TYPE, Span, filter_uncovered_spans

BASE_KINDS = ("assign", "access", "hex")
SECRET_KINDS = (*BASE_KINDS, "literal")

_ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
# Maps each base kind to (pattern, capture group, minimum length of that group).
_BASE_PATTERNS = {
    "assign": (re.compile(_ASSIGNMENT_PATTERN), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}
# How strongly a word in a variable name, or two adjacent words concatenated, indicates a credential.
_SENSITIVITY_BY_KEYWORD = {
    **dict.fromkeys(
        (
            "password",
            "passwd",
            "passphrase",
            "pwd",
            "secret",
            "token",
            "credential",
            "credentials",
        ),
        1.0,
    ),
    **dict.fromkeys(
        (
            "apikey",
            "accesskey",
            "privatekey",
            "signingkey",
            "encryptionkey",
            "accountkey",
        ),
        1.0,
    ),
    **dict.fromkeys(
        (
            "pass",
            "pw",
            "auth",
            "authorization",
            "bearer",
            "salt",
            "dsn",
            "connectionstring",
        ),
        0.7,
    ),
}
# Name suffixes indicating that a variable holds metadata about a credential rather than the credential itself.
_METADATA_KEYWORDS = frozenset(
    "count dir endpoint env expiry field file format header hint id label len length limit method mode name path "
    "pattern policy prefix prompt provider size timeout ttl type uri url".split()
)
_PLACEHOLDER = re.compile(
    r"(?is)none|null|nil|true|false|undefined|required|optional|string|redacted|todo|change[_-]?me|placeholder"
    r"|(?:your|example|dummy)[ _-].*|<.*>|%\(?\w*\)?s|\*+|x+|\.+|(?:os|process|config|settings|env|args|self)\.[\w.]+"
)
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_CHAR_CLASS_PATTERNS = [
    re.compile(pattern)
    for pattern in (r"[a-z]", r"(?s).[A-Z]", r"[0-9]", r"[!#$%*+/=?@^~].")
]
_PLAUSIBLE_SECRET_LENGTH = 8


class _Value(NamedTuple):
    """Fixed-size summary of a folded constant for scoring, so chained concatenations cannot grow without bound."""

    length: int = 0
    classes: int = 0
    quoted: bool = False

    def then(self, other: "_Value") -> "_Value":
        length = min(self.length + other.length, _PLAUSIBLE_SECRET_LENGTH)
        return _Value(length, self.classes | other.classes, self.quoted or other.quoted)

    @property
    def plausibility(self) -> float:
        """Score the value as a secret, penalising short values and plain unquoted words (possibly prose or variables)."""
        return (self.length / _PLAUSIBLE_SECRET_LENGTH) ** 2 * (
            1 if self.quoted or self.classes.bit_count() > 1 else 0.4
        )


def scan_secrets(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add ``spans``, sorted by start and kind: all base spans, plus uncovered literals scoring at least ``threshold``.

    Keeps every row and requires no shuffle. Null or empty text has no spans. Runtime is linear in the text length.
    """
    spans = map_texts(
        docs,
        lambda texts: [secret_spans(text, threshold) for text in texts],
        SPANS_TYPE,
    )
    return docs.withColumn("spans", spans)


def secret_spans(text: str, threshold: float = 0.5) -> list[Span]:
    base_spans = [
        Span(kind, *match.span(), True)
        for kind, (pattern, group, min_length) in _BASE_PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[group]) >= min_length
    ]
    literal_spans = [
        Span("literal", *bounds)
        for bounds, score in score_literals(text).items()
        if score >= threshold
    ]
    return sorted(
        base_spans + filter_uncovered_spans(literal_spans, base_spans),
        key=lambda span: (span.start, SECRET_KINDS.index(span.kind), span.end),
    )


def score_literals(text: str) -> dict[tuple[int, int], float]:
    """Score each literal as the maximum of name sensitivity times value plausibility over the assignments it reaches."""
    assignments = parse_assignments(text)
    literals = {
        node: [
            span for span in node.literals if not _PLACEHOLDER.fullmatch(text, *span)
        ]
        for node in assignments
    }
    class_masks = _char_classes_by_span(text, chain.from_iterable(literals.values()))
    literal_values = {
        node: _concat_literals(text, literals[node], class_masks, node.quoted)
        for node in literals
    }
    values: dict[Assignment, _Value] = {}
    # A forward reference resolves to all of the later assignment's literals, but not yet to its sources.
    for node in assignments:
        values[node] = (
            literal_values[node].then(values[node.tail])
            if node.tail
            else literal_values[node]
        )
    for assignment in assignments:
        values[assignment] = literal_values[assignment]
        for source in assignment.sources:
            values[assignment] = values[assignment].then(values[source])

    direct_scores = {
        node: score_name_sensitivity(node.name) * values[node].plausibility
        for node in assignments
    }
    propagated_scores: dict[Assignment, float] = {}
    for target in sorted(assignments, key=direct_scores.get, reverse=True):
        stack = [target]
        while stack:
            if (assignment := stack.pop()) not in propagated_scores:
                propagated_scores[assignment] = direct_scores[target]
                stack += assignment.sources
    return {
        span: score
        for assignment, score in reversed(propagated_scores.items())
        for span in literals[assignment]
    }


def score_name_sensitivity(name: str) -> float:
    """Score from 0 to 1 how likely a variable with this name is to hold a credential."""
    words = [word.lower() for word in _NAME_WORD.findall(name)]
    if not words or words[-1] in _METADATA_KEYWORDS:
        return 0.0
    if words[-1].endswith(("password", "secret", "token")):
        return 1.0
    return max(
        _SENSITIVITY_BY_KEYWORD.get(word, 0.0)
        for word in [*words, *map(str.__add__, words, words[1:])]
    )


def _concat_literals(
    text: str,
    spans: list[tuple[int, int]],
    class_masks: dict[tuple[int, int], int],
    quoted: bool,
) -> _Value:
    """Summarise the concatenated literals, including character classes that only match across a literal boundary."""
    value, last_char = _Value(quoted=quoted), ""
    for start, end in spans:
        boundary_mask = _char_class_mask(last_char + text[start]) if last_char else 0
        value = value.then(_Value(end - start, class_masks[start, end] | boundary_mask))
        last_char = text[end - 1]
    return value


def _char_classes_by_span(
    text: str, spans: Iterable[tuple[int, int]]
) -> dict[tuple[int, int], int]:
    """Return the character class mask of each span.

    Nested literals share an end offset, so each is scanned only through the first character of the next shorter one.
    """
    class_masks, scan_state_by_end = {}, {}
    for start, end in sorted(spans, reverse=True):
        stop, suffix_mask = scan_state_by_end.get(end, (end, 0))
        class_masks[start, end] = suffix_mask | _char_class_mask(text[start:stop])
        scan_state_by_end[end] = start + 1, class_masks[start, end]
    return class_masks


def _char_class_mask(literal: str) -> int:
    return sum(
        1 << bit
        for bit, pattern in enumerate(_CHAR_CLASS_PATTERNS)
        if pattern.search(literal)
    )
