"""Regex patterns and validation rules for each kind of PII."""

import re
from collections.abc import Iterator

from touchledger.llm.spans import Span

PII_KINDS = ("email", "ip", "card", "phone")

# Lookbehinds and possessive quantifiers do not affect the matches. They keep search linear on long alphanumeric runs.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_NEXT_EMAIL = re.compile(r"(?<![A-Za-z0-9._%+-])" + _EMAIL.pattern)
_NUMBER_PATTERNS = {
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_MIN_BASE_DIGITS = {"ip": 4, "card": 16, "phone": 8}
_DIGITS = re.compile(r"[0-9]+")
# More permissive formats used to validate the tagger's predictions.
_FORMAT_PATTERNS = {
    "email": re.compile(
        r"(?i)[\w.%+-]++ ?(?:@|\[at]|\(at\)) ?[\w-]++(?:(?:\.| ?\[dot] ?| ?\(dot\) ?)[\w-]++)++"
    ),
    "ip": re.compile(r"[0-9]++(?:(?:\.|\[\.])[0-9]++){3}"),
    "card": _NUMBER_PATTERNS["card"],
    "phone": re.compile(
        r"(?=(?:\D*+\d){9})(?!(?:\d++\.){3})[+(]?[0-9]++(?:[ ().-]{1,2}[0-9]++)++"
    ),
}


def base_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping regex matches that pass validation, ordered by kind and start."""
    spans = [Span("email", *match.span(), True) for match in _find_emails(text)]
    for kind, pattern in _NUMBER_PATTERNS.items():
        for match in pattern.finditer(text):
            if len(extract_digits(match[0])) >= _MIN_BASE_DIGITS[
                kind
            ] and _is_valid_value(kind, match[0]):
                spans.append(Span(kind, *match.span(), True))
    return spans


def is_plausible(span: Span, text: str) -> bool:
    """Return whether a span is a complete, valid value of its kind. The tagger cannot verify checksums or ranges."""
    value = text[span.start : span.end]
    adjacent_chars = text[span.start - 1 : span.start] + text[span.end : span.end + 1]
    is_complete = not any(map(str.isalnum, adjacent_chars)) and _FORMAT_PATTERNS[
        span.kind
    ].fullmatch(value)
    return bool(is_complete) and (
        span.kind == "email" or _is_valid_value(span.kind, value)
    )


def extract_digits(value: str) -> str:
    return "".join(_DIGITS.findall(value))


def _is_valid_value(kind: str, value: str) -> bool:
    if kind == "ip":
        octets = [octet.lstrip("0") for octet in _DIGITS.findall(value)]
        return all((len(octet), octet) <= (3, "255") for octet in octets)
    digits = extract_digits(value)
    return (
        8 <= len(digits) <= 15
        if kind == "phone"
        else 13 <= len(digits) <= 19 and _passes_luhn(digits)
    )


def _passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) << index % 2, 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def _find_emails(text: str) -> Iterator[re.Match]:
    match = _NEXT_EMAIL.search(text) if "@" in text else None
    while match:
        yield match
        match = _EMAIL.match(text, match.end()) or _NEXT_EMAIL.search(text, match.end())
