"""A language-agnostic lexer for assignments in source code and configuration files.

Supports ``name = value`` with the usual operators, quoted and indexed keys, type annotations, XML elements,
``#define`` and ``ENV`` lines, ``("name", value)`` arguments and ``name``/``value`` pairs. A value is a sequence of
string literals, unquoted words and variable references, which are resolved to the assignments that define them.
A value of any length may contain nested assignments, as in a URL or a connection string.
"""

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

_MAX_STRING_PREFIX_LENGTH = len("rb")
_NAME = re.compile(r"[\w$.-]++")
_ASSIGNMENT_MARKERS = ("=", ":", "<", "(", "#define", "ENV", "ARG")
_TARGET = re.compile(
    r"""
      (?<![\w$.-]) (?P<name>[\w$.-]++) ["']? \]?
      (?: [ \t]*+ : [ \t]*+ [&\w.\[\]<>?]++ (?=[ \t]++=[^=]) )?
      [ \t]*+ (?: := | => | <- | [+?]= | =(?!=) | :(?!:|//) ) [ \t]*+
    | (?: \#define | \bENV | \bARG ) [ \t]++ (?P<declared>\w++) [ \t]++ (?!=)
    | \( \s*+ ["'] (?P<argument>[\w.-]++) ["'] \s*+ , \s*+
    | < (?P<element>[\w.-]++) > \s*+ (?=[^<>\s][^<>\n]*+\s*+</)
    """,
    re.VERBOSE,
)
_TERM = re.compile(
    r'''
      (?:\(\s*+)? [rRbBuUfF@]{0,2} (?: """(?P<block>(?:[^"]|"(?!""))*+)"""
                                     | "(?P<double>(?:[^"\\\n]|\\.)*+)"
                                     | '(?P<single>(?:[^'\\\n]|\\.)*+)'
                                     | `(?P<template>[^`]*+)` )
    | (?P<bare> \$\{[\w.-]++\} | [^\s,;"'`()\[\]{}<>&]++ ) (?P<call> (?=[(\[]) )?
    ''',
    re.VERBOSE,
)
_CONCATENATION = re.compile(
    r"""[ \t]*+(?:\+|\|\||\.(?=[ \t]*+["'$]))\s*+|[ \t]++(?=["'])"""
)
_INTERPOLATION = re.compile(r"[$#]?\{\{? ?([\w.-]++) ?\}\}?|\$(\w++)")


@dataclass(eq=False)
class Assignment:
    """A parsed assignment: its name, the spans of its literals and the source assignments it depends on.

    ``tail`` is the source that holds the remaining literals of a nested value.
    """

    name: str
    literals: list[tuple[int, int]] = field(default_factory=list)
    sources: list["Assignment"] = field(default_factory=list)
    quoted: bool = False
    tail: "Assignment | None" = None


class _Term(NamedTuple):
    """The span of one part of a value. ``kind`` is a ``_TERM`` group name, or ``rest`` for an unquoted word's suffix."""

    kind: str
    start: int
    end: int


class _UnquotedWord:
    """An unquoted word whose references are resolved once and shared by all values that start inside it.

    ``tails`` holds one anonymous assignment per reference, representing the suffix that starts at that reference.
    """

    def __init__(self, text: str, term: _Term, scope: dict[str, Assignment]):
        references = list(_find_references(text, term, scope))
        self.end = term.end
        self.tails = [Assignment("") for _ in references]
        self._stops = [*(start for start, _, _ in references), term.end]
        for tail, (_, end, sources) in zip(self.tails, references):
            tail.sources += sources
            self.add_rest(end, tail)

    def add_rest(self, start: int, assignment: Assignment) -> None:
        index = bisect_left(self._stops, start)
        assignment.literals += (
            [(start, self._stops[index])] if start < self._stops[index] else []
        )
        if index < len(self.tails):
            assignment.tail = self.tails[index]
            assignment.sources.append(assignment.tail)


def parse_assignments(text: str) -> list[Assignment]:
    """Parse all assignments in source order.

    A reference resolves to the name's most recent preceding assignment, or to its first assignment if none precedes
    it. Suffixes shared by nested values are emitted before those values as anonymous assignments.
    """
    statements = (
        list(_parse_statements(text))
        if any(marker in text for marker in _ASSIGNMENT_MARKERS)
        else []
    )
    named_assignments = [Assignment(name) for name, _ in statements]
    assignments = []
    word = None
    scope = {
        _normalise_variable_name(assignment.name): assignment
        for assignment in reversed(named_assignments)
    }
    for assignment, (_, terms) in zip(named_assignments, statements):
        for term in terms:
            if term.kind != "rest":
                _resolve_term(text, term, assignment, scope)
                continue
            if not word or word.end != term.end:
                word = _UnquotedWord(text, term, scope)
                assignments += reversed(word.tails)
            word.add_rest(term.start, assignment)
        assignments.append(assignment)
        scope[_normalise_variable_name(assignment.name)] = assignment
    return assignments


def _parse_statements(text: str) -> Iterator[tuple[str, list[_Term]]]:
    position, word_end, pending_key = 0, 0, None
    while target := _TARGET.search(text, position):
        name = target[target.lastgroup]
        position = target.end()
        # A value nested in an unquoted word extends to its end. Only the innermost can be a name or string prefix instead.
        if position + _MAX_STRING_PREFIX_LENGTH < word_end and not _NAME.fullmatch(
            text, position, word_end
        ):
            terms = [_Term("rest", position, word_end)]
        else:
            terms, position = _parse_value(text, position)
            if terms and terms[-1].kind == "bare":
                word_end = terms[-1].end
        if terms:
            is_pair = pending_key and name.lower() == "value"
            key_name = (
                text[pending_key.start : min(pending_key.end, target.start())]
                if is_pair
                else ""
            )
            yield key_name or name, terms
        pending_key = terms[0] if terms and name.lower() in ("name", "key") else None


def _parse_value(text: str, position: int) -> tuple[list[_Term], int]:
    """Return the terms starting at ``position`` and the offset at which to resume scanning for assignments."""
    terms = []
    while term_match := _TERM.match(text, position):
        terms.append(
            _Term(term_match.lastgroup, *term_match.span(term_match.lastgroup))
        )
        concat_match = _CONCATENATION.match(text, term_match.end())
        position = (concat_match or term_match).end()
        if not concat_match:
            break
    if terms and terms[-1].kind == "call":
        return terms[:-1], position
    # Rescan the last term because it may contain nested assignments, e.g. in a connection string.
    return terms, terms[-1].start if terms else position


def _resolve_term(
    text: str, term: _Term, assignment: Assignment, scope: dict[str, Assignment]
) -> None:
    """Split a term into references and literal spans, and add them to the assignment."""
    kind, start, end = term
    if kind == "bare" and (
        source := scope.get(_normalise_variable_name(text[start:end]))
    ):
        assignment.sources.append(source)
        return
    assignment.quoted |= kind != "bare"
    for ref_start, ref_end, sources in _find_references(text, term, scope):
        assignment.sources += sources
        assignment.literals += [(start, ref_start)] if start < ref_start else []
        start = ref_end
    assignment.literals += [(start, end)] if start < end else []


def _find_references(
    text: str, term: _Term, scope: dict[str, Assignment]
) -> Iterator[tuple[int, int, list[Assignment]]]:
    """Yield the start, end and defining assignment (if any) of each reference in a term."""
    _, start, end = term
    for reference in _INTERPOLATION.finditer(text, start, end):
        source = scope.get(_normalise_variable_name(reference[reference.lastindex]))
        # An unresolved $word within a literal is more likely part of a password than a variable.
        if source or reference.lastindex == 1 or reference.span() == (start, end):
            yield *reference.span(), [source] if source else []
            start = reference.end()


def _normalise_variable_name(name: str) -> str:
    return name.lstrip("$").removeprefix("self.").removeprefix("this.")
