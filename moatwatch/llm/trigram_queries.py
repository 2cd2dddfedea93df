"""Derive the trigrams a text must contain to match a regular expression (Cox, 2012).

A query is a single trigram, or an AND or OR of subqueries. It may produce false positives but never
false negatives. Trigrams are three lowercased ASCII characters.
"""

import re
import warnings
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax


@dataclass(frozen=True)
class AllOf:
    parts: frozenset["Query"]


@dataclass(frozen=True)
class AnyOf:
    parts: frozenset["Query"]


Query = str | AllOf | AnyOf

MATCH_ALL = AllOf(frozenset())

# Character classes and string sets above these sizes are not selective enough to enumerate.
_MAX_CHAR_CLASS_SIZE = 8
_MAX_STRINGS = 32

# Patterns run in Java, which parses these constructs differently from Python: octal and \v escapes,
# nested and intersected character classes, and the comments and Unicode case flags.
_JAVA_SPECIFIC_SYNTAX = re.compile(
    r"\\[0v]|&&|\[\^?\]?(?:\\.|[^\]\\])*\[|\(\?[a-z]*[xu]"
)


def build_trigram_query(pattern: str) -> Query:
    """Build a query satisfied by every text that contains a match for ``pattern``.

    Returns ``MATCH_ALL`` if no trigram is required or the pattern uses Java-specific syntax.
    """
    if _JAVA_SPECIFIC_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        with warnings.catch_warnings(action="ignore"):
            return _analyze_sequence(syntax.parse(pattern)).query
    except re.error:
        return MATCH_ALL


def trigrams_in(query: Query) -> set[str]:
    """Return all trigrams referenced by a query."""
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_in, query.parts))
    )


def _all_of(queries: Iterable[Query]) -> Query:
    return _combine_queries(AllOf, queries)


def _any_of(queries: Iterable[Query]) -> Query:
    queries = set(queries)
    return MATCH_ALL if MATCH_ALL in queries else _combine_queries(AnyOf, queries)


def _combine_queries(
    query_type: type[AllOf | AnyOf], queries: Iterable[Query]
) -> Query:
    parts = frozenset().union(
        *(q.parts if isinstance(q, query_type) else [q] for q in queries)
    )
    return next(iter(parts)) if len(parts) == 1 else query_type(parts)


def _contains_any(strings: set[str]) -> Query:
    if len(strings) > _MAX_STRINGS:
        return MATCH_ALL
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in strings
    )


@dataclass(frozen=True)
class _MatchInfo:
    """Properties that hold for every match of a subpattern.

    Each match has a prefix in ``heads`` and a suffix in ``tails``, both at most two characters
    long. ``strings`` is the exact set of matches, if it is small enough to enumerate.
    """

    heads: set[str]
    tails: set[str]
    query: Query
    strings: set[str] | None = None


def _exact_match(strings: set[str]) -> _MatchInfo:
    prefixes = {text[:2] for text in strings}
    suffixes = {text[-2:] for text in strings}
    return _MatchInfo(prefixes, suffixes, _contains_any(strings), strings)


_UNKNOWN_MATCH = _MatchInfo({""}, {""}, MATCH_ALL)
_EMPTY_MATCH = _exact_match({""})


def _cross_concat(left_strings: set[str], right_strings: set[str]) -> set[str]:
    return {left + right for left in left_strings for right in right_strings}


def _concatenate(left: _MatchInfo, right: _MatchInfo) -> _MatchInfo:
    if (
        left.strings
        and right.strings
        and len(left.strings) * len(right.strings) <= _MAX_STRINGS
    ):
        return _exact_match(_cross_concat(left.strings, right.strings))
    boundary_query = _contains_any(_cross_concat(left.tails, right.heads))
    return _MatchInfo(
        (
            {text[:2] for text in _cross_concat(left.strings, right.heads)}
            if left.strings
            else left.heads
        ),
        (
            {text[-2:] for text in _cross_concat(left.tails, right.strings)}
            if right.strings
            else right.tails
        ),
        _all_of([left.query, boundary_query, right.query]),
    )


def _alternate(one: _MatchInfo, other: _MatchInfo) -> _MatchInfo:
    if (
        one.strings
        and other.strings
        and len(one.strings | other.strings) <= _MAX_STRINGS
    ):
        return _exact_match(one.strings | other.strings)
    query = _any_of([one.query, other.query])
    return _MatchInfo(one.heads | other.heads, one.tails | other.tails, query)


def _repeat(body: _MatchInfo, min_count: int, max_count: int) -> _MatchInfo:
    if min_count == 0:
        return _alternate(body, _EMPTY_MATCH) if max_count == 1 else _UNKNOWN_MATCH
    # Repetitions beyond the third add no new trigrams.
    info = reduce(_concatenate, [body] * min(min_count, 3))
    return (
        info
        if min_count == max_count <= 3
        else _MatchInfo(info.heads, info.tails, info.query)
    )


def _analyze_char_class(members: Iterable[tuple]) -> _MatchInfo:
    characters = set()
    for opcode, value in members:
        if opcode not in (syntax.LITERAL, syntax.RANGE):
            return _UNKNOWN_MATCH
        low, high = value if opcode is syntax.RANGE else (value, value)
        if not chr(high).isascii():
            return _UNKNOWN_MATCH
        characters |= {chr(code).lower() for code in range(low, high + 1)}
    return (
        _exact_match(characters)
        if len(characters) <= _MAX_CHAR_CLASS_SIZE
        else _UNKNOWN_MATCH
    )


def _analyze_sequence(nodes: Iterable[tuple]) -> _MatchInfo:
    return reduce(_concatenate, (_analyze_node(*node) for node in nodes), _EMPTY_MATCH)


def _analyze_node(opcode, value) -> _MatchInfo:
    match opcode:
        case syntax.LITERAL:
            return _analyze_char_class([(opcode, value)])
        case syntax.IN:
            return _analyze_char_class(value)
        case syntax.SUBPATTERN:
            return _analyze_sequence(value[-1])
        case syntax.ATOMIC_GROUP:
            return _analyze_sequence(value)
        case syntax.BRANCH:
            return reduce(_alternate, map(_analyze_sequence, value[-1]))
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_count, max_count, body = value
            return _repeat(_analyze_sequence(body), min_count, max_count)
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return _EMPTY_MATCH
    return _UNKNOWN_MATCH
