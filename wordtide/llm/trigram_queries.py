"""Compile a regular expression to a Boolean trigram query that every match must satisfy, following Cox (2012).

Trigrams are lowercase ASCII, so one index supports both case-sensitive and case-insensitive patterns. Anything they
cannot express only makes the query less selective: false positives are possible, but false negatives are not.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser as regex_syntax

# A subpattern that expands to more strings than this is treated as matching anything.
MAX_EXPANSIONS = 64
MAX_CLASS_SIZE = 8

_ZERO_WIDTH = ("AT", "ASSERT", "ASSERT_NOT")
_REPEATS = ("MAX_REPEAT", "MIN_REPEAT", "POSSESSIVE_REPEAT")


@dataclass(frozen=True)
class AllOf:
    terms: tuple["Query", ...]


@dataclass(frozen=True)
class AnyOf:
    terms: tuple["Query", ...]


type Query = str | AllOf | AnyOf

MATCH_ALL = AllOf(())


def build_trigram_query(pattern: str) -> Query:
    """Build the query for a regex in syntax common to Java and Python, or ``MATCH_ALL`` if no trigram is required."""
    return _build_sequence_query(regex_syntax.parse(pattern))


def trigrams_of(query: Query) -> set[str]:
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_of, query.terms))
    )


def _build_sequence_query(parts: Iterable[tuple]) -> Query:
    """Split the parts into runs within the expansion limit, and require one expansion of every run."""
    clauses, run_expansions = [], {""}
    for opcode, args in parts:
        expansions = _expand_part(opcode.name, args)
        if extended := _concat_expansions(run_expansions, expansions):
            run_expansions = extended
            continue
        clauses.append(_build_expansions_query(run_expansions))
        run_expansions = expansions or {""}
        if not expansions:
            clauses.append(_build_part_query(opcode.name, args))
    return _all_of([*clauses, _build_expansions_query(run_expansions)])


def _build_part_query(opcode: str, args: tuple) -> Query:
    if opcode == "SUBPATTERN" or (opcode in _REPEATS and args[0] > 0):
        return _build_sequence_query(args[-1])
    if opcode == "BRANCH":
        return _any_of(map(_build_sequence_query, args[1]))
    return MATCH_ALL


def _expand_part(opcode: str, args: object) -> set[str] | None:
    """Return all strings that a part can match, lowercased, or None if there are too many or any is non-ASCII."""
    if opcode in _ZERO_WIDTH:
        return {""}
    if opcode in ("LITERAL", "RANGE"):
        low, high = args if opcode == "RANGE" else (args, args)
        return (
            {chr(code_point).lower() for code_point in range(low, high + 1)}
            if high < 128
            else None
        )
    if opcode == "IN":
        return _union_expansions(
            [_expand_part(item_opcode.name, value) for item_opcode, value in args],
            MAX_CLASS_SIZE,
        )
    if opcode == "BRANCH":
        return _union_expansions(
            [_expand_sequence(branch) for branch in args[1]], MAX_EXPANSIONS
        )
    if opcode == "SUBPATTERN":
        return _expand_sequence(args[-1])
    if opcode in _REPEATS and args[1] <= MAX_CLASS_SIZE:
        min_count, max_count, body = args
        return _union_expansions(
            [
                _expand_sequence(list(body) * count)
                for count in range(min_count, max_count + 1)
            ],
            MAX_EXPANSIONS,
        )
    return None


def _expand_sequence(parts: Iterable[tuple]) -> set[str] | None:
    expansions = {""}
    for opcode, args in parts:
        expansions = _concat_expansions(expansions, _expand_part(opcode.name, args))
    return expansions


def _concat_expansions(
    prefixes: set[str] | None, suffixes: set[str] | None
) -> set[str] | None:
    if not prefixes or not suffixes or len(prefixes) * len(suffixes) > MAX_EXPANSIONS:
        return None
    return {prefix + suffix for prefix in prefixes for suffix in suffixes}


def _union_expansions(
    alternatives: list[set[str] | None], limit: int
) -> set[str] | None:
    if None in alternatives:
        return None
    expansions = set().union(*alternatives)
    return expansions if len(expansions) <= limit else None


def _build_expansions_query(expansions: set[str]) -> Query:
    """Require all trigrams of at least one expansion. Expansions that contain another are redundant and skipped."""
    minimal = sorted(
        text
        for text in expansions
        if not any(other in text for other in expansions - {text})
    )
    return _any_of(
        _all_of(text[start : start + 3] for start in range(len(text) - 2))
        for text in minimal
    )


def _all_of(queries: Iterable[Query]) -> Query:
    terms = tuple(dict.fromkeys(query for query in queries if query != MATCH_ALL))
    return terms[0] if len(terms) == 1 else AllOf(terms)


def _any_of(queries: Iterable[Query]) -> Query:
    terms = tuple(dict.fromkeys(queries))
    if MATCH_ALL in terms:
        return MATCH_ALL
    return terms[0] if len(terms) == 1 else AnyOf(terms)
