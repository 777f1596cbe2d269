"""Test the trigram-indexed secret scan against a full regex scan. All credentials are synthetic."""

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_rows_equal, get_executed_plan
from tests.llm.samples import documents
from tests.samples import read_rows
from wordtide.llm import queries
from wordtide.llm.secret_scan import (
    BASE_RULES,
    FORMAT_RULES,
    scan_secrets,
    build_trigram_postings,
)
from wordtide.llm.trigram_queries import MATCH_ALL, AllOf, AnyOf, build_trigram_query

# Reference versions of the base rules: (pattern, capture group to check, minimum group length).
REFERENCE_RULES = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
ALL_REFERENCE_RULES = REFERENCE_RULES | {
    rule.kind: (rule.pattern, 0, 1) for rule in FORMAT_RULES
}

TEXT_FRAGMENTS = [
    *(
        "token",
        "PassWD",
        "api_key",
        "ApiKey",
        "\u017fecret",
        "to\u212aen",
        "=",
        " : ",
        '"',
        "'",
        " ",
        "\n",
    ),
    *(
        "\U0001f600",
        "\u0130",
        "abc",
        "short",
        "longer-value",
        "AKIA",
        "EXAMPLE0",
        "0123456789ab",
    ),
]
KNOWN_FORMAT_SECRETS = [
    "-----BEGIN TEST PRIVATE KEY-----",
    "ghp_" + "x" * 36,
    "xoxb-" + "0" * 12,
    "sk_live_" + "x" * 20,
    "AIza" + "x" * 35,
    ".".join(["eyJ" + "x" * 9] * 3),
    "ftp://nobody:nothing@example.org",
]


def reference_find_secrets(text, rules):
    matches = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(rules.items())
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def collect_secrets(df):
    return sorted(
        (
            (row.doc_id, [tuple(secret) for secret in row.secrets])
            for row in df.collect()
        ),
        key=repr,
    )


def passes(query, text):
    if isinstance(query, str):
        return query in text.lower()
    return (all if isinstance(query, AllOf) else any)(
        passes(term, text) for term in query.terms
    )


@pytest.mark.parametrize(
    ("pattern", "query"),
    [
        ("AKIA[A-Z0-9]+", AllOf(("aki", "kia"))),
        ("abc|xyz", AnyOf(("abc", "xyz"))),
        (r"\bab[cd].*(xyz)+", AllOf((AnyOf(("abc", "abd")), "xyz"))),
        ("abcd?", "abc"),
        ("abc|x", MATCH_ALL),
        ("(abc)*", MATCH_ALL),
        ("a[^b]c", MATCH_ALL),
        ("[0-9a-f]{24,}", MATCH_ALL),
    ],
)
def test_extracts_required_trigrams_from_pattern(pattern, query):
    assert build_trigram_query(pattern) == query


REGEX_TEMPLATES = st.sampled_from(
    ["{}{}", "({}|{})", "({})?{}", "({})+{}", "({}){{2}}{}"]
)
PATTERNS = st.recursive(
    st.sampled_from(
        ["a", "ab", "aBa", "bab", "[ab]", "[^a]", ".", "\xe9", r"\b", "(?!bb)"]
    ),
    lambda inner: st.builds(str.format, REGEX_TEMPLATES, inner, inner),
    max_leaves=6,
)


@settings(deadline=None, max_examples=300)
@given(PATTERNS, st.text("abB\xe9 ", min_size=10, max_size=16))
def test_trigram_query_has_no_false_negatives(pattern, text):
    query = build_trigram_query(pattern)
    assert all(
        passes(query, match[0]) for match in re.finditer(pattern, text, re.IGNORECASE)
    )


def test_indexed_scan_matches_full_scan_on_edge_cases(spark, as_if_large):
    rng = random.Random(1)
    rows = [
        (doc_id, "".join(rng.choices(TEXT_FRAGMENTS, k=40))) for doc_id in range(300)
    ]
    rows += [
        (None, "token=token: abcdefgh"),
        (None, " ".join(KNOWN_FORMAT_SECRETS)),
        (1, None),
        (2, ""),
        rows[7],
        rows[7],
    ]
    rows.append((900, "\xe9 secret = abcdef " * 20_000))
    expected = sorted(
        (
            (doc_id, reference_find_secrets(text, ALL_REFERENCE_RULES))
            for doc_id, text in rows
        ),
        key=repr,
    )
    assert {
        kind for _, secrets in expected for kind, _, _ in secrets
    } == ALL_REFERENCE_RULES.keys()
    assert collect_secrets(scan_secrets(documents(spark, rows))) == expected


def test_prebuilt_index_selects_candidates_for_trigram_rules(spark):
    text = "token=" + "a" * 24
    docs = documents(spark, [(1, text), (2, text)])
    postings = build_trigram_postings(docs.filter("doc_id = 1"))
    assert {row.trigram for row in postings.collect()} == {
        text[start : start + 3] for start in range(28)
    }
    expected = [(1, [("assign", 0, 30), ("hex", 6, 30)]), (2, [("hex", 6, 30)])]
    assert collect_secrets(scan_secrets(docs, BASE_RULES, postings)) == expected


def test_empty_input_returns_no_rows(spark):
    assert scan_secrets(documents(spark, [])).collect() == []


def test_secret_scan_query_returns_expected_counts_and_digests(spark, medium_tables):
    def build_expected_row(row):
        base_secrets, all_secrets = (
            reference_find_secrets(row["text"], rules)
            for rules in (REFERENCE_RULES, ALL_REFERENCE_RULES)
        )
        serialized = [
            ",".join(":".join(map(str, secret)) for secret in secrets)
            for secrets in (base_secrets, all_secrets)
        ]
        counts = (
            sum(match_kind == kind for match_kind, _, _ in base_secrets)
            for kind in REFERENCE_RULES
        )
        return (
            row["doc_id"],
            *counts,
            hashlib.sha256(serialized[0].encode()).hexdigest(),
            serialized[1],
        )

    result = queries.secret_scan(spark, medium_tables)
    assert_rows_equal(
        result, map(build_expected_row, read_rows(medium_tables, "documents"))
    )
    assert not re.search("Python|Arrow", get_executed_plan(result))
