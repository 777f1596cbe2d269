"""Finding credentials with a trigram inverted index, in built-in functions only.

A rule's pattern is turned into a Boolean query over trigrams. The postings of those trigrams are intersected to
find candidate documents, and the pattern runs on these alone. A rule that demands no trigram runs on every text.
"""

import operator
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bit_get,
    col,
    concat,
    explode,
    expr,
    greatest,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from wordtide.llm.corpus import DOC_KEY, ROW, doc_key, join_decisions, text_or_empty
from wordtide.llm.expressions import split_with_matches, let, running_sums
from wordtide.llm.trigram_queries import (
    MATCH_ALL,
    AllOf,
    Query,
    build_trigram_query,
    trigrams_of,
)

_BITS_PER_MASK = 64


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: the leftmost non-overlapping matches of ``pattern`` whose ``group`` is long enough.

    The pattern is in the syntax that Java and Python share, and must not match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# The published formats of common tokens and keys.
FORMAT_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"),
    SecretRule("github", r"gh[oprsu]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{22,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule(
        "jwt",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}",
    ),
    SecretRule("url_login", r"://[^\s/:@]+:[^\s/@]+@"),
)

RULES = BASE_RULES + FORMAT_RULES


def build_trigram_postings(
    docs: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """Return the inverted index ``(trigram, doc_key)`` over the bytes of the lower-cased texts.

    Stored whole, it serves any later rules. For a single scan, only the given ``trigrams`` need postings.
    """
    return _extract_trigrams(docs, trigrams).distinct()


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    postings: DataFrame | None = None,
) -> DataFrame:
    """Return ``doc_id`` and ``secrets``, an array of ``(kind, start, end)``, for every row.

    Places count code points from 0 and ends are exclusive. Secrets are ordered by start, then by rule; those of
    different kinds may overlap. ``postings`` is a stored index of ``docs``, if there is one.

    A null or empty text has no secrets. Rows with null or repeated ids each get the secrets of their own text, and
    other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    indexed = {
        rule: query
        for rule in rules
        if (query := build_trigram_query(rule.pattern)) != MATCH_ALL
    }
    if indexed:
        trigrams = sorted(set().union(*map(trigrams_of, indexed.values())))
        postings = _extract_trigrams(docs, trigrams) if postings is None else postings
        candidates = _find_candidate_docs(postings, trigrams, list(indexed.values()))
        docs = join_decisions(docs, candidates, "left").select(f"{ROW}.*", "passes")

    is_candidate = {rule: col("passes")[place] for place, rule in enumerate(indexed)}
    found = (
        when(
            is_candidate.get(rule, lit(True)),
            _find_rule_matches(text_or_empty(), rule, rank),
        ).otherwise(array())
        for rank, rule in enumerate(rules)
    )
    secrets = transform(sort_array(concat(*found)), lambda ranked: ranked["secret"])
    return docs.select("doc_id", secrets.alias("secrets"))


def _extract_trigrams(docs: DataFrame, trigrams: Collection[str] | None) -> DataFrame:
    """List trigrams with repeats. They are cut from bytes, where a substring costs the same at any place."""
    lowered = docs.select(
        doc_key(), lower(text_or_empty()).cast("binary").alias("bytes")
    )
    places = sequence(lit(1), greatest(length("bytes") - 2, lit(1)))
    trigram = substring("bytes", col("place"), 3).cast("string")
    occurrences = lowered.withColumn("place", explode(places)).select(
        trigram.alias("trigram"), DOC_KEY
    )
    return occurrences.filter(
        octet_length("trigram") == 3
        if trigrams is None
        else col("trigram").isin(*trigrams)
    )


def _find_candidate_docs(
    postings: DataFrame, trigrams: list[str], queries: list[Query]
) -> DataFrame:
    """Return the documents that pass some query, with a flag for each query in ``passes``.

    All posting lists are merged at once into a bit per trigram and document. Tasks merge their own postings first,
    so a document is shuffled as one row, and a trigram that most documents hold makes no hot key.
    """
    numbered = postings.filter(col("trigram").isin(trigrams)).select(
        DOC_KEY,
        (array_position(lit(trigrams), col("trigram")) - 1).cast("int").alias("number"),
    )
    masks = (
        expr(
            f"bit_or(if(number DIV {_BITS_PER_MASK} = {mask}, shiftleft(1L, number % {_BITS_PER_MASK}), 0L))"
        )
        for mask in range(len(trigrams) // _BITS_PER_MASK + 1)
    )

    def passes(query: Query) -> Column:
        if isinstance(query, str):
            mask, bit = divmod(trigrams.index(query), _BITS_PER_MASK)
            return bit_get(col("masks")[mask], lit(bit)) == 1
        return reduce(
            operator.and_ if isinstance(query, AllOf) else operator.or_,
            map(passes, query.terms),
        )

    held = numbered.groupBy(DOC_KEY).agg(array(*masks).alias("masks"))
    return held.select(DOC_KEY, array(*map(passes, queries)).alias("passes")).filter(
        "array_contains(passes, true)"
    )


def _find_rule_matches(text: Column, rule: SecretRule, rank: int) -> Column:
    """Return a rule's matches as ``(start, rank, secret)``. The lengths of gaps and matches add up to their ends."""
    gaps, matches = split_with_matches(text, rule.pattern)
    values = regexp_extract_all(text, lit(rule.pattern), rule.group)

    def ranked(match: Column, end: Column) -> Column:
        start = (end - length(match)).alias("start")
        secret = struct(lit(rule.kind).alias("kind"), start, end.alias("end"))
        return struct(start, lit(rank).alias("rank"), secret.alias("secret"))

    def if_long_enough(secret: Column, value: Column) -> Column:
        return when(length(value) >= rule.min_length, secret)

    def locate(found: Column) -> Column:
        ends = running_sums(
            zip_with(gaps, found, lambda gap, match: length(gap) + length(match))
        )
        secrets = zip_with(zip_with(found, ends, ranked), values, if_long_enough)
        return when(
            size(found) > 0, F.filter(secrets, lambda secret: secret.isNotNull())
        ).otherwise(array())

    return let(matches, locate)
