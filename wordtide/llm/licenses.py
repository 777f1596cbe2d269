"""License detection by sentence matching, based on German, Manabe and Inoue (2010).

Each sentence is normalized and mapped to the IDs of the known license sentences it contains. Rules are then matched in
order against consecutive IDs. The whole scan is a single projection of built-in functions and needs no shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    flatten,
    get,
    lit,
    lower,
    regexp_instr,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from wordtide.llm.expressions import let
from wordtide.llm.license_rules import LEGAL_STEMS, RULES, SENTENCES, Rule

# A single newline does not end a sentence, since notices are usually line-wrapped. Neither does the period in "v. 2.0".
SENTENCE_END = r"[.!?](?<!\b[vV]\.)(?<!\b[vV]er\.)\s|\n[ \t\r]*\n"

# Regex replacements that normalize a lowercased sentence, applied in order.
EQUIVALENT_SPELLINGS = (
    (r"licenc", "licens"),
    (r"(?:\b|(?<=gpl))v(?:er)?\.?\s*(?=\d)", " version "),
    (r"(?<=\d)\.0\b", ""),
    (r"(?<=\d)\+", " or later"),
    (r"(?<!\d)\.|\.(?!\d)", " "),
    (r"[^\p{L}\p{N}.]+", " "),
)


def scan_licenses(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    sentence_patterns: Mapping[str, str] = SENTENCES,
    stems: Sequence[str] = LEGAL_STEMS,
) -> DataFrame:
    """Return ``doc_id``, ``license``, ``category``, ``licenses`` and ``sentence_ids`` for every row.

    ``licenses`` lists all detected licenses in ``rules`` order; ``license`` and ``category`` come from the first
    match. ``sentence_ids`` lists the matched sentences in text order. Only sentences that contain one of the
    ``stems`` are checked against ``sentence_patterns``.

    If the text is null, empty or has no license, ``license`` is null and the lists are empty. Rows are scanned
    independently, regardless of their IDs, and other columns are ignored.
    """
    with_ids = docs.select(
        "doc_id",
        _match_sentence_ids(col("text"), sentence_patterns, stems).alias(
            "sentence_ids"
        ),
    )
    matched = with_ids.withColumn("found", _apply_rules(col("sentence_ids"), rules))
    first_match = get("found", 0)
    return matched.select(
        "doc_id",
        first_match["license"].alias("license"),
        first_match["category"].alias("category"),
        array_distinct("found.license").alias("licenses"),
        "sentence_ids",
    )


def _match_sentence_ids(
    text: Column, sentence_patterns: Mapping[str, str], stems: Sequence[str]
) -> Column:
    """Return the IDs of known sentences in a text. In unpunctuated notices, one sentence may match several IDs."""

    def match_sentence(sentence: Column) -> Column:
        matches = (
            struct(
                regexp_instr(sentence, lit(rf"\b{pattern}\b")).alias("place"),
                lit(name).alias("name"),
            )
            for name, pattern in sentence_patterns.items()
        )
        return sort_array(F.filter(array(*matches), lambda match: match["place"] > 0))[
            "name"
        ]

    candidates = F.filter(
        split(lower(text), SENTENCE_END),
        lambda sentence: sentence.rlike("|".join(stems)),
    )
    return coalesce(
        flatten(transform(transform(candidates, _normalise), match_sentence)), array()
    )


def _normalise(sentence: Column) -> Column:
    for pattern, replacement in EQUIVALENT_SPELLINGS:
        sentence = regexp_replace(sentence, pattern, replacement)
    return sentence


def _apply_rules(sentence_ids: Column, rules: Sequence[Rule]) -> Column:
    """Return the matching rules. IDs are encoded as ``<a><b>``, so matching a sequence is a substring search."""
    rule_array = array(
        *(
            struct(
                lit(rule.license).alias("license"),
                lit(rule.category).alias("category"),
                lit(f"<{'><'.join(rule.sentences)}>").alias("run"),
            )
            for rule in rules
        )
    )

    def make_state(unmatched_ids: Column, matched_rules: Column) -> Column:
        return struct(unmatched_ids.alias("unclaimed"), matched_rules.alias("found"))

    def try_rule(acc: Column, rule: Column) -> Column:
        updated = make_state(
            replace(acc["unclaimed"], rule["run"], lit("|")),
            array_append(acc["found"], rule),
        )
        return when(acc["unclaimed"].contains(rule["run"]), updated).otherwise(acc)

    encoded = concat(lit("<"), array_join(sentence_ids, "><"), lit(">"))
    return let(
        encoded,
        lambda ids: aggregate(
            rule_array, make_state(ids, F.slice(rule_array, 1, 0)), try_rule
        )["found"],
    )
