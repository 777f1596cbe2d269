"""Test that pseudonyms are valid, consistent and reversible. All PII and keys are synthetic."""

import ipaddress
import re
from datetime import date
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from tests.comparing import assert_rows_equal, get_executed_plan, collect_tuples
from tests.llm.samples import assert_extra_columns_preserved, documents
from tests.samples import read_rows
from wordtide.llm import queries
from wordtide.llm.feistel import Feistel
from wordtide.llm.pseudonyms import pseudonymize, depseudonymize

KEY = "a key for the tests"

PII_SAMPLES = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "DE89370400440532013000": "iban",
    "667-01-0001": "ssn",
    "+1 (555) 555-0134": "phone",
    "555-555-0134": "phone",
    "+44 20 7946 0958": "phone",
    "192.0.2.77": "ip",
    "1984-02-29": "date",
    "29.02.1984": "date",
    "02/29/1984": "date",
    "1984/02/29": "date",
    "29-02-1984": "date",
    "Some.One+7@mail.example.org": "email",
}
NON_PII_TEXT = (
    "4111111111111112, GB83 WEST 1234 5698 7654 32, 666-01-0001, 192.0.2.256, 1.2.3.4.5, 2023-02-29, 1066-10-14, "
    "0.4111111111111111, ff4111111111111111ff, +1 23, at @home, 99999999999999999999999"
)


def extract_digits(value):
    return re.sub(r"\D", "", value)


def shape(value):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", value)))


def passes_luhn(value):
    weighted_digits = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(extract_digits(value)))
    )
    return sum(sum(divmod(number, 10)) for number in weighted_digits) % 10 == 0


def passes_modulo_97(value):
    return (
        int(
            "".join(
                str(int(char, 36)) for char in (value[4:] + value[:4]).replace(" ", "")
            )
        )
        % 97
        == 1
    )


VALIDATORS = {
    "card": passes_luhn,
    "iban": passes_modulo_97,
    "ssn": re.compile(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}").fullmatch,
    "phone": lambda value: not value.startswith("+")
    or value.startswith(("+1 ", "+44 ")),
    "ip": ipaddress.IPv4Address,
    "date": lambda value: re.search(r"(19|20)\d\d", value),
    "email": lambda value: value.endswith(".org"),
}


def pseudonymize_samples(spark, key):
    rows = pseudonymize(
        documents(spark, enumerate(f"\U0001f600 <{value}>." for value in PII_SAMPLES)),
        key,
    ).collect()
    return dict(zip(PII_SAMPLES, sorted(rows, key=lambda row: row.doc_id), strict=True))


@pytest.fixture(scope="module")
def replaced(spark):
    return pseudonymize_samples(spark, KEY)


@pytest.mark.parametrize(("value", "kind"), PII_SAMPLES.items())
def test_pseudonym_is_different_valid_value_in_same_format(replaced, value, kind):
    row = replaced[value]
    assert [tuple(span) for span in row.personal_data] == [(kind, 3, 3 + len(value))]
    assert shape(row.text) == shape(f"\U0001f600 <{value}>.")
    assert row.text[3:-2] != value
    assert VALIDATORS[kind](row.text[3:-2])


def test_pseudonyms_are_consistent_across_documents_and_formats(replaced):
    pseudonyms = {value: row.text[3:-2] for value, row in replaced.items()}
    assert pseudonyms["4111111111111111"] == extract_digits(
        pseudonyms["4111 1111 1111 1111"]
    )
    assert extract_digits(pseudonyms["+1 (555) 555-0134"]) == "1" + extract_digits(
        pseudonyms["555-555-0134"]
    )
    day = date.fromisoformat(pseudonyms["1984-02-29"])
    assert (pseudonyms["29.02.1984"], pseudonyms["02/29/1984"]) == (
        f"{day:%d.%m.%Y}",
        f"{day:%m/%d/%Y}",
    )
    assert (pseudonyms["1984/02/29"], pseudonyms["29-02-1984"]) == (
        f"{day:%Y/%m/%d}",
        f"{day:%d-%m-%Y}",
    )


def test_replaces_timestamp_date_and_preserves_time(spark, replaced):
    rows = [(1, "born 1984-02-29T06:15:00Z"), (2, "part 1984-02-29TX")]
    expected = [(1, f"born {replaced['1984-02-29'].text[3:-2]}T06:15:00Z"), rows[1]]
    assert_rows_equal(
        pseudonymize(documents(spark, rows), KEY).select("doc_id", "text"), expected
    )


def test_different_key_produces_different_pseudonyms(spark, replaced):
    assert all(
        row.text != replaced[value].text
        for value, row in pseudonymize_samples(spark, "another key").items()
    )


def test_feistel_network_is_invertible_permutation(spark):
    radices = [3, 10, 7]
    domain = [list(digits) for digits in product(*map(range, radices))]
    df = spark.createDataFrame([(digits,) for digits in domain], "old ARRAY<INT>")
    df = df.withColumn("new", Feistel(KEY).permute(col("old"), lit(radices), "test"))
    actual = collect_tuples(
        df.withColumn(
            "back", Feistel(KEY, inverse=True).permute(col("new"), lit(radices), "test")
        )
    )
    assert sorted(permuted for _, permuted, _ in actual) == domain
    assert all(original == restored for original, _, restored in actual)
    assert sum(original == permuted for original, permuted, _ in actual) < 8


def test_edge_case_rows_round_trip_and_non_pii_rows_are_unchanged(spark):
    clean_rows = [(1, None), (2, ""), (3, NON_PII_TEXT)]
    all_pii_row = (None, ", ".join(PII_SAMPLES))
    rows = [
        *clean_rows,
        all_pii_row,
        all_pii_row,
        (4, "word " * 200_000 + "192.0.2.1 " * 500),
    ]
    result = pseudonymize(documents(spark, rows), KEY).toArrow()
    assert_extra_columns_preserved(result)
    assert {
        row for row in collect_tuples(result.select(["doc_id", "text"])) if row in rows
    } == set(clean_rows)
    assert sorted(map(len, result["personal_data"].to_pylist())) == [
        0,
        0,
        0,
        len(PII_SAMPLES),
        len(PII_SAMPLES),
        500,
    ]
    assert_rows_equal(
        depseudonymize(spark.createDataFrame(result), KEY).select("doc_id", "text"),
        rows,
    )


def test_empty_input_returns_no_rows(spark):
    assert pseudonymize(documents(spark, []), KEY).collect() == []


def test_pii_query_replaces_all_pii_and_preserves_other_text(spark, medium_tables):
    pii_pattern = re.compile(
        r"\b\d{16}\b|\+1 \(\d+\) [\d-]+|\b\d+(?:\.\d+){3}|[\w.]+@[\w.]+\w"
    )
    result = queries.pii_pseudonyms(spark, medium_tables)
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(result))
    output_by_id = {row.doc_id: row for row in result.collect()}
    for row in read_rows(medium_tables, "documents"):
        values, output_row = (
            pii_pattern.findall(row["text"]),
            output_by_id[row["doc_id"]],
        )
        invalid_cards = [
            value
            for value in values
            if value.isdigit() and not (passes_luhn(value) and value[0] in "23456")
        ]
        assert output_row.n_replaced == len(values) - len(invalid_cards)
        assert [value for value in values if value in output_row.text] == invalid_cards
        assert pii_pattern.split(output_row.text) == pii_pattern.split(row["text"])
