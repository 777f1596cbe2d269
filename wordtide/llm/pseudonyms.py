"""Replacing personal data by pseudonyms of the same format, in built-in functions only.

A value is validated, written as digits of a mixed radix that spans exactly the valid values of its format, and
permuted under a key. So a pseudonym is itself valid, as long as the value and punctuated like it. Equal values get
equal pseudonyms in all documents and runs without any table or shuffle, and different values never share one.
"""

import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    date_diff,
    date_format,
    format_string,
    left,
    length,
    lit,
    lpad,
    pmod,
    position,
    regexp_extract,
    regexp_extract_all,
    reverse,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from wordtide.llm.expressions import (
    split_with_matches,
    interleave,
    let,
    running_sums,
    total,
)
from wordtide.llm.feistel import Feistel

# A value starts and ends at the edge of a word or the T of a timestamp, and is no part of a longer dotted number.
_VALUE_START = r"(?<![\p{L}\p{N}])(?<!\d\.(?=\d))"
_VALUE_END = r"(?:(?![\p{L}\p{N}]|\.\d)|(?<=-\d\d-\d\d)(?=T\d\d:\d\d))"

# E.164 country codes: those of one digit, those of two, and all others.
_COUNTRY_CODE = (
    r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
)

# The years 1900 to 2099 have 17 * 4297 days.
_MIN_DATE = "1900-01-01"
_DAY_RADICES = [17, 4297]
# Where the year comes last, slashes follow the American order, and dots and hyphens the European one.
_DATE_FORMATS = {
    r"\d{4}-\d\d-\d\d": "yyyy-MM-dd",
    r"\d{4}/\d\d/\d\d": "yyyy/MM/dd",
    r"\d\d/\d\d/\d{4}": "MM/dd/yyyy",
    r"\d\d\.\d\d\.\d{4}": "dd.MM.yyyy",
    r"\d\d-\d\d-\d{4}": "dd-MM-yyyy",
}


@dataclass(frozen=True)
class ValueFormat:
    """A kind of personal data. ``pseudonym`` takes a match of ``pattern``, and gives null if it is not valid."""

    kind: str
    pattern: str
    pseudonym: Callable[[Column, Feistel], Column]


def _extract_digits(value: Column) -> Column:
    return regexp_extract_all(value, lit(r"\d"), 0).cast("array<int>")


def _replace_digits(value: Column, digits: Column) -> Column:
    return interleave(split(value, r"\d"), digits.cast("array<string>"))


def _permute_digits(value: Column, cipher: Feistel, tweak: str) -> Column:
    digits = _extract_digits(value)
    return _replace_digits(
        value, cipher.permute(digits, array_repeat(lit(10), size(digits)), tweak)
    )


def _luhn_check_digit(payload: Column) -> Column:
    def weigh(digit: Column, place: Column) -> Column:
        return (
            when(place % 2 == 1, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return pmod(
        -total(transform(reverse(_extract_digits(payload)), weigh)), lit(10)
    ).cast("string")


def _pseudonymize_card(value: Column, cipher: Feistel) -> Column:
    """Keep the first digit, which names the industry, and compute the last anew."""
    payload = left(value, length(value) - 1)
    permuted = concat(
        left(value, lit(1)), _permute_digits(substr(payload, lit(2)), cipher, "card")
    )
    return when(
        value.endswith(_luhn_check_digit(payload)),
        let(permuted, lambda new: concat(new, _luhn_check_digit(new))),
    )


def _pseudonymize_iban(value: Column, cipher: Feistel) -> Column:
    """Keep the country and the letters of the bank code, and compute the two check digits anew."""
    country = left(value, lit(2))
    account = substr(value, lit(5))

    def carry(remainder: Column, symbol: Column) -> Column:
        return concat(remainder.cast("string"), conv(symbol, 36, 10)).cast("int") % 97

    def checked(number: Column) -> Column:
        symbols = regexp_extract_all(concat(number, country, lit("00")), lit(r"\w"), 0)
        return format_string(
            "%s%02d%s", country, 98 - aggregate(symbols, lit(0), carry), number
        )

    return when(
        checked(account) == value,
        let(_permute_digits(account, cipher, "iban"), checked),
    )


def _pseudonymize_ssn(value: Column, cipher: Feistel) -> Column:
    """Areas run from 1 to 899 without 666, groups from 1 to 99, and serial numbers from 1 to 9999."""
    area, group, serial = (split(value, "-")[place].cast("int") for place in range(3))
    ranks = array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def written(new: Column) -> Column:
        return format_string(
            "%03d-%02d-%04d",
            new[0] + 1 + (new[0] >= 665).cast("int"),
            new[1] + 1,
            new[2] + 1,
        )

    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return when(
        is_valid, let(cipher.permute(ranks, lit([898, 99, 9999]), "ssn"), written)
    )


def _pseudonymize_phone(value: Column, cipher: Feistel) -> Column:
    """Keep the country code, so that a number stays linked whether it is written with or without."""
    country = regexp_extract(value, f"^{_COUNTRY_CODE}", 0)
    national = substr(value, length(country) + 1)
    return when(
        size(_extract_digits(value)).between(8, 15),
        concat(country, _permute_digits(national, cipher, "phone")),
    )


def _pseudonymize_ip_address(value: Column, cipher: Feistel) -> Column:
    """Keep each octet among those of its width: 0 to 9, 10 to 99, or 100 to 255."""
    octets = split(value, r"\.").cast("array<int>")
    floors = transform(
        octets, lambda octet: when(octet < 10, 0).when(octet < 100, 10).otherwise(100)
    )
    radices = transform(
        octets, lambda octet: when(octet < 10, 10).when(octet < 100, 90).otherwise(156)
    )
    ranks = cipher.permute(
        zip_with(octets, floors, lambda octet, floor: octet - floor), radices, "ip"
    )
    permuted = zip_with(
        ranks, floors, lambda rank, floor: (rank + floor).cast("string")
    )
    padded = zip_with(
        permuted, split(value, r"\."), lambda new, old: lpad(new, length(old), "0")
    )
    return when(array_max(octets) <= 255, array_join(padded, "."))


def _pseudonymize_date(value: Column, cipher: Feistel) -> Column:
    """Permute the days of two centuries, so that a date stays linked across its notations."""
    first_day = lit(_MIN_DATE).cast("date")
    low_radix = _DAY_RADICES[1]

    def by_notation(choice: Callable[[str], Column]) -> Column:
        return coalesce(
            *(
                when(value.rlike(shape), choice(layout))
                for shape, layout in _DATE_FORMATS.items()
            )
        )

    def in_iso_order(layout: str) -> Column:
        fields = (
            substring(value, layout.index(unit) + 1, len(unit))
            for unit in ("yyyy", "MM", "dd")
        )
        return concat_ws("-", *fields)

    def permuted(day: Column) -> Column:
        digits = cipher.permute(
            array(F.floor(day / low_radix), day % low_radix), lit(_DAY_RADICES), "date"
        )
        date = let(digits, lambda new: date_add(first_day, new[0] * low_radix + new[1]))
        return when(day.between(0, _DAY_RADICES[0] * low_radix - 1), date)

    day = date_diff(by_notation(in_iso_order).try_cast("date"), first_day)
    return let(
        let(day, permuted),
        lambda date: by_notation(lambda layout: date_format(date, layout)),
    )


def _pseudonymize_email(value: Column, cipher: Feistel) -> Column:
    """Permute the ASCII letters and digits before the top-level domain. Capitals stay in their places."""
    gaps, matches = split_with_matches(value, r"[A-Za-z0-9](?=.*\.)")

    def alphabet(symbol: Column) -> Column:
        letters = when(symbol <= "Z", string.ascii_uppercase).otherwise(
            string.ascii_lowercase
        )
        return when(symbol <= "9", string.digits).otherwise(letters)

    def permuted(symbols: Column) -> Column:
        ranks = transform(
            symbols, lambda symbol: position(symbol, alphabet(symbol)) - 1
        )
        new = cipher.permute(
            ranks, transform(symbols, lambda symbol: length(alphabet(symbol))), "email"
        )
        return zip_with(
            symbols,
            new,
            lambda symbol, rank: substr(alphabet(symbol), rank + 1, lit(1)),
        )

    return interleave(gaps, let(matches, permuted))


FORMATS = (
    ValueFormat(
        "email",
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _pseudonymize_email,
    ),
    ValueFormat(
        "iban",
        r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){1,6} [A-Z0-9]{0,3}\d)",
        _pseudonymize_iban,
    ),
    ValueFormat(
        "card",
        r"[2-6]\d{3}(?:\d{9,15}|(?: \d{4}){3}|(?:-\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
        _pseudonymize_card,
    ),
    ValueFormat("ssn", r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    ValueFormat("date", "|".join(_DATE_FORMATS), _pseudonymize_date),
    ValueFormat("ip", r"\d{1,3}(?:\.\d{1,3}){3}", _pseudonymize_ip_address),
    ValueFormat(
        "phone",
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|\+[1-9](?:[ .-]?\(?\d\)?){6,13}[ .-]?\d",
        _pseudonymize_phone,
    ),
)


def pseudonymize(
    docs: DataFrame, key: str, formats: Sequence[ValueFormat] = FORMATS
) -> DataFrame:
    """Replace the personal data in ``text``, and list it in ``personal_data`` as ``(kind, start, end)``.

    Places count code points from 0, ends are exclusive, and both hold for the old and the new text. Look-alikes that
    fail their check, such as a card number with a wrong check digit or the 30th of February, are left alone.

    A null or empty text stays as it is, with an empty list. Rows are rewritten one by one, whatever their ids, and
    other columns are kept; one named ``personal_data`` is replaced. The ``key`` is part of the query plan, so guard
    event logs like the key itself.
    """
    return _replace_pii(docs, Feistel(key), formats)


def depseudonymize(
    docs: DataFrame, key: str, formats: Sequence[ValueFormat] = FORMATS
) -> DataFrame:
    """Undo ``pseudonymize``, given the same key."""
    return _replace_pii(docs, Feistel(key, inverse=True), formats)


def _replace_pii(
    docs: DataFrame, cipher: Feistel, formats: Sequence[ValueFormat]
) -> DataFrame:
    text = col("text")
    any_format = "|".join(each.pattern for each in formats)
    gaps, matches = split_with_matches(
        text, f"{_VALUE_START}(?:{any_format}){_VALUE_END}"
    )

    def read_as(value: Column, form: ValueFormat) -> Column:
        fields = (
            lit(form.kind).alias("kind"),
            value.alias("old"),
            form.pseudonym(value, cipher).alias("new"),
        )
        return when(value.rlike(f"^(?:{form.pattern})$"), struct(*fields))

    def examine(value: Column) -> Column:
        return coalesce(*(read_as(value, form) for form in formats))

    def span(value: Column, end: Column) -> Column:
        fields = (
            value["kind"].alias("kind"),
            (end - length(value["old"])).alias("start"),
            end.alias("end"),
        )
        return when(value["new"].isNotNull(), struct(*fields))

    def assemble(values: Column, between: Column) -> Column:
        ends = running_sums(
            zip_with(
                between, values, lambda gap, value: length(gap) + length(value["old"])
            )
        )
        rewritten = interleave(
            between,
            transform(values, lambda value: coalesce(value["new"], value["old"])),
        )
        spans = F.filter(zip_with(values, ends, span), lambda place: place.isNotNull())
        return struct(rewritten.alias("text"), coalesce(spans, array()).alias("spans"))

    def result(values: Column) -> Column:
        return let(
            when(size(values) > 0, gaps).otherwise(array(text)),
            lambda between: assemble(values, between),
        )

    both = docs.withColumn("personal_data", let(transform(matches, examine), result))
    return both.withColumns(
        {"text": col("personal_data.text"), "personal_data": col("personal_data.spans")}
    )
