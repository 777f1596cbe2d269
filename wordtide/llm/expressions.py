"""Helpers for building column expressions over arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat_ws,
    floor,
    get,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    transform,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``; Spark otherwise re-evaluates it at every use in a lambda."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def total(numbers: Column) -> Column:
    return aggregate(numbers, lit(0), lambda acc, x: acc + x)


def running_sums(numbers: Column) -> Column:
    """Return the prefix sums of an array. The stride doubles on each pass to limit copying of long arrays."""

    def scan_step(sums: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - stride), lit(0)))

    def build_steps(values: Column) -> Column:
        return sequence(lit(0), floor(log2(size(values) + 1)))

    return let(
        numbers, lambda values: aggregate(build_steps(values), values, scan_step)
    )


def split_with_matches(text: Column, pattern: str) -> tuple[Column, Column]:
    """Split a text on the leftmost non-overlapping matches of a pattern and return ``(segments, matches)``.

    Segment ``i`` precedes match ``i``, and a final segment ends the text. The pattern must not match the empty string.
    """
    return split(text, pattern), regexp_extract_all(text, lit(pattern), 0)


def interleave(segments: Column, separators: Column) -> Column:
    """Concatenate segments and the separators between them into a single string."""
    return array_join(
        zip_with(
            segments, separators, lambda segment, sep: concat_ws("", segment, sep)
        ),
        "",
    )
