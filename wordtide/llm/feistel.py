"""A keyed permutation of mixed-radix numbers, implemented as a column expression."""

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat_ws,
    conv,
    lit,
    pmod,
    sha2,
    substring,
    to_json,
    transform,
    when,
)

from wordtide.llm.expressions import let

ROUNDS = 10
_HASH_DIGITS = 15


@dataclass(frozen=True)
class Feistel:
    """An alternating Feistel network over mixed-radix digits.

    The two halves are the digits at even and odd indices. Each round adds a SHA-256 hash of the key and one half to
    every digit of the other half, modulo that digit's radix. The output therefore has the same radices as the input
    and needs no cycle walking. The ``inverse`` network subtracts the same hashes in reverse order.
    """

    key: str = field(repr=False)
    inverse: bool = False

    def permute(self, digits: Column, radices: Column, tweak: str) -> Column:
        """Apply the keyed permutation to an array of digits. Each ``tweak`` selects an independent permutation."""
        rounds = lit(sorted(range(ROUNDS), reverse=self.inverse))

        def run_round(state: Column, round_index: Column, bases: Column) -> Column:
            def is_active(index: Column) -> Column:
                return (index + round_index) % 2 == 0

            def shift_digit(digit: Column, index: Column, message: Column) -> Column:
                digest = sha2(concat_ws("|", message, index), 256)
                shift = conv(substring(digest, 1, _HASH_DIGITS), 16, 10).cast("long")
                shifted = pmod(
                    digit - shift if self.inverse else digit + shift, bases[index]
                ).cast("int")
                return when(is_active(index), shifted).otherwise(digit)

            inactive = F.filter(state, lambda _, index: ~is_active(index))
            message = concat_ws(
                "|",
                lit(self.key),
                lit(tweak),
                round_index,
                to_json(bases),
                to_json(inactive),
            )
            return let(
                message,
                lambda msg: transform(
                    state, lambda digit, index: shift_digit(digit, index, msg)
                ),
            )

        initial = digits.cast("array<int>")
        return let(
            radices,
            lambda bases: aggregate(
                rounds, initial, lambda state, n: run_round(state, n, bases)
            ),
        )
