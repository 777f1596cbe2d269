"""Hashing the words and substrings of many texts at once, inside a task."""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on in slices of about this size, which keeps temporary arrays small and in the CPU's cache.
SLICE_BYTES = 2**16

# The multipliers of the SplitMix64 generator. The first is odd, so it has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
MIX_1 = 0xBF58476D1CE4E5B9
MIX_2 = 0x94D049BB133111EB
INVERSE_BASE = pow(BASE, -1, 2**64)

# Planes 0 and 1 hold all cased letters, punctuation and symbols.
_CLASSIFIED_CODE_POINTS = 0x20000
# Kana and Han characters, which are written without spaces.
_UNSPACED_FIRST, _UNSPACED_LAST = 0x3040, 0x9FFF

# The powers of each base that an ordinary slice needs, computed when they are first asked for.
_POWERS_CACHE: dict[int, np.ndarray] = {}


@dataclass(frozen=True)
class Words:
    """The words of consecutive texts: text ``i`` has the words from ``bounds[i]`` up to ``bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Give, for each word, the number of its text."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def of_text(self, number: int) -> np.ndarray:
        return self.hashes[self.bounds[number] : self.bounds[number + 1]]


def slices(texts: pa.Array) -> Iterator[slice]:
    """Cut a batch into runs of whole texts of about ``SLICE_BYTES`` each."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    starts = find_run_starts((np.cumsum(sizes) - sizes) // SLICE_BYTES).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Give the places at which a run of rows that are equal in all columns starts."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_start)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for all starts and lengths."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def decode_texts(texts: pa.Array) -> list[str]:
    """Return the texts as strings. Null becomes empty, and bytes that are not UTF-8 become U+FFFD."""
    return [
        (text or b"").decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


class SubstringHasher:
    """Gives any substring of a sequence a 64-bit hash that depends on its symbols only, in constant time."""

    def __init__(self, symbols: np.ndarray):
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(_get_powers(BASE, len(symbols)) * symbols, out=self._sums[1:])
        self._shifts = _get_powers(INVERSE_BASE, len(symbols) + 1)

    def __call__(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        hashes = (self._sums[ends] - self._sums[starts]) * self._shifts[starts]
        for shift, multiplier in ((30, MIX_1), (27, MIX_2)):
            hashes ^= hashes >> shift
            hashes *= multiplier
        return hashes ^ (hashes >> 31)


def hash_exact_words(texts: pa.Array) -> Words:
    """Hash the runs of bytes between ASCII white space, straight from Arrow's buffers."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, content = texts.buffers()
    text_starts = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    symbols = np.frombuffer(content, np.uint8)[text_starts[0] : text_starts[-1]]
    text_starts = text_starts - text_starts[0]
    in_word = (symbols != ord(" ")) & ((symbols < ord("\t")) | (symbols > ord("\r")))
    joins_next = in_word[:-1] & in_word[1:]
    joins_next[text_starts[(text_starts > 0) & (text_starts < len(symbols))] - 1] = (
        False
    )
    return _hash_words(symbols + 1, in_word, joins_next, text_starts)


class NormalizedWordHasher:
    """Hashes the runs of letters and digits in lower case; each Han or kana character is a word of its own."""

    def __init__(self):
        characters = map(chr, range(_CLASSIFIED_CODE_POINTS))
        lowered = [
            ord(each.lower()[0]) if unicodedata.category(each)[0] in "LMN" else 0
            for each in characters
        ]
        self._lowered = np.array(lowered, np.uint32)

    def __call__(self, texts: pa.Array) -> Words:
        strings = decode_texts(texts)
        points = code_points(" ".join(strings))
        text_starts = np.cumsum([0, *(len(text) + 1 for text in strings)])
        symbols = np.where(
            points < _CLASSIFIED_CODE_POINTS,
            self._lowered.take(points, mode="clip"),
            points,
        )
        in_word = symbols != 0
        joins = in_word & ((symbols < _UNSPACED_FIRST) | (symbols > _UNSPACED_LAST))
        return _hash_words(symbols, in_word, joins[:-1] & joins[1:], text_starts)


def _get_powers(base: int, count: int) -> np.ndarray:
    if count > 2 * SLICE_BYTES:
        return np.cumprod(np.full(count, base, np.uint64))
    if base not in _POWERS_CACHE:
        _POWERS_CACHE[base] = _get_powers(base, 2 * SLICE_BYTES + 1)
    return _POWERS_CACHE[base][:count]


def _hash_words(
    symbols: np.ndarray,
    in_word: np.ndarray,
    joins_next: np.ndarray,
    text_starts: np.ndarray,
) -> Words:
    opens, closes = in_word.copy(), in_word.copy()
    opens[1:] &= ~joins_next
    closes[:-1] &= ~joins_next
    starts = np.flatnonzero(opens)
    return Words(
        SubstringHasher(symbols)(starts, np.flatnonzero(closes) + 1),
        np.searchsorted(starts, text_starts),
    )
