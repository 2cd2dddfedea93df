"""Vectorized 64-bit hashing of the characters, words and shingles in a block of texts."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from moatwatch.llm.blocks import Ragged, apply_in_chunks

# An odd number, so that its powers have inverses modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15
_UNKNOWN = np.iinfo(np.uint32).max


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit integers."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def to_code_points(texts: pa.Array) -> Ragged:
    """Return the Unicode code points of each text. Null texts are treated as empty."""
    joined = Ragged.of_bytes(texts).values.tobytes().decode()
    sizes = pc.utf8_length(texts).fill_null(0).to_numpy()
    return Ragged.of_sizes(np.frombuffer(joined.encode("utf-32-le"), "<u4"), sizes)


class CharacterTable:
    """Applies a per-character function to code point arrays, memoized in a lookup table."""

    def __init__(self, function: Callable[[str], int]):
        self._function = function
        self._values = np.empty(0, np.uint32)

    def __call__(self, code_points: np.ndarray) -> np.ndarray:
        num_missing = int(code_points.max(initial=0)) + 1 - len(self._values)
        if num_missing > 0:
            self._values = np.pad(
                self._values, (0, num_missing), constant_values=_UNKNOWN
            )
        values = self._values.take(code_points)
        if values.max(initial=0) < _UNKNOWN:
            return values
        for code_point in np.unique(code_points[values == _UNKNOWN]):
            self._values[code_point] = self._function(chr(code_point))
        return self._values.take(code_points)


class RollingHash:
    """Polynomial rolling hash that uses prefix sums to hash any array span in constant time."""

    def __init__(self):
        self._powers = self._inverses = np.empty(0, np.uint64)

    def spans(
        self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Hash ``values[start:end]`` for each start and end. Spans must be non-empty."""
        sums = self._prefix_sums(values)
        return mix64((sums[ends] - sums[starts]) * self._inverses[starts])

    def shingles(self, items: Ragged, width: int, min_items: int = 1) -> Ragged:
        """Hash every window of ``width`` items in each row, preserving order and duplicates.

        A shorter row yields one shingle, and a row with fewer than ``min_items`` yields none.
        """
        sizes = items.sizes
        counts = np.where(sizes >= min_items, np.maximum(sizes - width + 1, 1), 0)
        # Hashing every position with slices and then masking is faster than indexing each span.
        sums = self._prefix_sums(items.values)
        hashes = np.zeros(len(items.values), np.uint64)
        np.subtract(sums[width:], sums[:-width], out=hashes[: len(sums[width:])])
        short = np.flatnonzero((counts > 0) & (sizes < width))
        hashes[items.starts[short]] = (
            sums[items.offsets[short + 1]] - sums[items.starts[short]]
        )
        hashes *= self._inverses[: len(hashes)]
        run_lengths = np.column_stack([counts, sizes - counts]).ravel()
        is_start = np.repeat(np.tile([True, False], len(items)), run_lengths)
        return Ragged.of_sizes(mix64(hashes[is_start]), counts)

    def _prefix_sums(self, values: np.ndarray) -> np.ndarray:
        if len(values) > len(self._powers):
            self._powers = np.full(len(values), _HASH_BASE, np.uint64).cumprod()
            self._inverses = np.full(
                len(values), pow(_HASH_BASE, -1, 2**64), np.uint64
            ).cumprod()
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self._powers[: len(values)], out=sums[1:])
        return sums


def folded(character: str) -> int:
    """Return a positive, case-insensitive code for the character."""
    return ord(character.lower()[0]) + 1


def is_not_space(character: str) -> bool:
    return not character.isspace()


class WordSplitter:
    """Splits texts into case-insensitive words: runs of characters matching ``is_word_char``.

    ``is_word_char`` must reject whitespace. A character matching ``is_standalone`` is its own word.
    """

    def __init__(
        self,
        is_word_char: Callable[[str], bool] = is_not_space,
        is_standalone: Callable[[str], bool] | None = None,
    ):
        self._stands_alone = is_standalone and CharacterTable(is_standalone)
        self._letters = CharacterTable(lambda char: folded(char) * is_word_char(char))
        self._hash = RollingHash()

    def __call__(self, texts: pa.Array) -> Ragged:
        """Return the word hashes of each text."""
        return apply_in_chunks(
            lambda chunk: self.located(to_code_points(chunk))[0], texts
        )

    def located(self, characters: Ragged) -> tuple[Ragged, np.ndarray, np.ndarray]:
        """Return each text's word hashes and their start/end offsets in ``characters.values``."""
        char_codes = self._letters(characters.values)
        in_word = can_merge = char_codes > 0
        if self._stands_alone:
            can_merge = in_word & (self._stands_alone(characters.values) == 0)
        is_continuation = np.zeros(len(char_codes) + 1, bool)
        is_continuation[1:-1] = can_merge[1:] & can_merge[:-1]
        is_continuation[characters.offsets] = False
        starts = np.flatnonzero(in_word & ~is_continuation[:-1])
        ends = np.flatnonzero(in_word & ~is_continuation[1:]) + 1
        hashes = self._hash.spans(char_codes, starts, ends)
        return Ragged(hashes, np.searchsorted(starts, characters.offsets)), starts, ends


class WordShingles:
    """Hashes shingles of lowercased, whitespace-delimited words.

    Texts with fewer than ``min_words`` words yield no shingles.
    """

    def __init__(self, width: int, min_words: int = 1):
        self._width, self._min_words = width, min_words
        self._words = WordSplitter()
        self._hash = RollingHash()

    def __call__(self, texts: pa.Array) -> Ragged:
        return self._hash.shingles(self._words(texts), self._width, self._min_words)


class CharacterShingles:
    """Hashes shingles of lowercased characters."""

    def __init__(self, width: int):
        self._width = width
        self._letters = CharacterTable(folded)
        self._hash = RollingHash()

    def __call__(self, texts: pa.Array) -> Ragged:
        characters = to_code_points(texts)
        char_codes = Ragged(self._letters(characters.values), characters.offsets)
        return self._hash.shingles(char_codes, self._width)
