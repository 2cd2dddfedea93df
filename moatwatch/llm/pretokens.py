"""Vectorized pre-tokenization for byte-level BPE, which encodes each pre-token independently.

Pre-tokens repeat heavily in a corpus. Splitting a whole block at once and encoding only the
distinct pre-tokens gives the same token ids as encoding every text.
"""

import json
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from moatwatch.llm.blocks import Ragged, runs
from moatwatch.llm.shingles import CharacterTable, to_code_points

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Contraction suffixes that the byte-level regex splits off after an apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# A letter, a digit and a symbol. The regex groups only characters of one class, or whitespace.
_KIND_SAMPLES = "a1!"
_SPACE = len(_KIND_SAMPLES)


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """Load a byte-level BPE tokenizer, by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.

    Truncation and padding are disabled. The file is read on the driver, and Spark ships the
    tokenizer to the executors.
    """
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError("give the path of a tokenizer file, or set TOKENIZER_DIR")
        path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    config = json.loads(tokenizer.to_str())
    expected_pre_tokenizer = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    if (
        config["normalizer"]
        or not expected_pre_tokenizer.items() <= (config["pre_tokenizer"] or {}).items()
        or not set(ByteLevel.alphabet()) <= tokenizer.get_vocab().keys()
        or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        raise ValueError(f"{path} does not split texts by the plain byte-level pattern")
    return tokenizer


class PreTokenizer:
    """Splits blocks of texts exactly where the tokenizer would."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._kinds = CharacterTable(self._kind)
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._added = "|".join(
            map(re.escape, sorted(added_tokens, key=len, reverse=True))
        )

    def __call__(self, texts: pa.Array) -> tuple[pa.Array, Ragged]:
        """Return the block's distinct pre-tokens, and each text as indices into that dictionary."""
        data = Ragged.of_bytes(texts)
        characters = to_code_points(texts)
        char_byte_offsets = np.flatnonzero((data.values & 0xC0) != 0x80)
        starts = char_byte_offsets[self._starts(texts, characters)]
        pre_tokens = Ragged(data.values, np.append(starts, len(data.values)))
        encoded = pre_tokens.to_bytes().dictionary_encode()
        pre_token_ids = Ragged(
            encoded.indices.to_numpy(), np.searchsorted(starts, data.offsets)
        )
        return encoded.dictionary.cast(pa.string()), pre_token_ids

    def _kind(self, character: str) -> int:
        """Classify a character via the tokenizer, whose Unicode version may not match Python's."""
        split = self._tokenizer.pre_tokenizer.pre_tokenize_str
        class_matches = [
            len(split(sample + character)) == 1 for sample in _KIND_SAMPLES
        ]
        return class_matches.index(True) if any(class_matches) else _SPACE

    def _starts(self, texts: pa.Array, characters: Ragged) -> np.ndarray:
        code_points = characters.values
        added_spans = self._added_spans(texts, characters)
        is_boundary = np.zeros(len(code_points) + 1, bool)
        is_boundary[characters.offsets] = is_boundary[added_spans.ravel()] = True

        char_classes = self._kinds(code_points)
        is_space = char_classes == _SPACE
        # Split off the last whitespace character before a word. A plain space attaches to the word.
        is_last_space = is_space[:-1] & ~is_space[1:] & ~is_boundary[1:-1]
        is_start = is_boundary.copy()
        is_start[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (
            code_points[:-1] != ord(" ")
        )
        is_start[:-2] |= is_last_space

        apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_boundary[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
        for start, end in added_spans:
            is_start[start + 1 : end] = False
        return np.flatnonzero(is_start[:-1])

    def _added_spans(self, texts: pa.Array, characters: Ragged) -> np.ndarray:
        """Return the spans of added (special) tokens, each of which encodes to a single token."""
        spans = []
        if self._added:
            for row in pc.indices_nonzero(
                pc.match_substring_regex(texts, self._added)
            ).to_pylist():
                for match in re.finditer(self._added, texts[row].as_py()):
                    spans.append(characters.offsets[row] + np.array(match.span()))
        return np.array(spans, np.int64).reshape(-1, 2)


def count_pre_tokens(pre_token_ids: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return each text's distinct pre-tokens and their counts within that text."""
    pairs = runs(np.sort(pre_token_ids.rows << 32 | pre_token_ids.values))
    distinct = pairs.values[pairs.starts]
    offsets = np.searchsorted(distinct, np.arange(len(pre_token_ids) + 1) << 32)
    return Ragged(distinct & 0xFFFFFFFF, offsets), pairs.sizes


class PreTokenEncoder:
    """Encodes a batch of pre-tokens as token ids.

    The input is already split, so it is mapped to the byte-level alphabet and passed directly to
    the tokenizer's model.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenize = tokenizer.model.tokenize
        added_tokens = tokenizer.get_added_tokens_decoder()
        self._added_ids = np.array(list(added_tokens), np.uint32)
        self._added = pa.array(
            [token.content for token in added_tokens.values()], pa.string()
        )
        vocabulary = tokenizer.get_vocab(with_added_tokens=False)
        self._bytes_of_id = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._bytes_of_id[list(vocabulary.values())] = list(map(len, vocabulary))
        # Printable bytes map to themselves; the rest map to code points starting at U+0100.
        codes = list(map(ord, ByteLevel.alphabet()))
        self._alphabet = np.arange(256, dtype="<u2")
        self._alphabet[~np.isin(self._alphabet, codes)] = sorted(
            n for n in codes if n > 255
        )

    def __call__(self, pre_tokens: pa.Array) -> Ragged:
        # Encode each added token as a one-letter placeholder, then substitute its real id.
        added_idx = pc.index_in(pre_tokens, self._added).fill_null(-1).to_numpy()
        data = Ragged.of_bytes(pc.if_else(added_idx >= 0, "a", pre_tokens))
        code_points = np.insert(self._alphabet[data.values], data.starts, ord(" "))
        words = code_points.tobytes().decode("utf-16-le").split(" ")[1:]
        ids = np.array(
            [token.id for word in words for token in self._tokenize(word)], np.uint32
        )
        offsets = np.searchsorted(
            np.cumsum(self._bytes_of_id[ids]), data.offsets, "right"
        )
        ids[offsets[:-1][added_idx >= 0]] = self._added_ids[added_idx[added_idx >= 0]]
        return Ragged(ids, offsets)
