"""Extract per-letter features from words: Unicode script and hashed n-grams."""

import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Unicode blocks by script, as inclusive code point ranges.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02FF), (0x1E00, 0x1EFF), (0xA720, 0xA7FF), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
_NO_LETTER, _OTHER_SCRIPT = 0, 1
SCRIPT_COUNT = len(SCRIPT_RANGES) + 2

_BUCKET_BITS = 18
BUCKETS = 1 << _BUCKET_BITS
# 2^32 divided by the golden ratio, the standard constant for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class LetterFeatures(NamedTuple):
    """Each letter's word index, script id and hash buckets for its surrounding 1- to 4-grams."""

    word: np.ndarray
    script: np.ndarray
    ngrams: list[np.ndarray]


def build_script_table() -> np.ndarray:
    """Build a lookup table from code point to script id. Non-letters map to 0."""
    table = np.full(sys.maxunicode + 1, _OTHER_SCRIPT, np.uint8)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), _OTHER_SCRIPT + 1):
        for first, last in ranges:
            table[first : last + 1] = script_id
    table[~np.strings.isalpha(np.arange(len(table), dtype=np.uint32).view("U1"))] = (
        _NO_LETTER
    )
    return table


def extract_letter_features(
    words: pa.Array, script_table: np.ndarray
) -> LetterFeatures:
    """Lowercase the words and extract per-letter features. N-grams never cross a non-letter."""
    lowercased = pc.utf8_lower(words)
    joined = " ".join(["", *lowercased.to_numpy(zero_copy_only=False), ""])
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    script_ids = script_table[codes]
    codes = codes * (script_ids != _NO_LETTER)
    positions = np.flatnonzero(script_ids)

    previous = codes[positions - 1]
    ngrams, hash_state = [], np.uint32(0)
    for code in (
        codes[positions],
        previous,
        codes[positions + 1],
        codes[positions - 2] * (previous != 0),
    ):
        hash_state = (hash_state + code + np.uint32(1)) * _HASH_MULTIPLIER
        ngrams.append((hash_state >> (32 - _BUCKET_BITS)).astype(np.intp))
    word_indices = np.repeat(
        np.arange(len(words)), pc.utf8_length(lowercased).to_numpy() + 1
    )
    return LetterFeatures(
        word_indices[positions], script_ids[positions].astype(np.intp), ngrams
    )
