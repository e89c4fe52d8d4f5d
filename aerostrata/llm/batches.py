"""Split a task's Arrow batches into size-bounded chunks, and their texts into words."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

# Target bytes of text per chunk. Only a chunk's last text can push it over this size.
CHUNK_BYTES = 4_000_000
# The characters with Unicode's White_Space property.
UNICODE_WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


class EncodedWords(NamedTuple):
    """Text ``i`` is the concatenation of ``distinct[codes[starts[i]:starts[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    starts: np.ndarray


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about one chunk, unless the session already configures a size.

    The default batch is 10,000 rows, and an executor holds several copies of it off-heap.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, CHUNK_BYTES)


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Return consecutive slices covering all texts, about ``chunk_bytes`` bytes each."""
    byte_offsets = prefix_sums(pc.binary_length(texts).to_numpy())[:-1]
    chunk_starts = np.unique(byte_offsets // chunk_bytes, return_index=True)[1].tolist()
    return map(slice, chunk_starts, [*chunk_starts[1:], len(texts)])


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts into dictionary-encoded words, each keeping its leading whitespace.

    Most words in a chunk repeat, so encoding lets expensive operations run once per distinct word.
    """
    texts = texts.cast(pa.large_string())
    _, offsets, content = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(content or b"", np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]

    is_space = _whitespace_byte_mask(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] > is_space[:-1]
    is_boundary[bounds] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    encoded = words.dictionary_encode()
    return EncodedWords(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(word_offsets, bounds),
    )


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sums of ``values``, followed by the total."""
    return np.concatenate([[0], np.cumsum(values)])


def _whitespace_byte_mask(data: np.ndarray) -> np.ndarray:
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    lead_offsets = np.flatnonzero(data >= 0xC2)
    for width in (2, 3):
        space_codes = [
            int.from_bytes(c.encode())
            for c in UNICODE_WHITESPACE
            if len(c.encode()) == width
        ]
        byte_offsets = lead_offsets[
            lead_offsets + width <= len(data), None
        ] + np.arange(width)
        values = data[byte_offsets] @ (256 ** np.arange(width)[::-1])
        is_space[byte_offsets[np.isin(values, space_codes)]] = True
    return is_space
