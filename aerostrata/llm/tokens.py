"""Tokenize text into ids, stored as little-endian unsigned 32-bit integers for training jobs."""

import os
import re
import string
from collections.abc import Iterator
from pathlib import Path
from struct import pack

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, pre_tokenizers

from aerostrata.llm.batches import (
    limit_arrow_batch_size,
    iter_chunk_slices,
    split_words,
)
from aerostrata.llm.sharing import broadcast
from aerostrata.llm.text import to_valid_utf8

ID_BYTES = 4
DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Limits for each worker's token id cache: number of words, and characters per word.
_MAX_CACHED_WORDS = 400_000
_MAX_CACHED_WORD_LENGTH = 40
# All Unicode versions in use agree on which characters below this code point are letters.
_STABLE_LETTER_LIMIT = "\u0500"
# Byte-level models map non-printable bytes to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_SYMBOLS = {
    byte: 0x100 + offset for offset, byte in enumerate(_NON_PRINTABLE_BYTES)
}


def tokenize_documents(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Tokenize each row's ``text`` without adding special tokens; return ``doc_id`` and ``ids``.

    ``tokenizer_file`` uses the ``tokenizers`` library format and is read only on the driver. It
    defaults to ``DEFAULT_TOKENIZER`` in the directory given by ``TOKENIZER_DIR``.
    """
    limit_arrow_batch_size(docs.sparkSession)
    tokenizer_path = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    broadcast_encoder = broadcast(
        docs.sparkSession, CachingEncoder(Tokenizer.from_file(str(tokenizer_path)))
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        for batch in batches:
            for row_slice in iter_chunk_slices(batch["text"]):
                ids = broadcast_encoder.value.encode(batch["text"][row_slice])
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][row_slice], "ids": ids}
                )

    texts = docs.select(
        docs["doc_id"].cast("long"), to_valid_utf8("text").alias("text")
    )
    return texts.mapInArrow(encode, "doc_id long, ids binary")


class CachingEncoder:
    """Tokenizer wrapper that caches token ids per word when this cannot change the output."""

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.tokenizer = tokenizer
        self._known: dict[str, bytes] = {}
        self._symbols = [_BYTE_SYMBOLS.get(byte, byte) for byte in range(256)]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text, packed as bytes."""
        if not self._works_word_by_word():
            return pa.array(
                [self._text_ids(text.as_py()) for text in texts], pa.binary()
            )
        words = split_words(texts)
        distinct_words = words.distinct.to_numpy(zero_copy_only=False).tolist()
        get_cached = self._known.get
        ids = pa.array(
            [get_cached(word) or self._word_ids(word) for word in distinct_words],
            pa.binary(),
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(words.starts, ids.take(words.codes)), b""
        )

    def _text_ids(self, text: str) -> bytes:
        return _pack_ids(
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        )

    def _word_ids(self, word: str) -> bytes:
        stem = word.rstrip(string.punctuation)
        letters = stem.removeprefix(" ")
        if not letters.isalpha() or not (
            letters.isascii() or max(letters) < _STABLE_LETTER_LIMIT
        ):
            ids = self._text_ids(word)
        elif stem != word:
            parts = (stem, word[len(stem) :])
            ids = b"".join(
                [self._known.get(part) or self._word_ids(part) for part in parts]
            )
        else:
            # The pre-tokenizer never splits a run of letters, so call the model directly.
            byte_symbols = word.encode().decode("latin-1").translate(self._symbols)
            ids = _pack_ids(
                [token.id for token in self.tokenizer.model.tokenize(byte_symbols)]
            )
        if (
            len(self._known) < _MAX_CACHED_WORDS
            and len(word) <= _MAX_CACHED_WORD_LENGTH
        ):
            self._known[word] = ids
        return ids

    def _works_word_by_word(self) -> bool:
        """Check whether words can be tokenized independently.

        Plain byte-level tokenizers never merge letters with trailing punctuation or whitespace.
        """
        pre_tokenizer = self.tokenizer.pre_tokenizer
        return (
            self.tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and all(
                re.fullmatch(r"[<\[]\S*", token.content)
                and not (token.rstrip or token.single_word)
                for token in self.tokenizer.get_added_tokens_decoder().values()
            )
        )


def _pack_ids(ids: list[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)
