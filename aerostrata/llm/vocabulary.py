"""Look up every token of a corpus in a vocabulary of any size.

The most frequent words (the head) are broadcast, up to the broadcast size limit. Any remaining
words (the tail) are looked up with a join, once per distinct word in each batch of texts. Batches
stay serialised until they are cogrouped with their lookup results. The result for a word is the
same whether it is in the head or the tail.
"""

from collections.abc import Callable, Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    log2,
    monotonically_increasing_id,
    octet_length,
    posexplode,
)

from aerostrata import limits
from aerostrata.llm.batches import (
    UNICODE_WHITESPACE,
    iter_chunk_slices,
    prefix_sums,
    split_words,
)
from aerostrata.scratch import cut_lineage

# The first ids are reserved for the boundary token (before and after each text) and unknown words.
BOUNDARY, UNKNOWN, FIRST_WORD = 0, 1, 2


class TokenBatch(NamedTuple):
    """A batch of texts, with a vocabulary row in ``entries`` for each word and end-of-text token.

    The entries for text ``i`` span ``starts[i]`` to ``starts[i + 1]``. ``docs`` holds the
    remaining input columns.
    """

    docs: pa.RecordBatch
    entries: pa.Table
    starts: np.ndarray


class Vocabulary:
    """A lookup over a stored table of ``word``, ``count``, ``id`` and any other numeric columns.

    The boundary and unknown tokens each have a row whose ``word`` is the empty string.
    """

    def __init__(self, words: DataFrame):
        frequency_bucket = floor(4 * log2(col("count") + 1))
        row_bytes = octet_length("word") + 8 * (len(words.columns) - 1)
        bucket_sizes = sorted(
            words.groupBy(frequency_bucket).agg(F.sum(row_bytes)).collect(),
            reverse=True,
        )
        cumulative_sizes = accumulate(size for _, size in bucket_sizes)
        tail_buckets = [
            bucket
            for (bucket, _), size in zip(bucket_sizes, cumulative_sizes)
            if size > limits.BROADCAST_BYTES
        ]
        is_head = (frequency_bucket > max(tail_buckets, default=-1)) | (
            col("id") < FIRST_WORD
        )
        head = words.filter(is_head).drop("count").toArrow().sort_by("id")
        self._head = words.sparkSession.sparkContext.broadcast(head)
        self._tail = words.filter(~is_head).drop("count") if tail_buckets else None

    def map_tokens(
        self,
        texts: DataFrame,
        func: Callable[[TokenBatch], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each batch of ``texts``. The ``text`` column must not be null."""
        head = self._head

        def process_with_head(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for encoded, _ in _encode_batches(batches, head.value):
                yield func(_resolve_codes(encoded, head.value))

        def prepare_tail_lookups(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for encoded, missing in _encode_batches(batches, head.value):
                lookup_words = pa.ListArray.from_arrays([0, len(missing)], missing)
                yield pa.record_batch(
                    [pa.array([_serialise_batch(encoded)]), lookup_words],
                    ["packed", "asked"],
                )

        def process_with_tail(
            packed_batch: pa.Table, tail_matches: pa.Table
        ) -> pa.Table:
            encoded = pa.ipc.open_stream(
                packed_batch["packed"][0].as_py()
            ).read_next_batch()
            return pa.Table.from_batches(
                [func(_resolve_codes(encoded, head.value, tail_matches))]
            )

        if self._tail is None:
            return texts.mapInArrow(process_with_head, schema)
        serialised = texts.mapInArrow(
            prepare_tail_lookups, "packed binary, asked array<string>"
        )
        pending = cut_lineage(
            serialised.withColumn("portion", monotonically_increasing_id())
        )
        lookup_keys = pending.select(
            col("portion").alias("asker"), posexplode("asked").alias("place", "word")
        )
        grouped_matches = (
            lookup_keys.join(self._tail.hint("merge"), "word")
            .drop("word")
            .groupBy("asker")
        )
        grouped_batches = pending.drop("asked").groupBy("portion")
        return grouped_batches.cogroup(grouped_matches).applyInArrow(
            process_with_tail, schema
        )


def count_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return tokens and their counts. The empty string represents the boundary token."""
    words = split_words(texts)
    tokens = _normalise_words(words.distinct)
    counts = np.bincount(words.codes) * (pc.binary_length(tokens).to_numpy() > 0)
    return pa.concat_arrays([tokens, pa.array([""])]), np.append(counts, len(texts))


def _normalise_words(words: pa.Array) -> pa.Array:
    """Lowercase words and strip leading whitespace. Whitespace-only values become empty strings."""
    return pc.utf8_lower(pc.utf8_ltrim(words, UNICODE_WHITESPACE)).cast(pa.string())


def _encode_batches(
    batches: Iterator[pa.RecordBatch], head: pa.Table
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Yield each chunk with ``text`` replaced by ``codes``, and its words missing from ``head``.

    A code is either a row index into ``head`` or ``len(head)`` plus a missing word's index.
    """
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_chunk_slices(batch["text"])
    ):
        words = split_words(chunk["text"])
        tokens = _normalise_words(words.distinct).dictionary_encode()
        distinct = tokens.dictionary
        sequence = tokens.indices.to_numpy()[words.codes]
        is_word = pc.binary_length(distinct).to_numpy() > 0

        # Build the hash table from the chunk, which has fewer words than a large head.
        match_indices = pc.index_in(head["word"], distinct).fill_null(-1).to_numpy()
        row_indices = np.full(len(distinct), -1, np.int32)
        row_indices[match_indices[match_indices >= 0]] = np.flatnonzero(
            match_indices >= 0
        )
        missing = np.flatnonzero(is_word & (row_indices < 0))
        row_indices[missing] = len(head) + np.arange(len(missing))

        starts = prefix_sums(is_word[sequence])[words.starts]
        codes = np.insert(
            row_indices[sequence[is_word[sequence]]], starts[1:], BOUNDARY
        )
        code_lists = pa.LargeListArray.from_arrays(
            starts + np.arange(len(starts)), codes
        )
        yield chunk.append_column("codes", code_lists).drop_columns(
            "text"
        ), distinct.take(missing)


def _serialise_batch(encoded: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    with pa.ipc.new_stream(sink, encoded.schema, options=options) as writer:
        writer.write_batch(encoded)
    return sink.getvalue().to_pybytes()


def _resolve_codes(
    encoded: pa.RecordBatch, head: pa.Table, tail_matches: pa.Table | None = None
) -> TokenBatch:
    """Resolve codes to vocabulary entries, mapping out-of-vocabulary words to ``UNKNOWN``."""
    codes = encoded["codes"].values.to_numpy()
    entries = head.drop_columns("word")
    row_indices = np.arange(codes.max() + 1)
    row_indices[len(head) :] = UNKNOWN
    if tail_matches:
        row_indices[len(head) + tail_matches["place"].to_numpy()] = len(
            head
        ) + np.arange(len(tail_matches))
        tail_entries = tail_matches.select(entries.column_names).cast(entries.schema)
        entries = pa.concat_tables([entries, tail_entries])
    starts = encoded["codes"].offsets.to_numpy()
    return TokenBatch(
        encoded.drop_columns("codes"), entries.take(row_indices[codes]), starts
    )
