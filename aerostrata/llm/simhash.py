"""Near-duplicate detection using SimHash and deletion-variant signatures.

If two fingerprints within Hamming distance ``k`` are split into ``k // 2 + 1`` segments, at least
one segment differs in at most one bit. Each segment is therefore indexed both exactly and with each
bit as a wildcard. An equi-join generates candidate pairs, whose full distance is then verified.
Wildcards are encoded as zeros, so the variant for an unset bit equals the segment itself. Only set
bits need a variant, and variants only need to be matched against exact segments.

Identical fingerprints are deduplicated first. When near duplicates make a signature's bucket too
large, their differing bits are split and indexed in the same way until every bucket is small. The
number of comparisons is thus linear rather than quadratic in the number of fingerprints, with no
false negatives. Each task emits only a spanning forest of its verified edges.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    posexplode,
    struct,
    when,
)

from aerostrata.kernels.graphs import local_roots
from aerostrata.llm.batches import limit_arrow_batch_size
from aerostrata.llm.documents import document_key, select_retained_documents
from aerostrata.llm.salting import lookup_join, salted_join, with_group_aggregates
from aerostrata.llm.text import text_or_empty
from aerostrata.operators.components import connected_components
from aerostrata.operators.grouped import union_all
from aerostrata.scratch import write_scratch_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
_FINGERPRINT_BITS = 64
_SINGLE_BIT_MASKS = [1 << position for position in range(_FINGERPRINT_BITS)]
# A signature consists of a bit mask and the masked value with its wildcard bits flipped.
_SIGNATURE_COLUMNS = ["mask", "variant"]
# A signature is extended if more than this many fingerprints match it without a wildcard.
_MOST_MEMBERS = 512
# Long texts are hashed in chunks of this many words.
_RUN_WORDS = 100_000


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Cluster documents (``doc_id``, ``text``) into connected components by fingerprint distance.

    Returns one row per document: ``doc_id``, ``fingerprint``, ``component_id`` (the smallest id in
    its component) and ``kept``, plus ``doc`` and ``repeats`` for ``select_retained_documents``.

    Null, empty and blank texts have fingerprint zero and are matched normally. Texts are never
    truncated. Rows with the same id and text count as one document. A null id is valid and sorts
    first. Other columns are ignored, and empty input produces an empty result.
    """
    limit_arrow_batch_size(docs.sparkSession)
    hashed = docs.select(
        document_key(), simhash("text", shingle_words).alias("fingerprint")
    )
    documents = write_scratch_table(
        hashed.groupBy("doc", "fingerprint").agg(count("*").alias("repeats"))
    )
    fingerprints = write_scratch_table(
        documents.groupBy("fingerprint").agg(F.min("doc").alias("doc"))
    )

    roots = connected_components(
        build_fingerprint_edges(fingerprints, max_distance), locality=["dst"]
    )
    linked = write_scratch_table(
        fingerprints.join(roots.toDF("fingerprint", "root"), "fingerprint")
    )
    min_docs = with_group_aggregates(
        linked, ["root"], "fingerprint", minima={"first": "doc"}
    )
    representatives = fingerprints.join(
        min_docs.select("fingerprint", "first"), "fingerprint", "left"
    ).select("fingerprint", coalesce("first", "doc").alias("first"))
    return salted_join(documents, representatives, ["fingerprint"], "doc").select(
        "doc.doc_id",
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        (col("first") == col("doc")).alias("kept"),
        "doc",
        "repeats",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per ``find_near_duplicates`` component, preserving all columns."""
    return select_retained_documents(
        docs, find_near_duplicates(docs, shingle_words, max_distance)
    )


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of a text's word shingles as a long.

    A bit is set if it is set in more than half of the shingle hashes, so ties leave it unset.
    ASCII letters are lowercased first. A text shorter than ``shingle_words`` is a single shingle.
    """

    @arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    return fingerprints(text_or_empty(text).cast("binary"))


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Build edges (``src``, ``dst``) between distinct fingerprints within ``max_distance``.

    Redundant edges may be omitted, but the connected components are preserved.
    """
    entries = build_signature_index(fingerprints, max_distance)
    member = when(_wildcard_count() == 0, col("fingerprint"))
    buckets = (
        entries.groupBy(*_SIGNATURE_COLUMNS)
        .agg(collect_list(member).alias("candidates"), count("*").alias("entries"))
        .filter(col("entries") > 1)
        .drop("entries")
    )
    return (
        lookup_join(entries, buckets, _SIGNATURE_COLUMNS, "fingerprint")
        .select("fingerprint", "candidates")
        .mapInArrow(
            partial(_build_verified_forest, max_distance), "node long, root long"
        )
        .filter("node <> root")
        .toDF("src", "dst")
        .distinct()
    )


def build_signature_index(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Index each distinct ``fingerprint`` by its signatures (``mask``, ``variant``).

    A signature's members are the fingerprints that match it without a wildcard. The member count
    is bounded, and signatures without members are dropped. For any two fingerprints within
    ``max_distance``, one is a member of a signature of the other.
    """
    segment_count = max_distance // 2 + 1
    boundaries = [
        1 << (_FINGERPRINT_BITS * i // segment_count) for i in range(segment_count + 1)
    ]
    pending = fingerprints.selectExpr(
        "fingerprint", "0L AS mask", "0L AS variant"
    ).withColumn(
        "segments", _to_mask_array(end - start for start, end in pairwise(boundaries))
    )
    is_oversized, completed = isnotnull("split"), []
    while True:
        variants = _extend_signatures(pending, max_distance)
        signatures = write_scratch_table(
            _signatures_with_members(variants, segment_count)
        )
        # Few variants have a member. Adaptive query execution handles skew from hot signatures.
        matched = write_scratch_table(
            variants.join(signatures.hint("merge"), _SIGNATURE_COLUMNS)
        )
        completed.append(matched.filter(~is_oversized).drop("split"))
        if signatures.filter(is_oversized).isEmpty():
            return union_all(completed)
        pending = (
            matched.filter(is_oversized).select("fingerprint", "split.*").distinct()
        )


def _extend_signatures(entries: DataFrame, max_distance: int) -> DataFrame:
    """Extend each signature by each of its ``segments``, both exactly and with one wildcard."""
    fingerprint, segment, wildcard = map(col, ("fingerprint", "segment", "wildcard"))
    wildcards_used = _wildcard_count()
    # If fewer differing bits remain than segments, one segment must match exactly. Each additional
    # differing bit requires wildcards in one more segment.
    exact_only = max_distance - wildcards_used < F.size("segments") + col("number")
    # Clearing set bits is enough to match two members. Non-members must flip unset bits as well.
    flippable = when(exact_only, 0).when(wildcards_used == 0, fingerprint).otherwise(-1)
    segment_variant = fingerprint.bitwiseAND(segment).bitwiseXOR(wildcard)
    return (
        entries.filter(wildcards_used <= max_distance)
        .select("*", posexplode("segments").alias("number", "segment"))
        .withColumn("flippable", flippable.bitwiseAND(segment))
        .withColumn("wildcard", explode(_to_mask_array([0, *_SINGLE_BIT_MASKS])))
        .filter(col("flippable").bitwiseAND(wildcard) == wildcard)
        .select(
            "fingerprint",
            col("mask").bitwiseOR(segment).alias("mask"),
            col("variant").bitwiseOR(segment_variant).alias("variant"),
        )
    )


def _signatures_with_members(variants: DataFrame, segment_count: int) -> DataFrame:
    """Return the signatures that have members, with a ``split`` for oversized buckets.

    ``split`` holds the bits shared by all members and divides the remaining bits into segments.
    """
    common = col("common")
    varying = col("seen").bitwiseXOR(col("common"))
    bits = F.filter(
        _to_mask_array(_SINGLE_BIT_MASKS), lambda bit: varying.bitwiseAND(bit) != 0
    )

    def build_segment_mask(segment_index: int) -> Column:
        segment_bits = F.filter(bits, lambda _, i: i % segment_count == segment_index)
        return aggregate(
            segment_bits, lit(0).cast("long"), lambda mask, bit: mask.bitwiseOR(bit)
        )

    split = struct(
        bitwise_not(varying).alias("mask"),
        common.alias("variant"),
        array(*map(build_segment_mask, range(segment_count))).alias("segments"),
    )
    is_oversized = (col("members") > _MOST_MEMBERS) & (
        bit_count(varying) >= segment_count
    )
    return (
        variants.filter(_wildcard_count() == 0)
        .groupBy(*_SIGNATURE_COLUMNS)
        .agg(count("*"), bit_and("fingerprint"), bit_or("fingerprint"))
        .toDF(*_SIGNATURE_COLUMNS, "members", "common", "seen")
        .select(*_SIGNATURE_COLUMNS, when(is_oversized, split).alias("split"))
    )


def _wildcard_count() -> Column:
    return expr("bit_count((fingerprint & mask) ^ variant)")


def _to_mask_array(masks: Iterable[int]) -> Column:
    """Convert unsigned 64-bit masks to an array column of signed longs."""
    signed = (int.from_bytes(mask.to_bytes(8), signed=True) for mask in masks)
    return expr(f"array({', '.join(f'{mask}L' for mask in signed)})")


def _build_verified_forest(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        candidates = batch["candidates"]
        left = np.repeat(batch["fingerprint"].to_numpy(), candidates.value_lengths())
        right = candidates.flatten().to_numpy()
        is_close = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
        src, dst = left[is_close], right[is_close]
        yield from local_roots(
            [
                pa.record_batch(
                    {"src": src, "dst": dst, "src_rank": src, "dst_rank": dst}
                )
            ]
        )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    shingle_count = 0
    for shingles in _iter_shingle_batches(text.lower(), shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8"
        )
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, _FINGERPRINT_BITS)
        bit_counts += bits.sum(axis=0, dtype=np.int32)
        shingle_count += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > shingle_count).tobytes(), signed=True
    )


def _iter_shingle_batches(text: bytes, size: int) -> Iterator[Iterator[bytes]]:
    """Yield all shingles of a text in batches of bounded size."""
    chunk: list[bytes] = []
    while words := text.split(None, _RUN_WORDS + size):
        text = words.pop() if len(words) > _RUN_WORDS + size else b""
        chunk = chunk[len(chunk) - size + 1 :] + words
        yield map(
            b" ".join, zip(*(chunk[offset:] for offset in range(min(size, len(chunk)))))
        )
