import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from aerostrata.llm.batches import UNICODE_WHITESPACE
from aerostrata.llm.packing import pack, build_chunk_index
from aerostrata.llm.tokens import DEFAULT_TOKENIZER, CachingEncoder
from tests.llm.corpus import generate_text, table

FRAGMENTS = [
    *UNICODE_WHITESPACE,
    *"  a's1.é日😀\x00\x1c\u180e\u200b\ufeff",
    "'ll",
    "<|endoftext|>",
    "the",
]


def tokenizer(name: str = DEFAULT_TOKENIZER) -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))


def decoded(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


@pytest.fixture(scope="module", params=[DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def encoder(request) -> CachingEncoder:
    return CachingEncoder(tokenizer(request.param))


@settings(max_examples=300, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
def test_per_word_encoding_matches_tokenizer(encoder, texts):
    actual = [
        decoded(ids) for ids in encoder.encode(pa.array(["x", *texts])[1:]).to_pylist()
    ]
    assert actual == [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_encoding_matches_tokenizer_for_all_fast_path_characters():
    texts = [f"x {chr(codepoint)}y{chr(codepoint)}'." for codepoint in range(0x520)]
    reference = tokenizer()
    actual = map(
        decoded, CachingEncoder(tokenizer()).encode(pa.array(texts)).to_pylist()
    )
    assert list(actual) == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_sequences_have_power_of_two_lengths_and_reconstruct_documents(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        "日本語 😀",
        " a" * 2047,
        " a" * 2046,
        " a" * 2048,
        generate_text(0, 60_000),
    ]
    rows = list(enumerate(texts + [generate_text(n, 7 * n) for n in range(60)]))
    docs_df = table(spark, [*rows, rows[3], (None, "no id")])
    packed_df = pack(docs_df, batch_tokens=4096, folder=str(tmp_path / "buckets"))
    chunks = build_chunk_index(packed_df, "ids").collect()

    assert sorted(chunk.sequence_id for chunk in chunks) == list(range(len(chunks)))
    assert len(list(tmp_path.glob("buckets/length=*"))) == 12
    batch_sizes = Counter((chunk.length, chunk.batch) for chunk in chunks)
    for (length, batch), count in batch_sizes.items():
        assert count * length == 4096 or (length, batch + 1) not in batch_sizes

    chunks_by_doc = defaultdict(list)
    reference = tokenizer()
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert (chunk.length.bit_count(), chunk.offset) == (
            1,
            0,
        ) and chunk.length <= 2048
        assert (chunk.ids_crc32, 4 * chunk.length) == (
            zlib.crc32(chunk.ids),
            len(chunk.ids),
        )
        chunks_by_doc[chunk.doc_id].append(chunk)
    assert [c.ids for c in chunks_by_doc[3][::2]] == [
        c.ids for c in chunks_by_doc[3][1::2]
    ]
    chunks_by_doc[3] = chunks_by_doc[3][::2]
    for doc_id, text in [*rows, (None, "no id")]:
        expected = [*reference.encode(text or "", add_special_tokens=False).ids, 1]
        ids = []
        for chunk in chunks_by_doc[doc_id]:
            assert (chunk.start, chunk.doc_tokens) == (len(ids), len(expected))
            ids += decoded(chunk.ids)
        assert ids == expected
        assert (
            len(chunks_by_doc[doc_id])
            == len(ids) // 2048 + (len(ids) % 2048).bit_count()
        )


def test_max_length_must_be_power_of_two(spark):
    with pytest.raises(ValueError, match="power of two"):
        pack(table(spark, []), max_length=1000)
