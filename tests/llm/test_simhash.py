import random
from collections import defaultdict

import pytest
import xxhash

from aerostrata.llm import simhash
from aerostrata.llm.simhash import (
    build_fingerprint_edges,
    find_near_duplicates,
    build_signature_index,
)
from aerostrata.session import create_literal_df
from tests.llm.corpus import generate_text, table, split_words


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def reference_fingerprint(text: str | None) -> int:
    words = [
        "".join(c.lower() if "A" <= c <= "Z" else c for c in word)
        for word in split_words(text)
    ]
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxhash.xxh64_intdigest(" ".join(shingle), 42) for shingle in shingles]
    bits = (2 * sum(h >> bit & 1 for h in hashes) > len(hashes) for bit in range(64))
    return signed(sum(is_set << bit for bit, is_set in enumerate(bits)))


def pairs_within_hamming_distance(fingerprints, max_distance: int):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


def test_near_duplicate_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(simhash, "_RUN_WORDS", 50)
    base_text = generate_text(1, 600)
    texts = [
        None,
        "",
        " \n",
        "One",
        "one",
        "two Words",
        "É é",
        "a\xa0b c\x1cd e",
        generate_text(2, 20_000),
    ]
    texts += [generate_text(3, length) for length in (3, 52, 53, 54, 106, 107)]
    texts += [f"{base_text} {generate_text(n, n)}" for n in range(0, 200, 4)] + [
        base_text.upper()
    ] * 60
    rows = list(enumerate(texts))
    actual = find_near_duplicates(
        table(spark, [*rows, rows[3], (None, "no id at all")])
    ).collect()

    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    components = reference_components(
        fingerprints.values(),
        pairs_within_hamming_distance(set(fingerprints.values()), 3),
    )
    expected = {None: (reference_fingerprint("no id at all"), None, True)}
    for doc_id, fingerprint in fingerprints.items():
        component_id = min(
            other_id
            for other_id in fingerprints
            if fingerprints[other_id] in components[fingerprint]
        )
        expected[doc_id] = (fingerprint, component_id, component_id == doc_id)
    assert {
        row.doc_id: (row.fingerprint, row.component_id, row.kept) for row in actual
    } == expected
    assert len(actual) == len(expected)
    assert max(map(len, components.values())) > 3


@pytest.mark.parametrize("distance", [1, 3, 4])
def test_edges_preserve_components_without_enumerating_all_pairs(
    spark, monkeypatch, distance
):
    monkeypatch.setattr(simhash, "_MOST_MEMBERS", 16)
    rng, fingerprints = random.Random(distance), set(range(512))
    for num_flips in list(range(1, 7)) * 40:
        base_fingerprint = rng.getrandbits(64)
        fingerprints |= {
            base_fingerprint,
            base_fingerprint
            ^ sum(1 << bit for bit in rng.sample(range(64), num_flips)),
        }
    fingerprints = set(map(signed, fingerprints))

    df = create_literal_df(
        spark, [(bits,) for bits in fingerprints], "fingerprint long"
    )
    edges = build_fingerprint_edges(df, distance).collect()
    pairs = pairs_within_hamming_distance(fingerprints, distance)
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, pairs
    )
    assert len(edges) < 4 * len(fingerprints)


def test_splits_oversized_buckets_without_losing_near_duplicate_pairs(
    spark, monkeypatch
):
    monkeypatch.setattr(simhash, "_MOST_MEMBERS", 16)
    rng = random.Random(0)
    base_fingerprint = rng.getrandbits(64)
    fingerprints = set()
    for _ in range(2000):
        flipped_bits = rng.sample(range(32), rng.randint(1, 4)) + rng.choice(
            [[], [], [40], [63]]
        )
        fingerprints.add(
            signed(base_fingerprint ^ sum(1 << bit for bit in flipped_bits))
        )

    df = create_literal_df(
        spark, [(bits,) for bits in fingerprints], "fingerprint long"
    )
    entries = (
        build_signature_index(df).select("fingerprint", "mask", "variant").collect()
    )
    buckets = defaultdict(list)
    for bits, mask, variant in entries:
        if bits & mask == variant:
            buckets[mask, variant].append(bits)
    candidates = {
        (bits, other) for bits, *key in entries for other in buckets[tuple(key)]
    }
    assert all(
        pair in candidates or pair[::-1] in candidates
        for pair in pairs_within_hamming_distance(fingerprints, 3)
    )
    assert max(map(len, buckets.values())) <= 16
    assert len(candidates) < len(fingerprints) ** 2 / 8
