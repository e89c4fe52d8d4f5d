from collections import Counter, defaultdict

import pytest

from aerostrata.llm.mixing import (
    allocate_copies,
    weight_round_robin,
    mix,
    weight_by_name,
    allocate_by_water_filling,
)
from aerostrata.session import create_literal_df
from tests.llm.corpus import generate_text, table, split_words

ROWS = [
    *((n, generate_text(n, 5 + n % 40), "en", "hot") for n in range(900)),
    *((1000 + n, generate_text(n, 30), "en", "Zed") for n in range(150)),
    *((2000 + n, generate_text(n, 20), "en", "é") for n in range(8)),
    *((3000 + n, generate_text(n, 25), "en", None) for n in range(90)),
    (4000, None, "en", "wordless"),
    (4001, "", "en", "hot"),
    (4002, generate_text(0, 8000), "en", "long"),
    (None, "no id", "en", "Zed"),
    (4003, "held twice", "en", "Zed"),
    (4003, "held twice", "en", "Zed"),
]


def reference_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: float
) -> dict:
    low, high = 0.0, 1e12
    for _ in range(200):
        level = (low + high) / 2
        targets = {
            name: min(max_epochs * sizes[name], level * weights[name]) for name in sizes
        }
        low, high = (level, high) if sum(targets.values()) < budget else (low, level)
    return targets


@pytest.fixture(scope="module")
def allotted(spark):
    return allocate_copies(table(spark, ROWS), weight_round_robin([1, 2, 3])).collect()


def test_source_allocations_match_water_filling_targets(allotted):
    sizes = Counter()
    for _, text, _, source in ROWS:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: 1 + i % 3 for i, name in enumerate(sorted_sources)}
    targets = reference_targets(sizes, weights, sizes.total(), 3)

    by_source = defaultdict(list)
    for row in allotted:
        by_source[row.source].append(row)
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken == row.copies * row.size
    assert len(allotted) == len(ROWS)
    for source, rows in by_source.items():
        allocation_error = abs(sum(row.taken for row in rows) - targets[source])
        assert allocation_error <= max(row.size for row in rows) / 2 + 0.5
        copies = {row.copies for row in rows}
        assert max(copies) <= min(3, min(copies) + 1)
    assert {row.copies for row in by_source["é"]} == {3}
    assert {row.copies for row in by_source["wordless"]} == {0}


def test_mix_replicates_full_rows_regardless_of_partitioning(
    spark, allotted, as_if_huge
):
    docs_df = table(spark, ROWS[::-1]).repartition(5)
    mixed_df = mix(docs_df, weight_round_robin([1, 2, 3]))
    expected = Counter(row.doc_id for row in allotted for _ in range(row.copies))
    assert mixed_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected


@pytest.mark.parametrize("share", [0.5, 1.9, 5.0])
def test_redistributes_excess_until_no_source_exceeds_epoch_cap(spark, share):
    sizes = {"a": 10, "b": 200, None: 450, "c": 1000, "unlisted": 70}
    weights = {"a": 4, "b": 3, None: 2, "c": 1}
    sources_df = create_literal_df(
        spark, list(sizes.items()), "source string, source_size long"
    )
    actual = allocate_by_water_filling(
        weight_by_name(weights)(sources_df), share, 2
    ).collect()
    expected = reference_targets(
        sizes, weights | {"unlisted": 0}, share * sum(sizes.values()), 2
    )
    assert {row.source: row.target for row in actual} == pytest.approx(expected)
