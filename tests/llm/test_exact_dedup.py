from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from aerostrata.llm import exact_dedup
from aerostrata.llm.documents import select_retained_documents
from aerostrata.llm.exact_dedup import find_exact_duplicates, assign_content_ids
from tests.llm.corpus import generate_text, table, split_words

ROWS = [
    (1, "abcd efgh"),
    (2, "ab\tcd\r\nefgh\v\f"),
    (3, "abcdefgh"),
    (4, "efghabcd"),
    (5, "abcd"),
    (6, "abcdabcd"),
    (7, "abcdabcdabcd"),
    (8, "abcdabcdabcdabcd"),
    (9, "abcd\xa0efgh"),
    (10, "Abcd efgh"),
    (11, None),
    (12, ""),
    (13, " \n"),
    (14, "ééé 日本"),
    (15, "é éé日本"),
    (16, "twice"),
    (16, "twice"),
    (17, "one id"),
    (17, "two texts"),
    (None, "no id"),
    (18, "n oid"),
    *((100 + n, "a hot text" + " " * (n % 3)) for n in range(600)),
]


def brute_force_duplicates(rows) -> set[tuple]:
    groups = defaultdict(set)
    for doc_id, text in rows:
        groups["".join(split_words(text))].add((doc_id, text or ""))
    expected = set()
    for group in groups.values():
        canonical = min(
            group, key=lambda doc: (-len(doc[1]), doc[0] is not None, doc[0])
        )
        expected |= {
            (doc[0], canonical[0], len(group), doc == canonical) for doc in group
        }
    return expected


@pytest.fixture(scope="module")
def groups(spark):
    return find_exact_duplicates(table(spark, ROWS), block_bytes=4)


def test_duplicate_groups_match_brute_force(groups):
    actual = groups.select("doc_id", "keep_id", "group_size", "kept").collect()
    assert set(map(tuple, actual)) == brute_force_duplicates(ROWS)
    assert len(actual) == len(ROWS) - 1


def test_retains_one_full_row_per_group(spark, groups):
    docs_df = table(spark, ROWS)
    retained_df = select_retained_documents(docs_df, groups)
    assert retained_df.columns == docs_df.columns
    texts = ["".join(split_words(row.text)) for row in retained_df.collect()]
    assert sorted(texts) == sorted({"".join(split_words(text)) for _, text in ROWS})


def test_distinguishes_long_texts_by_last_character(spark):
    text = generate_text(0, 150_000)
    rows = [(1, text + "a"), (2, text + "b"), (3, text.replace(" ", "\n") + " a")]
    actual = find_exact_duplicates(table(spark, rows), block_bytes=200_000).collect()
    assert {row.doc_id: row.keep_id for row in actual} == {1: 3, 2: 2, 3: 3}


def test_content_ids_stay_distinct_when_all_hashes_collide(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup.F, "xxhash64", lambda *columns: lit(7).cast("long"))
    rows = list(enumerate(["aabb", "bbaa", "aa", "aa bb", "aab"]))
    content_ids = {
        r.doc.doc_id: r.identity
        for r in assign_content_ids(table(spark, rows), 2).collect()
    }
    assert content_ids[0] == content_ids[3]
    assert len(set(content_ids.values())) == 4
