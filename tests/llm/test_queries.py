import html
import re

import duckdb
import pyarrow.parquet as pq

from aerostrata.llm import queries
from aerostrata.llm.definitions import EXACT_DUPLICATE_GROUPS_SQL
from aerostrata.session import parallel_map
from tests.llm.corpus import shared_data_path

QUERIES = [
    queries.exact_duplicate_groups,
    queries.page_articles,
    queries.source_mix,
    queries.url_verdicts,
    queries.document_languages,
    queries.threaded_conversations,
    queries.packed_pieces,
    queries.near_duplicate_groups,
    queries.domain_scores,
    queries.quality_verdicts,
]


def rows_by_id(table_name: str, scale_factor: str = "sf0.01") -> dict:
    arrow_table = pq.read_table(
        f"{shared_data_path(scale_factor)}/{table_name}.parquet"
    )
    return dict(zip(arrow_table[0].to_pylist(), arrow_table.to_pylist()))


def test_empty_tables_give_empty_results(spark, tmp_path):
    for name in ("documents", "labels", "pages", "conversations"):
        schema = pq.read_schema(f"{shared_data_path()}/{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    results = parallel_map(
        spark, lambda query: query(spark, str(tmp_path)).collect(), QUERIES
    )
    assert results == [[]] * len(QUERIES)


def test_exact_duplicates_match_reference_sql(spark):
    conn = duckdb.connect()
    conn.read_parquet(f"{shared_data_path()}/documents.parquet").create_view(
        "documents"
    )
    actual = queries.exact_duplicate_groups(spark, shared_data_path()).collect()
    assert sorted(map(tuple, actual)) == sorted(
        conn.sql(EXACT_DUPLICATE_GROUPS_SQL).fetchall()
    )


def test_extracted_text_matches_html_article_element(spark):
    pages = rows_by_id("pages")
    actual = queries.page_articles(spark, shared_data_path("sf0.01")).collect()
    assert len(actual) == len(pages)
    for row in actual:
        article = re.search(
            "<article>(.*)</article>", pages[row.page_id]["html"], re.DOTALL
        )[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        assert (row.text, row.n_chars) == (
            "\n".join(filter(None, blocks)),
            len(row.text),
        )


def test_language_id_accuracy_on_held_out_documents(spark):
    documents = rows_by_id("documents")
    predictions = (
        queries.document_languages(spark, shared_data_path("sf0.01"))
        .filter("held_out")
        .collect()
    )
    num_correct = sum(
        row.lang_pred == documents[row.doc_id]["lang"] for row in predictions
    )
    assert 0.2 < len(predictions) / len(documents) < 0.3
    assert num_correct / len(predictions) > 0.97


def test_quality_verdicts_and_domain_scores_agree_with_labels(spark):
    labels = rows_by_id("labels")
    data_dir = shared_data_path("sf0.01")
    # Toxic documents are excluded from the trusted set, so the high-quality ones are unseen by both models.
    unseen_ids = [
        n for n, label in labels.items() if label["quality"] and label["toxic"]
    ]
    low_quality_ids = [n for n, label in labels.items() if not label["quality"]]

    verdicts = {
        r.doc_id: r for r in queries.quality_verdicts(spark, data_dir).collect()
    }
    assert all(verdicts[n].kept or verdicts[n].base_failed for n in unseen_ids)
    assert sum(verdicts[n].kept for n in low_quality_ids) < 0.1 * len(low_quality_ids)

    scores = {
        r.doc_id: r.score for r in queries.domain_scores(spark, data_dir).collect()
    }
    concordant_pairs = sum(
        scores[good_id] < scores[bad_id]
        for good_id in unseen_ids
        for bad_id in low_quality_ids
    )
    assert concordant_pairs > 0.9 * len(unseen_ids) * len(low_quality_ids)
