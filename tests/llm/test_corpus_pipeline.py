from collections import Counter

import corpus_pipeline
from aerostrata.scratch import write_scratch_table
from tests.llm.corpus import generate_text, table

LANG_SOURCE_PAIRS = [("en", "big"), ("de", "big"), ("en", "big"), ("fr", None)]
CLEAN_ROWS = [
    (n, generate_text(n, 60, lang), lang, source)
    for n, (lang, source) in enumerate(LANG_SOURCE_PAIRS * 15)
]
LONG_TEXT = generate_text(99, 1500)
INJECTED_ROWS = [
    (100, None, "en", "big"),
    (101, "", None, "big"),
    (102, "12 34", "en", "big"),
    (103, CLEAN_ROWS[0][1].replace(" ", "  "), None, "big"),
    (104, CLEAN_ROWS[1][1], "de", "big"),
    CLEAN_ROWS[2],
    (105, LONG_TEXT, "en", "big"),
    (106, f"{LONG_TEXT.upper()} more", "en", "big"),
    (None, generate_text(98, 60), "en", "rare"),
]


def test_each_stage_processes_previous_stage_output(spark):
    docs, id_counts_by_stage = table(spark, CLEAN_ROWS + INJECTED_ROWS), []
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        id_counts_by_stage.append(Counter(row.doc_id for row in docs.collect()))
        docs = write_scratch_table(stage(spark, docs, "unused"))

    raw, after_language_id, after_exact_dedup, after_near_dedup, after_mixing = (
        id_counts_by_stage
    )
    assert raw - after_language_id == Counter([100, 101, 102])
    assert after_language_id - after_exact_dedup == Counter([0, 104, 2])
    assert after_exact_dedup - after_near_dedup == Counter([106])
    assert set(after_mixing) < set(after_near_dedup)
    assert after_mixing[None] == max(after_mixing.values()) == 3
    assert (
        Counter(chunk.doc_id for chunk in docs.filter("start = 0").collect())
        == after_mixing
    )


def test_empty_input_produces_empty_output(spark, tmp_path):
    table(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
