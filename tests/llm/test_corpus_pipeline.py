import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from corpus_pipeline import DOCUMENT_COLUMNS, STAGES
from starloom.session import create_local_dataframe
from starloom.sources.scratch import spool
from tests.llm.support import EDGE_CASE_TEXTS, generate_text
from tests.support import collect_sorted_rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FOOTER = "All rights in this made-up page are reserved."


def test_applies_each_stage_and_preserves_clean_documents(spark, tmp_path, tokenizer):
    text_a = generate_text(1, 300)
    text_b = generate_text(2, 300)
    text_c = generate_text(3, 300)
    texts = {
        1: f"{text_a}\n{FOOTER}",
        2: "buy now " * 100,
        3: f"{text_a}\n{FOOTER}",
        4: f"{text_b}\n{FOOTER.replace('page', 'pages')}",
        5: text_b.upper(),
        # This token is a dummy value for the test.
        6: f"{text_c} token=MadeUpValue42",
    }
    rows = [(doc_id, text, "en", None, len(text)) for doc_id, text in texts.items()]
    create_local_dataframe(spark, rows, SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    docs_df, ids_per_stage = spark.read.parquet(str(tmp_path / "documents.parquet")), []
    for _, stage in STAGES[:-1]:
        docs_df = spool(stage(spark, docs_df, str(tmp_path)))
        ids_per_stage.append(
            [doc_id for (doc_id,) in collect_sorted_rows(docs_df, "doc_id")]
        )
    assert ids_per_stage == [[1, 3, 4, 5, 6], [1, 4, 5, 6], [1, 4, 6], [1, 4, 6]]
    expected_texts = {1: texts[1], 4: text_b, 6: f"{text_c} token=[ASSIGN]"}
    assert collect_sorted_rows(docs_df) == [
        (doc_id, text, "en", None, len(text)) for doc_id, text in expected_texts.items()
    ]
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert collect_sorted_rows(packed_df, "doc_id", "n_tokens") == collect_sorted_rows(
        docs_df, "doc_id", tokenizer.count("text")
    )


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_stages_handle_edge_cases_column_collisions_and_empty_input(spark, name, stage):
    long_text = generate_text(1, 60_000, 10**9)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(2, 60)),
        (20, long_text),
        (20, long_text),
    ]
    docs_df = create_local_dataframe(
        spark, [(*row, None, None, None) for row in rows], SCHEMA
    )
    colliding_columns = (
        "kept",
        "n_lines",
        "verdict",
        "leader",
        "hash_before",
        "n_tokens",
        "secrets",
    )
    result_df = stage(
        spark, docs_df.withColumns(dict.fromkeys(colliding_columns, lit("old"))), ""
    )
    expected_ids = {
        "quality_rules": {None, 20},
        "line_dedup": {None, 20, 0, 1, 2, 3, 4, 5, 6},
        "simhash_near_dedup": {None, 20, 0, 3, 4, 5, 6},
    }
    assert {row.doc_id for row in result_df.collect()} == expected_ids.get(
        name, {row[0] for row in rows}
    )
    if name != STAGES[-1][0]:
        assert (
            result_df.dtypes == docs_df.dtypes
            and tuple(result_df.columns) == DOCUMENT_COLUMNS
        )
    assert stage(spark, docs_df.limit(0), "").collect() == []
