import pytest

import corpus_pipeline
from tests.llm.corpus import SCHEMAS, make_document, make_documents_df, generate_text
from tests.support import assert_rows, write_source_tables, collect_rows

CLEAN_DOCUMENTS = [
    make_document(n, generate_text(n, 100), source="abc"[n % 3]) for n in range(24)
]
# One synthetic case for each of the first three stages: corrupted text, an exact duplicate and a near duplicate.
DIRTY_DOCUMENTS = [
    make_document(100, generate_text(100).replace(" ", " | ")),
    make_document(101, generate_text(1, 100).replace("\n", " ")),
    make_document(102, generate_text(2, 100) + " and more"),
]


def test_each_filter_stage_drops_only_its_target_document(spark):
    docs = make_documents_df(spark, CLEAN_DOCUMENTS + DIRTY_DOCUMENTS)
    for n_completed, (_, stage) in enumerate(corpus_pipeline.STAGES[:3], start=1):
        docs = stage(spark, docs, "")
        assert_rows(docs, CLEAN_DOCUMENTS + DIRTY_DOCUMENTS[n_completed:])


def test_pipeline_tokenizes_filtered_documents_in_target_proportions(spark, tmp_path):
    tokens = corpus_pipeline.run(
        spark,
        write_source_tables(
            tmp_path, SCHEMAS, documents=CLEAN_DOCUMENTS + DIRTY_DOCUMENTS
        ),
    )
    assert_rows(tokens.groupBy("source").count(), [("a", 15), ("b", 6), ("c", 3)])
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids) > 100
        for row in tokens.collect()
    )


def test_empty_corpus_produces_no_tokens(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stage_preserves_schema_and_row_values_of_edge_case_documents(
    spark, odd_docs, stage
):
    result = stage(spark, odd_docs, "")
    assert result.dtypes == odd_docs.dtypes and set() < set(
        collect_rows(result)
    ) <= set(collect_rows(odd_docs))


def test_tokenizes_all_edge_case_documents(spark, odd_docs):
    tokens = corpus_pipeline.tokenize(spark, odd_docs, "")
    assert_rows(
        tokens.select("doc_id", "round_trips"),
        [(doc.doc_id, True) for doc in odd_docs.collect()],
    )
