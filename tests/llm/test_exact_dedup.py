from unittest.mock import patch

from rankfolio.llm import exact_dedup
from rankfolio.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_first_occurrences,
)
from rankfolio.llm.queries import exact_duplicates
from rankfolio.llm.queries_sql import EXACT_DUPLICATES
from tests.llm.corpus import (
    SCHEMAS,
    make_document,
    make_documents_df,
    make_document_rows,
    generate_text,
)
from tests.support import (
    assert_matches_sql,
    assert_rows,
    write_source_tables,
    collect_rows,
)


class HashCollider(bytes):
    def __hash__(self) -> int:
        return -2


def test_first_occurrences_handles_hash_collisions():
    assert find_first_occurrences(
        [HashCollider(text) for text in (b"a", b"b", b"a", b"", b"b")]
    ).tolist() == [0, 1, 0, 3, 1]


def test_groups_match_sql(spark, any_corpus):
    assert_matches_sql(
        exact_duplicates(spark, any_corpus), EXACT_DUPLICATES, any_corpus
    )


def test_keeps_one_row_per_group_by_longest_text_then_smallest_id(spark):
    rows = [
        (1, "ab"),
        (3, "a b"),
        (2, "ab\n"),
        (None, " ab"),
        (4, "a\u00a0b"),
        (5, None),
        (6, " "),
        (7, "c"),
        (7, "c"),
    ]
    result_df = find_exact_duplicates(
        make_documents_df(spark, [make_document(*row) for row in rows])
    )
    assert_rows(
        result_df.select("doc_id", "keep_id", "group_size", "kept"),
        [
            *((doc_id, 2, 4, doc_id == 2) for doc_id in (1, 2, 3, None)),
            (4, 4, 1, True),
            (5, 6, 2, False),
            (6, 6, 2, True),
            (7, 7, 2, True),
            (7, 7, 2, False),
        ],
    )


def test_repartitions_oversized_and_skewed_buckets_until_they_fit(spark, tmp_path):
    texts = [generate_text("hot" if n % 3 == 0 else n % 700, 20) for n in range(1500)]
    corpus_dir = write_source_tables(
        tmp_path, SCHEMAS, documents=make_document_rows(texts)
    )
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet").repartition(40)
    with patch.object(exact_dedup, "_spill", wraps=exact_dedup._spill) as spill_spy:
        result_df = find_exact_duplicates(docs_df, bucket_bytes=3_000)
    assert 2 <= spill_spy.call_count <= 5
    assert_matches_sql(result_df.drop("doc_key"), EXACT_DUPLICATES, corpus_dir)
    assert not spark.catalog.listTables(pattern="dedup_spill*")


def test_duplicates_of_oversized_text_are_merged_in_bounded_batches(spark):
    def merge_with_limit(records):
        if len(records) > 16:
            raise MemoryError(f"{len(records)} records at once")
        return original_merge(records)

    session = spark.newSession()
    original_merge = exact_dedup._merge_equal
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    texts = [
        generate_text("long" if n % 10 else n, 400) + " " * (n % 7) for n in range(60)
    ]
    with patch.object(exact_dedup, "_merge_equal", merge_with_limit):
        result_df = find_exact_duplicates(
            make_documents_df(session, make_document_rows(texts)), bucket_bytes=2_000
        )

    expected = []
    for doc_id, text in enumerate(texts):
        group = [
            other_id
            for other_id in range(len(texts))
            if "".join(texts[other_id].split()) == "".join(text.split())
        ]
        keep_id = max(group, key=lambda other_id: (len(texts[other_id]), -other_id))
        expected.append((doc_id, keep_id, len(group), doc_id == keep_id))
    assert_rows(result_df.select("doc_id", "keep_id", "group_size", "kept"), expected)


def test_other_columns_break_ties_on_id_and_text(spark):
    rows = [make_document(1, "same", source=source) for source in "cab"]
    assert_rows(drop_exact_duplicates(make_documents_df(spark, rows)), [rows[1]])


def test_drop_exact_duplicates_preserves_full_rows_with_conflicting_columns(odd_docs):
    deduped_df = drop_exact_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns and set(
        collect_rows(deduped_df)
    ) <= set(collect_rows(odd_docs))
    assert_rows(
        deduped_df.select("doc_id"),
        collect_rows(find_exact_duplicates(odd_docs).filter("kept").select("doc_id")),
    )
