"""Fixtures for edge-case and empty corpora."""

import pytest

from tests.llm.corpus import (
    EDGE_CASE_BENCHMARK,
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_LABELS,
    EDGE_CASE_PAGES,
    SCHEMAS,
    with_conflicting_columns,
)
from tests.support import write_source_tables


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    tables = {
        "documents": EDGE_CASE_DOCUMENTS,
        "labels": EDGE_CASE_LABELS,
        "pages": EDGE_CASE_PAGES,
        "benchmark": EDGE_CASE_BENCHMARK,
    }
    return write_source_tables(tmp_path_factory.mktemp("odd"), SCHEMAS, **tables)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_source_tables(
        tmp_path_factory.mktemp("empty"),
        SCHEMAS,
        documents=[],
        labels=[],
        pages=[],
        benchmark=[],
    )


@pytest.fixture(params=["data_dir", "odd_corpus", "empty_corpus"])
def any_corpus(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def odd_docs(spark, odd_corpus):
    """Return the edge-case documents with extra columns whose names collide with those the operators use."""
    return with_conflicting_columns(
        spark.read.parquet(f"{odd_corpus}/documents.parquet")
    )


@pytest.fixture(scope="session")
def odd_pages(spark, odd_corpus):
    return with_conflicting_columns(spark.read.parquet(f"{odd_corpus}/pages.parquet"))
