"""Fixtures for the edge-case tables that every corpus operator must handle."""

import pytest

from tests.llm.corpus import (
    make_documents,
    edge_case_rows,
    with_clashing_columns,
    write_documents,
)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    return write_documents(tmp_path_factory.mktemp("odd_corpus"), edge_case_rows())


@pytest.fixture
def odd_docs(spark, odd_corpus):
    return with_clashing_columns(spark.read.parquet(f"{odd_corpus}/documents.parquet"))


@pytest.fixture
def no_docs(spark):
    return make_documents(spark, [])


@pytest.fixture(scope="session")
def large_tables(data_folder):
    return str(data_folder / "sf0.1")
