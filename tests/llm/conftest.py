"""Corpus fixtures."""

import pytest
from pyspark.sql import DataFrame, SparkSession

from gaugeline.llm.queries import read_corpus_table
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, with_clashing_columns


@pytest.fixture(scope="session")
def odd_docs(spark: SparkSession) -> DataFrame:
    """Edge cases: nulls in every column, blank and very long texts, duplicate rows and IDs, and clashing column names."""
    return with_clashing_columns(create_documents_df(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark: SparkSession) -> DataFrame:
    return create_documents_df(spark, [])


@pytest.fixture(scope="session")
def sample_texts(spark: SparkSession, sample_dir: str) -> list[tuple[int, str]]:
    return [
        tuple(row)
        for row in read_corpus_table(spark, sample_dir)
        .select("doc_id", "text")
        .collect()
    ]
