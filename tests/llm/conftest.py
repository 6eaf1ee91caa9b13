"""Fixtures for the corpus operators."""

import pytest
from pyspark.sql import DataFrame, SparkSession

from tagflow.llm.queries import read_table


@pytest.fixture(scope="session")
def sample_docs(spark: SparkSession, sample_dir: str) -> DataFrame:
    return read_table(spark, sample_dir, "documents")
