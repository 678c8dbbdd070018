from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.made_up import EDGE_CASE_ROWS, make_documents


@pytest.fixture(scope="session")
def tokenizer_files() -> None:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder of the tokenizer files")


@pytest.fixture(scope="session")
def odd_docs(spark: SparkSession) -> DataFrame:
    return make_documents(spark, EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def no_docs(spark: SparkSession) -> DataFrame:
    return make_documents(spark, [])
