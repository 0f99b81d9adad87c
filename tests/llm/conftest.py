"""Shared fixtures for the test corpus, tokenizer files and edge-case documents."""

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.texts import EDGE_CASE_ROWS, EDGE_CASE_SCHEMA
from tests.support.rows import make_df


@pytest.fixture(scope="session")
def corpus(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def tokenizers() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder of the tokenizer files", pytrace=False
        )
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture
def odd_documents(spark: SparkSession) -> DataFrame:
    return make_df(spark, EDGE_CASE_SCHEMA, EDGE_CASE_ROWS)


@pytest.fixture
def no_documents(spark: SparkSession) -> DataFrame:
    return make_df(spark, EDGE_CASE_SCHEMA, [])
