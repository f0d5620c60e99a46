"""Shared fixtures for the corpus tests."""

import os

import pytest

from bookfeed.llm.queries import TOKENIZER
from tests.helpers import settings


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture(scope="session")
def tokenizer_file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to the folder that holds the vocabulary files")
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
