import os

import pytest
import tokenizers

from stowline.llm import jobs
from tests.llm.support import (
    make_documents_df,
    edge_case_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def odd_docs(spark):
    return with_conflicting_columns(make_documents_df(spark, edge_case_rows()))


@pytest.fixture(scope="session")
def no_docs(spark):
    return with_conflicting_columns(make_documents_df(spark, []))


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")


@pytest.fixture(scope="session")
def tokenizer(tokenizer_dir):
    return jobs.load_tokenizer(tokenizer_dir)


@pytest.fixture(scope="session")
def library_tokenizer(tokenizer_dir):
    return tokenizers.Tokenizer.from_file(f"{tokenizer_dir}/{jobs.TOKENIZER_FILE}")
