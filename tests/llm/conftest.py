import os

import pytest

from dimlake.llm import bpe
from dimlake.llm.support.documents import read_corpus_table


@pytest.fixture(scope="session")
def documents(frame):
    """Return a factory for multi-partition document DataFrames from texts or (id, text) pairs."""

    def create_documents(rows):
        rows = [
            row if isinstance(row, tuple) else (doc_id, row)
            for doc_id, row in enumerate(rows)
        ]
        return frame("doc_id long, text string", rows).repartition(3)

    return create_documents


@pytest.fixture(scope="session")
def corpus(spark):
    """Return a function that reads a generated corpus table."""
    data_dir = os.environ["TEST_DATA_DIR"]
    return lambda name, size="sf0.01": read_corpus_table(
        spark, f"{data_dir}/{size}", name
    )


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def word_vocabulary(tokenizer_dir):
    return bpe.read_vocabulary("word_bpe_49k.json", tokenizer_dir)
