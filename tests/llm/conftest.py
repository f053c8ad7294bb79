"""Shared corpus and tokenizer vocabulary fixtures."""

import pyarrow.parquet as pq
import pytest

from terrashelf.llm import queries
from terrashelf.llm.tokens import vocabulary_path


@pytest.fixture(scope="session")
def corpus_folder(samples):
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def corpus(corpus_folder):
    """Load the sample documents as dictionaries, keyed by ``doc_id``."""
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{corpus_folder}/documents.parquet").to_pylist()
    }


@pytest.fixture(scope="session")
def byte_vocabulary():
    return vocabulary_path(queries.BYTE_VOCABULARY)


@pytest.fixture(scope="session")
def word_vocabulary():
    return vocabulary_path(queries.WORD_VOCABULARY)
