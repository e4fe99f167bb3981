"""Fixtures for the sample corpus."""

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus(data_dir):
    """Return the path to a dataset of 1,000 documents, their labels and some embeddings."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def corpus_texts(corpus):
    """Return the text of each sample document, keyed by document ID."""
    table = pq.read_table(f"{corpus}/documents.parquet")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )
