"""Sample corpus fixtures for end-to-end job tests."""

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus_dir(city):
    """Return a data directory with 1,000 documents, plus labels, benchmark items and pages."""
    return city


@pytest.fixture(scope="session")
def corpus(corpus_dir):
    """Return the sample corpus texts keyed by document id."""
    table = pq.read_table(f"{corpus_dir}/documents.parquet")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )
