import os

import pytest

from tests.llm.corpus import DOCUMENTS_SCHEMA


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def documents(frame):
    """Build a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""

    def create_documents_df(rows):
        full_rows = [
            (row[0], row[1], "en", row[2] if len(row) > 2 else "web", len(row[1] or ""))
            for row in rows
        ]
        return frame(full_rows, DOCUMENTS_SCHEMA)

    return create_documents_df
