import pytest

from tests.llm.corpus import Doc, edge_case_docs, read_table_rows


@pytest.fixture(scope="session")
def corpus(data_dir: str) -> list[Doc]:
    """The ``documents`` table plus the edge-case documents. Their IDs overlap."""
    return [
        *read_table_rows(data_dir, "documents", "doc_id", "text"),
        *edge_case_docs(),
    ]
