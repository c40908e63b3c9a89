"""Fixtures for the corpus operators."""

import pytest

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    edge_case_documents,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def docs(table):
    """Return the edge-case documents, with extra columns that test for name collisions."""
    return with_conflicting_columns(table(DOCUMENTS_SCHEMA, edge_case_documents()))


@pytest.fixture(scope="session")
def no_docs(table):
    return table(DOCUMENTS_SCHEMA, [])
