"""Small document tables made up for the tests, with the oddities real ones have."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, keep_id string, row string"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a table of documents from (id, text) pairs, with two columns whose names operators use too."""
    def build(pairs):
        rows = [(i, t, "en", "a", len(t or ""), f"k{i}", "r") for i, t in pairs]
        return spark.createDataFrame(rows, SCHEMA)

    return build
