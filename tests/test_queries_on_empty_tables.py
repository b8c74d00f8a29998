"""Test that every query runs on empty tables and returns its documented columns."""

from pathlib import Path

import pytest

from marketmill.queries import QUERIES
from marketmill.sources.catalog import SCHEMAS
from tests.support.frames import write_table

QUERY_DOCS_PATH = Path(__file__).parents[1] / "docs" / "queries.md"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty_tables")
    for name in SCHEMAS:
        write_table(data_dir, name, [])
    return str(data_dir)


@pytest.mark.parametrize("query", QUERIES.values(), ids=QUERIES)
def test_query_summary_and_columns_match_docs(query, result):
    cells = [
        f"`{query.__name__}`",
        query.__doc__.splitlines()[0],
        ", ".join(result.column_names),
    ]
    assert f"| {' | '.join(cells)} |" in QUERY_DOCS_PATH.read_text().splitlines()
