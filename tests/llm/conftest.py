"""Fixtures for the sample corpus and small edge-case tables."""

import os

import duckdb
import pyarrow.parquet as pq
import pytest

from seriesmill.llm.tables import SCHEMAS
from tests.llm.support import EDGE_CASE_DOCS, documents


@pytest.fixture(scope="session")
def tables():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def texts(tables):
    rows = pq.read_table(f"{tables}/documents.parquet").sort_by("doc_id").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}


@pytest.fixture(scope="session")
def sql(tables):
    conn = duckdb.connect()
    for name in SCHEMAS:
        conn.read_parquet(f"{tables}/{name}.parquet").create_view(name)
    return lambda query: conn.sql(query).to_arrow_table()


@pytest.fixture(scope="session")
def awkward(spark):
    return documents(spark, EDGE_CASE_DOCS)


@pytest.fixture(scope="session")
def nothing(spark):
    return documents(spark, [])
