import duckdb
import pytest


@pytest.fixture(scope="session")
def corpus_sql(sample):
    """A function that runs a DuckDB query against the sample corpus."""
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "labels", "pages"):
        connection.read_parquet(f"{sample.folder}/{name}.parquet").create_view(name)
    return lambda query: connection.sql(query).to_arrow_table().to_pylist()


@pytest.fixture(scope="session")
def sample_texts(corpus_sql):
    """The `(doc_id, text)` rows of the sample corpus."""
    return [
        tuple(row.values()) for row in corpus_sql("SELECT doc_id, text FROM documents")
    ]
