import duckdb
import pyarrow.parquet as pq
import pytest

from cofferlake.restated import SQL_LIBRARY_DIR


@pytest.fixture(scope="session")
def corpus_dir(sample_dir):
    return str(sample_dir / "sf0.01")


@pytest.fixture(scope="session")
def sample(corpus_dir):
    """Return the sample documents sorted by ``doc_id``."""
    return (
        pq.read_table(f"{corpus_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )


@pytest.fixture(scope="session")
def by_sql(corpus_dir):
    """Return a function that runs a job's reference SQL on the sample in DuckDB and returns the rows."""
    connection = duckdb.connect()
    for table in ("documents", "embeddings"):
        connection.read_parquet(f"{corpus_dir}/{table}.parquet").create_view(table)
    return lambda job_name: connection.sql(
        (SQL_LIBRARY_DIR / "llm" / "sql" / f"{job_name}.sql").read_text()
    ).fetchall()
