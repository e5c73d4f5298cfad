"""Check that jobs with a reference SQL query return the same columns, types and rows as DuckDB."""

import duckdb
import pyarrow as pa
import pytest

from tests.support.compare import assert_same_rows
from threadlens.llm import definitions, jobs


@pytest.mark.parametrize(
    "job, statement",
    [
        (jobs.exact_copies, definitions.EXACT_DEDUP_SQL),
        (jobs.nearest_vectors, definitions.NEAREST_NEIGHBOURS_SQL),
        (jobs.passage_removals, definitions.PASSAGE_REMOVAL_SQL),
    ],
    ids=["copies", "vectors", "passages"],
)
def test_job_matches_reference_sql(spark, tiny_dir, job, statement):
    conn = duckdb.connect()
    for name in ("documents", "embeddings"):
        conn.read_parquet(f"{tiny_dir}/{name}.parquet").create_view(name)
    actual = job(spark, tiny_dir).toArrow()
    expected = pa.table(conn.sql(statement))
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
