"""Check that every job with a SQL definition returns the same schema and rows as DuckDB."""

import pyarrow as pa
import pytest

from tests.support import tables
from tests.support.compare import assert_same_rows, collect_tuples
from threadlens import catalog, definitions

JOBS = catalog.discover_jobs()
SKEWED_JOIN_JOBS = [
    "capped_tag_sentiment",
    "forum_link_audit",
    "most_negative_comments",
    "reputation_experts_report",
    "single_tag_answerers",
    "stream_tag_leaders",
    "tag_answer_rates",
    "tag_clusters",
    "tag_experts_by_accepted",
    "tag_experts_report",
    "top_tag_answers",
    "top_tag_comments_scored",
]


@pytest.fixture(scope="module")
def folders(sample_dir, messy_dir):
    return {"sample": sample_dir, "messy": messy_dir}


@pytest.fixture(scope="module")
def databases(folders):
    return {
        dataset: tables.connect_duckdb(folder) for dataset, folder in folders.items()
    }


def describe(schema):
    return [
        (field.name, "timestamp" if pa.types.is_timestamp(field.type) else field.type)
        for field in schema
    ]


@pytest.mark.parametrize("name", [name for name in definitions.names() if name in JOBS])
@pytest.mark.parametrize("data", ["sample", "messy"])
def test_job_matches_sql_definition(
    spark, request, ahead, folders, databases, data, name
):
    connection = databases[data]
    for step in (*definitions.resolve_dependencies(name), name):
        connection.execute(
            f"CREATE TABLE IF NOT EXISTS {step} AS\n{definitions.read_statement(step)}"
        )
    expected = pa.table(connection.table(name))
    actual = ahead(
        request.node, lambda data, name: JOBS[name](spark, folders[data]).toArrow()
    )
    assert describe(actual.schema) == describe(expected.schema)
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


@pytest.mark.parametrize("name", SKEWED_JOIN_JOBS)
def test_job_matches_sql_definition_with_salting_and_no_broadcast(
    spark, request, ahead, messy_dir, databases, like_a_cluster, name
):
    actual = ahead(
        request.node, lambda name: collect_tuples(JOBS[name](spark, messy_dir))
    )
    assert_same_rows(
        actual, databases["messy"].execute(definitions.build_query(name)).fetchall()
    )


def test_every_sql_definition_runs_as_one_query_and_is_used_by_a_job(small_dir):
    connection = tables.connect_duckdb(small_dir)
    used_definitions = set()
    for name in set(definitions.names()) & set(JOBS):
        connection.execute(definitions.build_query(name)).fetchall()
        used_definitions |= {name, *definitions.resolve_dependencies(name)}
    assert used_definitions == set(definitions.names())
