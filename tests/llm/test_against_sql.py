import duckdb
import pytest

from tests.support import assert_same_rows
from tickertone.llm import jobs, jobs_sql

JOBS_AND_SQL = [
    (jobs.group_near_duplicates, jobs_sql.NEAR_DUPLICATE_GROUPS),
    (jobs.top_embedding_products, jobs_sql.TOP_INNER_PRODUCTS),
    (jobs.mine_collocations, jobs_sql.COLLOCATIONS),
    (jobs.join_similar_documents, jobs_sql.SIMILAR_DOCUMENT_GROUPS),
]


@pytest.mark.parametrize(
    "job, sql", JOBS_AND_SQL, ids=[job.__name__ for job, _ in JOBS_AND_SQL]
)
def test_job_matches_reference_sql(spark, data_dir, job, sql):
    connection = duckdb.connect()
    for name in ("documents", "embeddings"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    assert_same_rows(job(spark, data_dir), connection.sql(sql).to_arrow_table())
