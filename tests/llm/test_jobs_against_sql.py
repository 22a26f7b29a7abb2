import duckdb
import pytest

from factorloom.llm import jobs, jobs_sql
from tests.helpers import assert_same_rows

CASES = {
    jobs.repeated_passages: ("documents", jobs_sql.WITHOUT_REPEATED_PASSAGES),
    jobs.nearest_embeddings: ("embeddings", jobs_sql.NEAREST_BY_SIGNS),
}


@pytest.mark.parametrize("job", CASES)
def test_job_matches_reference_sql(spark, sample_dir, job):
    table, sql = CASES[job]
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        assert_same_rows(job(spark, sample_dir), connection.sql(sql).to_arrow_table())
