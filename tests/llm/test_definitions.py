"""Compare the deduplication jobs with their SQL definitions on realistic documents."""

import duckdb
import pytest

from chalkline.llm import definitions, jobs

CASES = {
    jobs.near_duplicate_groups: definitions.NEAR_DUPLICATE_GROUPS,
    jobs.common_line_removal: definitions.COMMON_LINE_REMOVAL,
    jobs.repeated_passage_removal: definitions.REPEATED_PASSAGE_REMOVAL,
}


@pytest.mark.parametrize("job", CASES)
def test_job_matches_sql_definition(spark, medium_dir, job):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_dir}/documents.parquet").create_view(
            "documents"
        )
        actual = connection.from_arrow(job(spark, medium_dir).toArrow()).order("doc_id")
        expected = connection.sql(CASES[job]).order("doc_id")
        assert (actual.columns, actual.types) == (expected.columns, expected.types)
        assert actual.fetchall() == expected.fetchall()
