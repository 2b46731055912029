"""Test that every job returns one row per document, even when all text is null."""

import pytest

from newsloom.llm import jobs
from tests.llm.corpus import table

DOCUMENT_JOBS = [
    jobs.count_tokens,
    jobs.encode_and_decode,
    jobs.store_token_ids,
    jobs.shard_documents,
    jobs.mix_documents,
    jobs.simhash_groups,
    jobs.spot_signature_groups,
    jobs.scan_licenses,
    jobs.identify_languages,
]


@pytest.mark.parametrize("job", DOCUMENT_JOBS)
@pytest.mark.parametrize("count", [0, 3])
def test_job_preserves_all_null_rows(spark, tmp_path, job, count):
    table(spark, [(None, None, None, None)] * count).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert [row.doc_id for row in job(spark, str(tmp_path)).collect()] == [None] * count
