"""Tests that streaming jobs recover from micro-batch failures without losing or duplicating rows."""

import pytest
from pyspark.errors import StreamingQueryException

from spanloom.catalog import QUERIES
from spanloom.equivalent_sql import equivalent_sql
from spanloom.streaming import queries
from spanloom.streaming.jobs import LiveJob
from spanloom.streaming.microbatch import MicroBatch
from tests.support import by_hand
from tests.support.answers import run_queries
from tests.support.comparison import assert_matches_sql, assert_same_rows
from tests.support.sessions import create_session, micro_batch_settings

FAILURE_MESSAGE = "made-up failure"
LIVE_QUERIES_WITH_SQL = [
    name
    for name, query in QUERIES.items()
    if query.__module__ == queries.__name__ and equivalent_sql(query)
]


@pytest.fixture(scope="module")
def interrupted_answers(spark, awkward_dir):
    """Run the streaming queries with injected failures, restarting after each one.

    Each stage's first micro-batch fails after half of its writes, and its second after all of them.
    """
    original_commit = MicroBatch.commit
    original_catch_up = LiveJob.catch_up
    failed_batches = set()

    def commit_and_fail_once(batch):
        batch_key = (batch.checkpoint, batch.id)
        if batch.id > 1 or batch_key in failed_batches:
            original_commit(batch)
            return
        failed_batches.add(batch_key)
        if batch.id == 0:
            del batch.writes[::2]
        original_commit(batch)
        raise OSError(FAILURE_MESSAGE)

    def catch_up_with_restarts(job):
        try:
            original_catch_up(job)
        except StreamingQueryException as error:
            if FAILURE_MESSAGE not in str(error):
                raise
            catch_up_with_restarts(job)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(MicroBatch, "commit", commit_and_fail_once)
        patch.setattr(LiveJob, "catch_up", catch_up_with_restarts)
        query_names = ["batches_to_report_stream", *LIVE_QUERIES_WITH_SQL]
        results = run_queries(
            create_session(spark, micro_batch_settings(spark, 12_000)),
            awkward_dir,
            query_names,
        )
    assert len(failed_batches) > 2 * len(query_names)
    return results


@pytest.mark.parametrize("query", LIVE_QUERIES_WITH_SQL)
def test_interrupted_job_matches_equivalent_sql(interrupted_answers, query):
    assert_matches_sql(interrupted_answers[query].result())


def test_chained_stages_recover_independently(interrupted_answers):
    result = interrupted_answers["batches_to_report_stream"].result()
    assert_same_rows(
        result.rows, by_hand.update_summaries(result.input("span_batches"))
    )
