"""Test that the number of rows a small batch shuffles and writes does not grow with history."""

from functools import partial

import pytest

from tests.building import at, make_dataframe, make_notification
from tunetally import schemas
from tunetally.streaming.daily_close import DailyClose
from tunetally.streaming.events import EventDeduplicator
from tunetally.streaming.exact_kpis import CumulativeKpis
from tunetally.streaming.job import CountingJob
from tunetally.streaming.notifications import LiveManifest
from tunetally.streaming.sessions import LiveSessions


def count_shuffled_and_written_rows(spark, job_group: str, action) -> int:
    """Run `action` and return the number of rows its Spark jobs shuffle or write."""
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    action()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        s
        for job_id in tracker.getJobIdsForGroup(job_group)
        for s in tracker.getJobInfo(job_id).stageIds
    }
    # Spark evicts skipped stages first in a long session. They never ran, so they add no rows.
    stages = map(status_store.lastStageAttempt, filter(tracker.getStageInfo, stage_ids))
    return sum(stage.shuffleWriteRecords() + stage.outputRecords() for stage in stages)


@pytest.mark.parametrize(
    "job_type",
    [EventDeduplicator, LiveSessions, CumulativeKpis, DailyClose, LiveManifest],
)
def test_batch_cost_does_not_grow_with_history(
    spark, tmp_path, no_broadcasts, job_type
):
    def make_batch(ids: range):
        if job_type is LiveManifest:
            messages = [(f"m{n}", at(), make_notification(f"{n}.csv")) for n in ids]
            return make_dataframe(spark, schemas.QUEUE_MESSAGES, messages)
        listens = [(f"u{n}", "t", at(seconds=n % 60), None, 1, at()) for n in ids]
        return make_dataframe(spark, schemas.LISTENS, listens)

    dimension_tables = make_dataframe(
        spark, schemas.SONGS, [("t", "T", "rock")]
    ), make_dataframe(spark, schemas.USERS, [])
    make_job = partial(
        job_type, *(dimension_tables if issubclass(job_type, CountingJob) else [spark])
    )
    costs = []
    for history_size in (300, 3000):
        job = make_job(str(tmp_path / str(history_size)))
        job.handle(job.prepare(make_batch(range(history_size))), 0)
        small_batch_df = job.prepare(make_batch(range(-20, 20)))
        costs.append(
            count_shuffled_and_written_rows(
                spark, job.folder, partial(job.handle, small_batch_df, 1)
            )
        )
    assert 0 < costs[1] <= 1.1 * costs[0]
