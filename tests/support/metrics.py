"""Helpers for collecting Spark stage metrics."""

from contextlib import contextmanager


@contextmanager
def stages_run(spark):
    """Yield a list that is populated on exit with metrics for the stages run in the block."""
    context, stages = spark.sparkContext._jsc.sc(), []
    first_job_id = context.dagScheduler().numTotalJobs()
    yield stages
    context.listenerBus().waitUntilEmpty()
    job_ids = range(first_job_id, context.dagScheduler().numTotalJobs())
    tracker = spark.sparkContext.statusTracker()
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # In a long session, Spark quickly evicts skipped stages from the status store.
    retained_ids = filter(tracker.getStageInfo, stage_ids)
    stages.extend(map(context.statusStore().lastStageAttempt, retained_ids))
