"""Simulate executor loss by removing shuffle outputs while Spark jobs are running."""

from __future__ import annotations

from collections.abc import Callable
from threading import Event, Thread

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# More frequent shuffle losses would exhaust Spark's stage retry limit.
JOBS_BETWEEN_SHUFFLE_LOSSES = 3
MAX_ATTEMPTS = 10


def run_with_shuffle_loss(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> pa.Table:
    """Run ``build_df`` with injected shuffle loss and return its rows, retrying if no stage failed."""
    tracker = spark.sparkContext.statusTracker()
    scala_context = spark.sparkContext._jsc.sc()
    scheduler = scala_context.dagScheduler()
    map_output_tracker = scala_context.env().mapOutputTracker()

    def inject_shuffle_loss(last_job_count: int, stop_event: Event) -> None:
        while not stop_event.wait(0.001):
            job_count = scheduler.numTotalJobs()
            if (
                job_count >= last_job_count + JOBS_BETWEEN_SHUFFLE_LOSSES
                and scheduler.runningStages().nonEmpty()
            ):
                map_output_tracker.removeOutputsOnExecutor(
                    scala_context.env().executorId()
                )
                last_job_count = job_count

    for attempt in range(MAX_ATTEMPTS):
        first_job_id, stop_event = scheduler.numTotalJobs(), Event()
        injector_thread = Thread(
            target=inject_shuffle_loss,
            args=(first_job_id - attempt % JOBS_BETWEEN_SHUFFLE_LOSSES, stop_event),
        )
        injector_thread.start()
        try:
            result = build_df().toArrow()
        finally:
            stop_event.set()
            injector_thread.join()
        scala_context.listenerBus().waitUntilEmpty()
        job_ids = filter(
            tracker.getJobInfo, range(first_job_id, scheduler.numTotalJobs())
        )
        if any(
            scala_context.statusStore().job(job_id).numFailedStages()
            for job_id in job_ids
        ):
            return result
    raise AssertionError("no loss came in time to disturb a stage")
