"""Helpers for capturing Spark's scan and stage metrics, such as the rows each file scan actually reads."""

from __future__ import annotations

from contextlib import contextmanager

_MAX_METADATA_LENGTH_KEY = "spark.sql.maxMetadataStringLength"


class ScanMetrics(list):
    """The description and the number of output rows of each scan."""

    def of(self, substring: str) -> list[int]:
        """Return the nonzero row counts of scans whose description (including the path) contains ``substring``."""
        return [
            n_rows
            for description, n_rows in self
            if substring in description and n_rows
        ]


def _seq_to_list(scala_seq) -> list:
    return [scala_seq.apply(i) for i in range(scala_seq.size())]


@contextmanager
def capture_scan_metrics(spark):
    """Yield a ``ScanMetrics`` that is populated on exit with the scans that ran inside the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    scans = ScanMetrics()

    def get_last_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            status_store.executionsList().last().executionId()
            if status_store.executionsCount()
            else -1
        )

    first_execution_id = get_last_execution_id() + 1
    spark.conf.set(_MAX_METADATA_LENGTH_KEY, 2000)
    try:
        yield scans
    finally:
        spark.conf.unset(_MAX_METADATA_LENGTH_KEY)
    for execution_id in range(first_execution_id, get_last_execution_id() + 1):
        metric_values = {
            pair._1(): pair._2()
            for pair in _seq_to_list(
                status_store.executionMetrics(execution_id).toVector()
            )
        }
        for node in _seq_to_list(status_store.planGraph(execution_id).allNodes()):
            if node.name().startswith("Scan "):
                (rows_metric,) = (
                    metric
                    for metric in _seq_to_list(node.metrics())
                    if metric.name() == "number of output rows"
                )
                scans.append(
                    (
                        node.desc(),
                        int(
                            metric_values.get(rows_metric.accumulatorId(), "0").replace(
                                ",", ""
                            )
                        ),
                    )
                )


@contextmanager
def capture_stage_metrics(spark):
    """Yield a list that is populated on exit with the metrics of the stages that ran inside the block."""
    jvm_context = spark.sparkContext._jsc.sc()
    stages = []

    def get_next_job_id() -> int:
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.dagScheduler().numTotalJobs()

    first_job_id = get_next_job_id()
    yield stages
    tracker = spark.sparkContext.statusTracker()
    stage_ids = {
        stage_id
        for job_id in range(first_job_id, get_next_job_id())
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    attempts = (
        jvm_context.statusStore().lastStageAttempt(stage_id)
        for stage_id in sorted(stage_ids)
        if tracker.getStageInfo(stage_id)
    )
    stages.extend(stage for stage in attempts if stage.numCompleteTasks())
