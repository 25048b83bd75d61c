"""Collect Spark execution metrics for a block of test code."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class ExecutionMetrics:
    """Total rows shuffled and written, and the highest peak execution memory of any stage."""

    shuffled: int = 0
    written: int = 0
    memory: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    """Yield metrics for all jobs run inside the block, populated when the block exits."""
    jvm_context = spark.sparkContext._jsc.sc()
    metrics = ExecutionMetrics()
    first_stage_id = int(str(jvm_context.dagScheduler().nextStageId()))
    yield metrics
    jvm_context.listenerBus().waitUntilEmpty()
    for stage_id in range(
        first_stage_id, int(str(jvm_context.dagScheduler().nextStageId()))
    ):
        # Stage info may be missing: Spark evicts skipped stages from the status store first.
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            stage = jvm_context.statusStore().lastStageAttempt(stage_id)
            metrics.shuffled += stage.shuffleWriteRecords()
            metrics.written += stage.outputRecords()
            metrics.memory = max(metrics.memory, stage.peakExecutionMemory())
