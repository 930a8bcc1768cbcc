"""Collect Spark execution metrics for a code block from a dedicated event log."""

import json
import tempfile
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession

TASK_END = '{"Event":"SparkListenerTaskEnd"'


@dataclass
class ExecutionMetrics:
    """Byte totals across all stages, plus the maximum shuffle rows and task count per stage.

    ``lone_task_bytes`` is the highest peak execution memory of any single-task stage.
    ``scans`` holds the input row count of each stage that read rows from files, and
    ``idle_stages`` counts the stages that read no rows from either files or a shuffle.
    """

    shuffled_bytes: int = 0
    written_bytes: int = 0
    most_shuffled_rows: int = 0
    most_tasks: int = 0
    lone_task_bytes: int = 0
    scans: list[int] = field(default_factory=list)
    idle_stages: int = 0


@contextmanager
def _event_log(spark: SparkSession, folder: Path) -> Iterator[None]:
    jvm, sc = spark._jvm, spark.sparkContext._jsc.sc()
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()


@contextmanager
def measured(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    """Yield metrics for the block, including its streaming queries. They are populated on exit."""
    metrics = ExecutionMetrics()
    stage_shuffle_writes = Counter()
    stage_tasks = Counter()
    stage_memory = Counter()
    stage_input_rows = Counter()
    stage_shuffle_reads = Counter()
    with tempfile.TemporaryDirectory() as folder:
        with _event_log(spark, Path(folder)):
            yield metrics
        lines = Path(folder, "events").read_text(encoding="utf-8").split("\n")
    for task in (json.loads(line) for line in lines if line.startswith(TASK_END)):
        if task_metrics := task.get("Task Metrics"):
            shuffle_write = task_metrics["Shuffle Write Metrics"]
            metrics.shuffled_bytes += shuffle_write["Shuffle Bytes Written"]
            metrics.written_bytes += task_metrics["Output Metrics"]["Bytes Written"]
            stage_shuffle_writes[task["Stage ID"]] += shuffle_write[
                "Shuffle Records Written"
            ]
            stage_tasks[task["Stage ID"]] += 1
            stage_memory[task["Stage ID"]] += task_metrics["Peak Execution Memory"]
            stage_input_rows[task["Stage ID"]] += task_metrics["Input Metrics"][
                "Records Read"
            ]
            stage_shuffle_reads[task["Stage ID"]] += task_metrics[
                "Shuffle Read Metrics"
            ]["Total Records Read"]
    metrics.scans = [row_count for row_count in stage_input_rows.values() if row_count]
    metrics.idle_stages = len(stage_tasks) - len(stage_input_rows + stage_shuffle_reads)
    metrics.most_shuffled_rows = max(stage_shuffle_writes.values())
    metrics.most_tasks = max(stage_tasks.values())
    single_task_stages = (
        stage for stage, task_count in stage_tasks.items() if task_count == 1
    )
    metrics.lone_task_bytes = max(
        (stage_memory[stage] for stage in single_task_stages), default=0
    )
