"""Helpers for capturing a job's query plans and stage metrics, including those of eagerly executed steps."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator
from contextlib import contextmanager, redirect_stdout
from unittest.mock import patch

from py4j.java_gateway import JavaObject
from pyspark import TaskContext
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written inside the ``with`` block."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer: DataFrameWriter, df: DataFrame) -> None:
        plans.append(get_query_plan(df))
        original_init(writer, df)

    with patch.object(DataFrameWriter, "__init__", capture_plan):
        yield plans


@contextmanager
def stage_widths(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the task count of each stage started in the ``with`` block."""
    sc, task_counts = spark.sparkContext, []
    first_stage_id = _run_marker_stage(spark) + 1
    yield task_counts
    stages = map(
        sc.statusTracker().getStageInfo, range(first_stage_id, _run_marker_stage(spark))
    )
    task_counts.extend(stage.numTasks for stage in stages if stage)


def count_shuffle_write_rows(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run ``job`` and return the total number of shuffle write records across its stages."""
    return sum(
        stage.shuffleWriteRecords() for stage in _run_and_collect_stages(spark, job)
    )


def sum_shuffle_write_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run ``job`` and return the total compressed shuffle write bytes across its stages."""
    return sum(
        stage.shuffleWriteBytes() for stage in _run_and_collect_stages(spark, job)
    )


def get_max_avg_rows_scanned_per_task(
    spark: SparkSession, job: Callable[[], object]
) -> float:
    """Run ``job`` and return the highest per-task average of rows both scanned and shuffled in any stage."""
    stages = _run_and_collect_stages(spark, job)
    return max(
        min(stage.inputRecords(), stage.shuffleWriteRecords())
        / max(stage.numTasks(), 1)
        for stage in stages
    )


def _run_and_collect_stages(
    spark: SparkSession, job: Callable[[], object]
) -> list[JavaObject]:
    sc = spark.sparkContext
    first_stage_id = _run_marker_stage(spark) + 1
    job()
    stage_ids = range(first_stage_id, _run_marker_stage(spark))
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    tracked_stage_ids = filter(sc.statusTracker().getStageInfo, stage_ids)
    return [
        jvm_sc.statusStore().lastStageAttempt(stage_id)
        for stage_id in tracked_stage_ids
    ]


def _run_marker_stage(spark: SparkSession) -> int:
    return (
        spark.sparkContext.parallelize([0], 1)
        .map(lambda _: TaskContext.get().stageId())
        .collect()[0]
    )
