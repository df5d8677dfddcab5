"""Intermediate tables and per-worker state for jobs whose shuffles are as large as the corpus."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Generic, TypeVar

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from kerbline.sources.scratch import create_scratch_folder, scratch_scope

T = TypeVar("T")

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A single row can be several megabytes, so the writer must check its buffer size from the first row.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files as soon as each action ends instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialize(df: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write ``df`` to Parquet in the shared checkpoint directory and read it back, so it survives executor loss."""
    spark = df.sparkSession
    path = f"{output_dir or create_scratch_folder(spark)}/rows"
    with shuffles_freed(spark):
        df.write.options(**_PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete the intermediate tables it created."""
    output_dir = create_scratch_folder(spark)
    with scratch_scope():
        return materialize(build_df(), output_dir)


class WorkerSingleton(Generic[T]):
    """A value built lazily, once per Python worker, from a broadcast factory and reused across tasks."""

    def __init__(self, spark: SparkSession, factory: Callable[[], T]) -> None:
        self._shelf = spark.sparkContext.broadcast(
            {"recipe": cloudpickle.dumps(factory)}
        )

    def get(self) -> T:
        cache = self._shelf.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache["recipe"])()
        return cache["value"]
