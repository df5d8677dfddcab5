"""Scratch storage for intermediate results, in the shared checkpoint folder so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from kerbline.sources.storage import StoragePath, get_compression_options

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scoped_scratch_folders: ContextVar[list[StoragePath] | None] = ContextVar(
    "scratch_folders", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint folder (``spark.checkpoint.dir``). Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="kerbline-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder under the scratch root. It is deleted on scope exit, or on process exit if unscoped."""
    folder = StoragePath(
        spark, f"{get_scratch_root(spark)}/kerbline-{uuid.uuid4().hex}"
    )
    folder.make_folder()
    scoped_folders = _scoped_scratch_folders.get()
    if scoped_folders is None:
        folder.remove_at_exit()
    else:
        scoped_folders.append(folder)
    return str(folder)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove the scratch folders created inside the block when it exits. Consume results before then."""
    scoped_folders: list[StoragePath] = []
    token = _scoped_scratch_folders.set(scoped_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in scoped_folders:
            folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage by writing it to a scratch table.

    Parquet is preferred to ``checkpoint()`` because it is compressed, supports column pruning and
    gives the optimizer an accurate size when it chooses a join strategy.
    """
    path = f"{create_scratch_folder(df.sparkSession)}/rows"
    df.write.parquet(path, **get_compression_options(df.sparkSession))
    return df.sparkSession.read.schema(df.schema).parquet(path)
