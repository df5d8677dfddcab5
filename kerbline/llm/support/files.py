"""Read and write binary files on any file system that Spark supports."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.llm.support.storing import shuffles_freed
from kerbline.sources.storage import StoragePath

RECORD_SCHEMA = pa.schema(
    {"file": pa.string(), "position": pa.int64(), "record": pa.binary()}
)

_RENAMING_THREADS = 8


def prepare_output_folder(spark: SparkSession, path: str) -> StoragePath:
    """Return the output folder, raising ``FileExistsError`` if it is not empty. Existing data is never deleted."""
    folder = StoragePath(spark, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    return folder


def write_records(records: DataFrame, folder: StoragePath, terminator: str) -> None:
    """Write each binary ``record``, followed by ``terminator``, to its ``file`` in ``position`` order.

    All records of a file must be in the same partition. Spark's text writer passes bytes through unchanged,
    and its commit protocol discards the output of failed and duplicate task attempts. Files are moved to their
    final names only after every task has succeeded.
    """
    staging = folder / "_staging"
    lines = records.sortWithinPartitions("file", "position").select(
        "file", F.col("record").cast("string")
    )
    with shuffles_freed(records.sparkSession):
        lines.write.partitionBy("file").option("maxRecordsPerFile", 0).text(
            str(staging), "none", terminator
        )

    def publish(partition: str) -> None:
        (part_file,) = (staging / partition).names()
        (staging / partition / part_file).rename(
            folder / partition.removeprefix("file=")
        )

    with ThreadPoolExecutor(_RENAMING_THREADS) as pool:
        list(
            pool.map(
                publish, [name for name in staging.names() if name.startswith("file=")]
            )
        )
    staging.remove()


def read_files(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    """Read the ``path`` and ``content`` of each file in a folder whose name matches the glob ``pattern``."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .load(path)
        .select("path", "content")
    )
