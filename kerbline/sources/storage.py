"""File system operations that Spark's readers and writers lack, for any Hadoop-compatible store."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

_PATH_CLASS = "org.apache.hadoop.fs.Path"


class StoragePath:
    """A Hadoop path whose file system is resolved from its URI scheme."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = getattr(spark._jvm, _PATH_CLASS)(str(path))
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._files.makeQualified(self._path).toString()

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def matches_anything(self) -> bool:
        """Return whether the path exists or has at least one glob match."""
        return bool(self._files.globStatus(self._path))

    def names(self) -> list[str]:
        """Return the folder's sorted entry names, or an empty list if the path is missing or is a file."""
        if not self._files.isDirectory(self._path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def empty_files(self) -> list[str]:
        """Return the zero-byte files that match this glob, as URIs in the format that Spark scans report."""
        matches = self._files.globStatus(self._path) or []
        paths = [
            match.getPath().toString()
            for match in matches
            if match.getLen() == 0 and match.isFile()
        ]
        return [
            StoragePath(self._spark, path)._path.toUri().toString() for path in paths
        ]

    def size(self) -> int:
        return self._files.getFileStatus(self._path).getLen()

    def modified_at(self) -> float:
        """Return the modification time in seconds since the epoch."""
        return self._files.getFileStatus(self._path).getModificationTime() / 1000

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str, overwrite: bool = False) -> None:
        stream = self._files.create(self._path, overwrite)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, target: StoragePath) -> None:
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")

    def remove(self) -> None:
        """Delete the path recursively. Use only on files and folders that the running job created."""
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Delete the path on process exit. Use only on files and folders that the running job created."""
        self._files.deleteOnExit(self._path)


def get_compression_options(
    spark: SparkSession, file_format: str = "parquet"
) -> dict[str, str]:
    """Return write options that reduce file size: Zstandard for Parquet, unless the session sets a codec."""
    use_zstd = (
        file_format == "parquet"
        and spark.conf.get("spark.sql.parquet.compression.codec", None) is None
    )
    return {"compression": "zstd"} if use_zstd else {}


def create_append_writer(df: DataFrame) -> DataFrameWriter:
    """Create a writer that can safely append to a folder after an earlier write was killed.

    The output committer publishes every completed task that it finds under the job's attempt ID,
    which defaults to 0. A random ID prevents this write from committing a failed job's orphaned output.
    """
    return df.write.mode("append").option(
        "mapreduce.job.application.attempt.id", secrets.randbits(31)
    )
