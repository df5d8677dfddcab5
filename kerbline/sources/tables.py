"""Read, replace and insert-only merge for file-based catalog tables, in Parquet or any other Spark format.

Each table is an external table over the current version of ``<database location>/<table name>``. The
files are the source of truth, so a job can rediscover its tables even with Spark's in-memory catalog.
Each table supports one writer at a time. Tables created by other tools, in any format, can be
read and merged into, but are never replaced.

Event tables are partitioned by week. Reports arrive up to a month late, so every load touches every
recent partition: daily partitions would prune no better and would create seven times as many small files.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.columns import ColumnOrName
from kerbline.functions.text import sql_literal
from kerbline.functions.times import WEEK, period_number
from kerbline.operators.sizes import fits_broadcast
from kerbline.operators.unseen import possible_matches, unseen_in_bulk, unseen_rows
from kerbline.sources.storage import (
    StoragePath,
    create_append_writer,
    get_compression_options,
)
from kerbline.sources.versions import Version, current_version, write_version

WEEK_PARTITION = "partition_week"

# Week numbers since the epoch. None represents rows with a null timestamp.
Weeks = list[int | None]

_LAYOUT_PROPERTY = "kerbline.columns"
_VIEWS_FOLDER = "_views"

# Each task writes one file for every week that is not rebalanced.
_MAX_WEEKS_IN_PLACE = 26


def open_database(spark: SparkSession, location: str, name: str | None = None) -> str:
    """Register the database at ``location`` with all its tables and persistent views, and return its name.

    If ``name`` is omitted, it is derived from the location.
    """
    root = StoragePath(spark, location)
    name = name or f"parking_{hashlib.sha256(str(root).encode()).hexdigest()[:12]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {sql_literal(str(root))}")
    registered_root = StoragePath(spark, spark.catalog.getDatabase(name).locationUri)
    if str(registered_root) != str(root):
        raise ValueError(f"database {name} already exists at {registered_root}")
    for table in filter(str.isidentifier, root.names()):
        if version := table_version(spark, f"{name}.{table}"):
            _register(spark, f"{name}.{table}", version)
    for view in (root / _VIEWS_FOLDER).names():
        if version := current_version(spark, f"{root}/{_VIEWS_FOLDER}/{view}"):
            _register_view(spark, name, **version.manifest)
    return name


def create_persistent_view(spark: SparkSession, view: str, table: str) -> None:
    """Create or replace a view over a whole table. :func:`open_database` restores it in later processes."""
    (table_database, table_name), (view_database, view_name) = _split_table_name(
        spark, table
    ), _split_table_name(spark, view)
    definition = {
        "table": table_name,
        "view": view_name,
        "database": None if view_database == table_database else view_database,
    }
    _register_view(spark, table_database, **definition)
    location = f"{spark.catalog.getDatabase(table_database).locationUri}/{_VIEWS_FOLDER}/{view_name}@{definition['database'] or ''}"
    write_version(
        spark,
        location,
        lambda folder: StoragePath(spark, folder).make_folder(),
        **definition,
    )


def table_location(spark: SparkSession, table: str) -> str:
    """Return the folder that contains a table's versions."""
    database, name = _split_table_name(spark, table)
    return f"{spark.catalog.getDatabase(database).locationUri}/{name}"


def table_version(spark: SparkSession, table: str) -> Version | None:
    """Return a table's current data folder and manifest, or None if this module has not written it."""
    return current_version(spark, table_location(spark, table))


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """Read a table or view by name, including data written by other sessions since the last read."""
    if version := table_version(spark, table):
        return _read_files(spark, version).drop(WEEK_PARTITION)
    spark.catalog.refreshTable(table)
    return spark.table(table)


def read_weeks(spark: SparkSession, table: str, weeks: Weeks) -> DataFrame:
    """Read the given weeks of a week-partitioned table, pruning all other partitions."""
    return (
        _read_files(spark, _require_table_version(spark, table))
        .where(_in_weeks(weeks))
        .drop(WEEK_PARTITION)
    )


def list_week_partitions(spark: SparkSession, table: str) -> Weeks:
    """Return a table's sorted week partitions, or an empty list if this module did not partition it."""
    version = table_version(spark, table)
    prefix = f"{WEEK_PARTITION}="
    names = StoragePath(spark, version.path).names() if version else []
    partition_values = [
        name.removeprefix(prefix) for name in names if name.startswith(prefix)
    ]
    weeks = sorted(
        int(value) for value in partition_values if value.removeprefix("-").isdigit()
    )
    return weeks if len(weeks) == len(partition_values) else [*weeks, None]


def get_distinct_weeks(df: DataFrame, time_column: str) -> Weeks:
    """Collect the distinct weeks in ``df``. The result is small: at most 53 per year."""
    return [
        week for (week,) in df.select(_week_number(time_column)).distinct().collect()
    ]


def find_hot_weeks(df: DataFrame, time_column: str) -> Weeks:
    """Return the weeks with a large enough share of ``df`` to fill a file per task. Small inputs have none."""
    if fits_broadcast(df):
        return []
    counts = dict(df.groupBy(_week_number(time_column)).count().collect())
    threshold = sum(counts.values()) / _MAX_WEEKS_IN_PLACE
    return [week for week, count in counts.items() if count >= threshold]


def content_digest(df: DataFrame) -> str:
    """Return a fingerprint of the schema and rows, for comparing DataFrames regardless of row order."""
    # xxhash64 skips nulls, so hash a null indicator along with each value.
    row_hash = F.xxhash64(
        *[part for name in df.columns for part in (df[name].isNull(), df[name])]
    )
    row_count, hash_sum = df.agg(
        F.count("*"), F.sum(row_hash.cast("decimal(20, 0)"))
    ).first()
    return f"{df.schema.simpleString()} {row_count} {hash_sum}"


def replace_table(
    df: DataFrame,
    table: str,
    by_week_of: str | None = None,
    rebalance: bool = True,
    sort_by: Sequence[str] = (),
    file_format: str | None = None,
    verify: bool = False,
    in_place: Weeks | None = None,
    **extra_metadata: Any,
) -> None:
    """Create or fully replace a table. ``df`` may read from the table that it replaces.

    ``by_week_of`` names the timestamp column used for weekly partitioning. ``rebalance`` can be disabled
    if each task already holds only a few weeks. ``sort_by`` range-partitions and sorts the data, so that
    filters on those columns skip most files. ``file_format`` defaults to the table's current format.
    With ``verify``, the new version is committed only if the written data matches ``df``.
    The weeks in ``in_place`` are not rebalanced. ``extra_metadata`` is stored in the manifest.
    """
    spark = df.sparkSession
    _registered_layout(spark, table)
    output_df, partition_columns = _arrange_for_write(
        df, by_week_of, rebalance, sort_by, in_place
    )
    manifest = extra_metadata | {
        "columns": ", ".join(f"`{name}` {data_type}" for name, data_type in df.dtypes),
        "by_week_of": by_week_of,
        "file_format": (
            file_format or get_file_format(table_version(spark, table))
        ).lower(),
    }

    def write_files(folder: str) -> None:
        options = get_compression_options(spark, manifest["file_format"])
        output_df.write.save(
            folder, manifest["file_format"], partitionBy=partition_columns, **options
        )
        if partition_columns and not any(
            name.startswith(WEEK_PARTITION)
            for name in StoragePath(spark, folder).names()
        ):
            # An empty partitioned write produces no file from which other tools could infer the schema.
            df.limit(0).write.save(
                f"{folder}/{WEEK_PARTITION}=0", manifest["file_format"]
            )
        if verify:
            written_df = _read_files(spark, Version(folder, manifest)).drop(
                WEEK_PARTITION
            )
            if content_digest(written_df) != content_digest(df):
                raise OSError(
                    f"the copy of {table} at {folder} differs from its source, which stays in place"
                )

    _register(
        spark,
        table,
        write_version(spark, table_location(spark, table), write_files, **manifest),
    )


def get_file_format(version: Version | None) -> str:
    return (version.manifest if version else {}).get("file_format", "parquet")


def compact_table(spark: SparkSession, table: str, sort_by: Sequence[str] = ()) -> None:
    """Compact the small files left by appends into evenly sized files without changing the data."""
    manifest = _require_table_version(spark, table).manifest
    df = read_table(spark, table)
    replace_table(
        df if manifest["by_week_of"] else df.hint("rebalance"),
        table,
        sort_by=sort_by,
        **manifest,
    )


def migrate_tables(
    spark: SparkSession, tables: Sequence[str], file_format: str
) -> None:
    """Migrate tables to another format under the same names, file by file and without a shuffle.

    Each copy is verified against its source before it is committed. Later merges and replacements keep the
    new format. Rerunning after an interruption migrates only the remaining tables.
    """
    for table in tables:
        version = _require_table_version(spark, table)
        if get_file_format(version) == file_format.lower():
            _register(spark, table, version)
        else:
            manifest = version.manifest | {"file_format": file_format}
            replace_table(
                read_table(spark, table),
                table,
                rebalance=False,
                verify=True,
                **manifest,
            )


def append_rows(
    df: DataFrame,
    table: str,
    by_week_of: str | None = None,
    in_place: Weeks | None = None,
) -> None:
    """Append to a table, creating it with ``by_week_of`` partitioning if it does not exist.

    The weeks in ``in_place`` are written without a shuffle, at the cost of reading ``df`` twice.
    """
    spark = df.sparkSession
    if version := table_version(spark, table):
        output_df, partition_columns = _arrange_for_write(
            df, version.manifest["by_week_of"], in_place=in_place
        )
        options = get_compression_options(spark, get_file_format(version))
        create_append_writer(output_df).save(
            version.path,
            get_file_format(version),
            partitionBy=partition_columns,
            **options,
        )
        _register(spark, table, version)
    elif spark.catalog.tableExists(table):
        df.select(*spark.table(table).columns).write.insertInto(table)
    else:
        replace_table(df, table, by_week_of, in_place=in_place)


def append_once(df: DataFrame, table: str, folder_name: str) -> None:
    """Atomically append ``df`` to an unpartitioned table under ``folder_name``. Do nothing if that folder exists."""
    spark = df.sparkSession
    if not table_version(spark, table):
        replace_table(df.limit(0), table)
    version = _require_table_version(spark, table)
    folder, staging_folder = (
        StoragePath(spark, f"{version.path}/{part}")
        for part in (folder_name, f"_{folder_name}-{uuid.uuid4().hex}")
    )
    if not folder.exists():
        df.write.save(str(staging_folder), get_file_format(version))
        staging_folder.rename(folder)
        _register(spark, table, version)


def insert_missing(
    df: DataFrame, table: str, keys: Sequence[str], by_week_of: str | None = None
) -> None:
    """Insert-only merge: append the rows whose key is not in the table, using null-safe equality.

    ``df`` must be unique on ``keys``. Existing rows are never updated, so the merge is idempotent:
    rerunning it, even after a partial write, adds only the rows that are still missing.
    """
    append_rows(find_missing_rows(df, table, keys), table, by_week_of)


def find_missing_rows(
    df: DataFrame, table: str, keys: Sequence[str], among: Column | None = None
) -> DataFrame:
    """Return the rows that :func:`insert_missing` would add. ``df`` is read more than once if the table exists.

    If a large table is partitioned on a key column, only the weeks present in ``df`` are read, and only
    candidate matches are shuffled. ``among`` filters the existing rows before the comparison.
    """
    spark = df.sparkSession
    version = table_version(spark, table)
    if version is None:
        return (
            unseen_rows(df, read_table(spark, table), keys)
            if spark.catalog.tableExists(table)
            else df
        )
    existing_df = _read_files(spark, version)
    time_column = version.manifest["by_week_of"]
    existing_df = existing_df if among is None else existing_df.where(among)
    if time_column in keys:
        existing_df = existing_df.where(_in_weeks(get_distinct_weeks(df, time_column)))
    if time_column not in keys or fits_broadcast(existing_df):
        return unseen_rows(df, existing_df, keys)
    if fits_broadcast(df):
        return unseen_rows(
            df, possible_matches(existing_df, df, keys, time_column), keys
        )
    return unseen_in_bulk(df, existing_df, keys, time_column)


def _split_table_name(spark: SparkSession, table: str) -> tuple[str, str]:
    database, _, name = table.lower().rpartition(".")
    return database or spark.catalog.currentDatabase(), name


def _require_table_version(spark: SparkSession, table: str) -> Version:
    version = table_version(spark, table)
    if version is None:
        raise FileNotFoundError(f"table {table} has not been written yet")
    return version


def _week_number(timestamp: ColumnOrName) -> Column:
    return period_number(timestamp, WEEK).cast("int")


def _in_weeks(weeks: Weeks) -> Column:
    predicate = F.col(WEEK_PARTITION).isin([week for week in weeks if week is not None])
    return predicate | F.col(WEEK_PARTITION).isNull() if None in weeks else predicate


def _arrange_for_write(
    df: DataFrame,
    by_week_of: str | None,
    rebalance: bool = True,
    sort_by: Sequence[str] = (),
    in_place: Weeks | None = None,
) -> tuple[DataFrame, list[str]]:
    """Repartition ``df`` for evenly sized files. Rebalancing coalesces small weeks and splits large ones."""
    partition_columns = [WEEK_PARTITION] if by_week_of else []
    if by_week_of:
        df = df.withColumn(WEEK_PARTITION, _week_number(by_week_of))
    if sort_by:
        # The row hash acts as a salt, so a hot key can be split across range partitions.
        repartitioned_df = df.repartitionByRange(
            *partition_columns, *sort_by, F.xxhash64(*df.columns)
        )
        df = repartitioned_df.sortWithinPartitions(*partition_columns, *sort_by)
    elif by_week_of and rebalance and in_place:
        skip_rebalance = _in_weeks(in_place).eqNullSafe(True)
        df = df.where(skip_rebalance).unionByName(
            df.where(~skip_rebalance).hint("rebalance", WEEK_PARTITION)
        )
    elif by_week_of and rebalance:
        df = df.hint("rebalance", WEEK_PARTITION)
    return df, partition_columns


def _read_files(spark: SparkSession, version: Version) -> DataFrame:
    partition_ddl = f", {WEEK_PARTITION} INT" if version.manifest["by_week_of"] else ""
    schema = version.manifest["columns"] + partition_ddl
    return spark.read.load(
        version.path,
        get_file_format(version),
        schema,
        recursiveFileLookup=not partition_ddl,
    )


def _registered_layout(spark: SparkSession, table: str) -> str | None:
    """Return a table's registered schema and format, if any. Raise ValueError if another tool created the table."""
    if not spark.catalog.tableExists(table):
        return None
    properties = dict(spark.sql(f"SHOW TBLPROPERTIES {table}").collect())
    if _LAYOUT_PROPERTY not in properties:
        raise ValueError(f"{table} already exists and was not created by this library")
    return properties[_LAYOUT_PROPERTY]


def _register(spark: SparkSession, table: str, version: Version) -> None:
    """Point the catalog entry at a version. The table is external, so dropping it does not delete any files."""
    layout = f"({version.manifest['columns']}) USING {get_file_format(version)}"
    location = sql_literal(version.path)
    current_layout = _registered_layout(spark, table)
    if current_layout == layout:
        spark.sql(f"ALTER TABLE {table} SET LOCATION {location}")
        return
    if current_layout is not None:
        spark.sql(f"DROP TABLE {table}")
    spark.sql(
        f"CREATE TABLE {table} {layout} OPTIONS (recursiveFileLookup true) LOCATION {location} "
        f"TBLPROPERTIES ('{_LAYOUT_PROPERTY}' = {sql_literal(layout)})"
    )


def _register_view(
    spark: SparkSession,
    table_database: str,
    table: str,
    view: str,
    database: str | None,
) -> None:
    """Register a view. If ``database`` is None, use the table's database, whatever name it was opened under."""
    columns = ", ".join(
        f"`{name}`" for name in spark.table(f"{table_database}.{table}").columns
    )
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database or table_database}")
    spark.sql(
        f"CREATE OR REPLACE VIEW {database or table_database}.{view} AS SELECT {columns} FROM {table_database}.{table}"
    )
