"""Write feed responses to the landing zone as raw JSON. A failed fetch never modifies the landing zone."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, fields
from os.path import commonprefix

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.times import batch_stamp
from kerbline.operators.skew import repartition_for_write
from kerbline.sources.feed import parse_response, was_answered
from kerbline.sources.raw_events import BATCH_PREFIX
from kerbline.sources.scratch import materialize, scratch_scope
from kerbline.sources.snapshots import write_snapshot
from kerbline.sources.storage import StoragePath, create_append_writer

_LANDED_SCHEMA = "value STRING, batch STRING"

# Limit file size because each landed file is read whole.
_POLLS_PER_FILE = 100

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LandingReport:
    """Poll counts: ``sound`` (valid), ``failed`` (no HTTP 200) and ``malformed`` (not a JSON array of objects)."""

    sound: int = 0
    failed: int = 0
    malformed: int = 0


def classify_polls(polls_df: DataFrame) -> DataFrame:
    """Add each poll's ``batch`` timestamp and its ``outcome``: ``sound``, ``failed`` or ``malformed``."""
    outcome = (
        F.when(~was_answered(), "failed")
        .when(parse_response("body").isNull(), "malformed")
        .otherwise("sound")
    )
    return polls_df.withColumns({"batch": batch_stamp("polled_at"), "outcome": outcome})


def land_polls(polls_df: DataFrame, landing_path: str) -> LandingReport:
    """Write each valid response body as one raw line under ``landing_path/batch=<timestamp>/``.

    The write is idempotent: responses already in a batch are skipped and existing files are never
    rewritten, so the job can be rerun after an interruption at any point.
    """
    spark = polls_df.sparkSession
    with scratch_scope():
        # Valid JSON only has line breaks between tokens, so replacing them with spaces is safe.
        json_line = F.replace(
            F.replace("body", F.lit("\r"), F.lit(" ")), F.lit("\n"), F.lit(" ")
        ).alias("value")
        classified_df = materialize(
            classify_polls(polls_df).select(json_line, "batch", "outcome")
        )
        count_exprs = [
            F.count_if(F.col("outcome") == field.name)
            for field in fields(LandingReport)
        ]
        *counts, min_batch, max_batch = classified_df.agg(
            *count_exprs, F.min("batch"), F.max("batch")
        ).first()
        report = LandingReport(*counts)
        if report.failed or report.malformed:
            log.warning(
                "not landed: %d failed and %d malformed polls",
                report.failed,
                report.malformed,
            )
        if report.sound:
            responses_df = classified_df.where(F.col("outcome") == "sound").drop(
                "outcome"
            )
            existing_df = _read_landed_responses(
                spark, landing_path, commonprefix([min_batch, max_batch])
            )
            if existing_df is not None:
                responses_df = responses_df.exceptAll(
                    existing_df.where(F.col("batch").between(min_batch, max_batch))
                )
            writer = create_append_writer(
                repartition_for_write(responses_df, ["batch"])
            ).option("maxRecordsPerFile", _POLLS_PER_FILE)
            writer.partitionBy("batch").text(landing_path)
    return report


def read_landed_polls(spark: SparkSession, landing_path: str) -> DataFrame:
    """Return one row per landed JSON object, with its ``batch`` and its three fields as raw strings."""
    responses_df = _read_landed_responses(spark, landing_path)
    if responses_df is None:
        responses_df = spark.createDataFrame([], _LANDED_SCHEMA)
    return responses_df.select("batch", F.inline(parse_response("value")))


def land_inventory(fetch: Callable[[], DataFrame], snapshot_path: str) -> bool:
    """Replace the snapshot with the register returned by ``fetch``, and return whether it succeeded.

    The last good snapshot is preserved whether the fetch fails immediately or while its rows are being read.
    """
    try:
        write_snapshot(fetch(), snapshot_path)
    except Exception as error:
        log.error(
            "inventory fetch failed, keeping the snapshot at %s: %s",
            snapshot_path,
            error,
        )
        return False
    return True


def _read_landed_responses(
    spark: SparkSession, landing_path: str, timestamp_prefix: str = ""
) -> DataFrame | None:
    """Read lines from batches whose timestamp starts with ``timestamp_prefix``, or return None if none match."""
    batch_glob = f"{landing_path}/{BATCH_PREFIX}{timestamp_prefix}*"
    if not StoragePath(spark, batch_glob).matches_anything():
        return None
    return (
        spark.read.schema(_LANDED_SCHEMA)
        .option("basePath", landing_path)
        .text(batch_glob)
    )
