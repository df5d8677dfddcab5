"""Compare streaming output with batch results across query restarts and micro-batch replays."""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable
from datetime import date, datetime, timedelta
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbline import schemas
from kerbline.analytics.stays import sessionize_stays
from kerbline.assistant.replies import parse_replies
from kerbline.dataset import Dataset
from kerbline.model.events import is_timed
from kerbline.search.geocoding import select_best_candidates
from kerbline.search.near import answer_requests, resolve_requests
from kerbline.search.spots import current_spots
from kerbline.sources.tables import append_once, read_table
from kerbline.streaming import (
    activity,
    long_stays,
    reply_health,
    requests,
    silences,
    state,
)
from kerbline.streaming.jobs import STREAM_JOBS, RejectLogger, StreamSettings
from kerbline.streaming.live_table import LiveTable, LiveTotals
from tests.comparison import sort_rows, collect_rows, utc
from tests.raw_files import event, spoil_weeks, write_file

BATCH_BOUNDARIES = [
    utc("2000-01-01"),
    utc("2025-03-06T05:00"),
    utc("2025-03-11"),
    utc("2100-01-01"),
]


@pytest.fixture
def data(spark, untidy_city) -> Dataset:
    return Dataset(spark, untidy_city)


def in_landing_order(raw: DataFrame) -> list[DataFrame]:
    return [
        raw.where((F.col("landed_at") >= start) & (F.col("landed_at") < end))
        for start, end in pairwise(BATCH_BOUNDARIES)
    ]


def in_any_order(rows: DataFrame) -> list[DataFrame]:
    return [
        rows.where(F.pmod(F.xxhash64(*rows.columns), 2) == bucket)
        for bucket in range(2)
    ]


def delete_last_commit(checkpoint: str) -> None:
    """Delete the latest commit log entry to simulate a crash between a micro-batch's write and its commit."""
    commits_dir = Path(checkpoint) / "commits"
    last_batch_id = max(
        (path.name for path in commits_dir.iterdir() if path.name.isdigit()), key=int
    )
    (commits_dir / last_batch_id).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture
def deliver(spark, lake) -> Callable[..., str]:
    """Run a job once per input batch, optionally simulating a crash after the second, and return its table name."""
    input_dir = f"{lake.root}/inbox"
    table = lake.table("result")
    checkpoint = lake.checkpoint("job")

    def run_stream(
        job: Callable[..., StreamingQuery],
        batches: list[DataFrame],
        *static_dfs: DataFrame,
        crash=True,
    ) -> str:
        for batch_index, batch_df in enumerate(batches):
            batch_df.write.mode("append").parquet(input_dir)
            stream_df = spark.readStream.schema(batch_df.schema).parquet(input_dir)
            job(stream_df, *static_dfs, table, checkpoint).awaitTermination()
            if crash and batch_index == 1:
                delete_last_commit(checkpoint)
                job(stream_df, *static_dfs, table, checkpoint).awaitTermination()
        return table

    return run_stream


def test_space_states_do_not_depend_on_arrival_order(spark, data, deliver):
    raw_df = data.table("sensor_events")
    table = deliver(state.stream_space_states, in_any_order(raw_df))
    expected_df = data.current_state().join(
        raw_df.groupBy("spaceid").agg(F.max("landed_at")), "spaceid"
    )
    assert collect_rows(state.read_space_states(spark, table)) == collect_rows(
        expected_df
    )


def test_block_activity_counts_each_report_once(spark, data, deliver, foreign_zone):
    table = deliver(
        activity.stream_block_reports,
        in_any_order(data.table("sensor_events")),
        data.inventory(),
    )
    blockface_by_space = dict(collect_rows(data.inventory(), "spaceid", "blockface"))
    reports = set(
        collect_rows(
            data.reports().where(is_timed()),
            "spaceid",
            "event_timestamp",
            "occupancystate",
        )
    )
    counts = Counter(
        (
            blockface_by_space.get(spaceid) or "Unknown Location",
            event_time.replace(minute=0, second=0, microsecond=0),
            occupancy,
        )
        for spaceid, event_time, occupancy in reports
    )
    block_hours = {
        (address, hour)
        for address, hour, occupancy in counts
        if occupancy in ("VACANT", "OCCUPIED")
    }
    expected = [
        (*key, counts[*key, "VACANT"], counts[*key, "OCCUPIED"]) for key in block_hours
    ]
    assert collect_rows(activity.read_block_reports(spark, table)) == sort_rows(
        expected
    )


@pytest.mark.parametrize("split", [in_landing_order, in_any_order])
def test_long_stay_alerts_match_batch_results(spark, data, deliver, as_if_large, split):
    raw_df = data.table("sensor_events")
    table = deliver(long_stays.stream_stay_alerts, split(raw_df))
    max_landed_at = max(collect_rows(raw_df, "landed_at"))[0]
    all_stays = collect_rows(
        sessionize_stays(data.timeline()), "spaceid", "started_at", "ended_at"
    )
    expected = [
        stay
        for stay in all_stays
        if (stay[2] or max_landed_at) - stay[1] >= timedelta(days=1)
    ]
    assert collect_rows(long_stays.read_stay_alerts(spark, table)) == expected


def test_late_events_retract_split_and_extend_alerts(spark, deliver):
    def day(offset: float) -> datetime:
        return datetime(2025, 3, 1) + timedelta(days=offset)

    def ingest_and_read_alerts(
        landed_day: float, *events: tuple[str, str, float]
    ) -> list[tuple]:
        rows = [
            (
                spaceid,
                state,
                day(event_day).isoformat(),
                utc(day(landed_day).isoformat()),
            )
            for spaceid, state, event_day in events
        ]
        table = deliver(
            long_stays.stream_stay_alerts,
            [spark.createDataFrame(rows, schemas.SENSOR_EVENTS_SCHEMA)],
        )
        return collect_rows(long_stays.read_stay_alerts(spark, table))

    on_time_events = [
        ("gone", "OCCUPIED", 1),
        ("split", "OCCUPIED", 1),
        ("split", "OCCUPIED", 3),
        ("split", "VACANT", 4),
    ]
    on_time_events += [
        ("longer", "OCCUPIED", 3.5),
        ("longer", "VACANT", 4),
        ("soon", "OCCUPIED", 4.5),
    ]
    assert ingest_and_read_alerts(5, *on_time_events) == [
        ("gone", day(1), None),
        ("split", day(1), day(4)),
    ]
    late_events = [
        ("gone", "VACANT", 1.5),
        ("split", None, 2.5),
        ("longer", "OCCUPIED", 2),
        ("soon", "VACANT", 4.5),
    ]
    assert ingest_and_read_alerts(5.5, *late_events) == [
        ("longer", day(2), day(4)),
        ("soon", day(4.5), None),
        ("split", day(1), day(2.5)),
        ("split", day(3), day(4)),
    ]


def test_silences_match_long_gaps_between_ingestion_times(spark, data, deliver):
    raw_df = data.table("sensor_events")
    table = deliver(silences.stream_silences, in_landing_order(raw_df))
    arrivals = collect_rows(raw_df.select("spaceid", "landed_at").distinct())
    max_landed_at = max(landed_at for _, landed_at in arrivals)
    expected = []
    for (spaceid, landed_at), (next_spaceid, next_landed_at) in pairwise(
        [*arrivals, (None, None)]
    ):
        resumed_at = next_landed_at if next_spaceid == spaceid else None
        if spaceid is not None and (
            resumed_at or max_landed_at
        ) - landed_at > timedelta(hours=48):
            expected.append(
                (
                    spaceid,
                    landed_at,
                    resumed_at,
                    ((resumed_at or max_landed_at) - landed_at).total_seconds(),
                )
            )
    assert collect_rows(silences.read_silences(spark, table)) == expected


def test_streamed_answers_match_batch_results(spark, data, deliver):
    requests_df = data.table("address_requests")
    gazetteer_df = data.table("gazetteer")
    current_state_df = data.current_state()
    table = deliver(
        requests.stream_answers,
        in_any_order(requests_df),
        gazetteer_df,
        current_state_df,
        data.inventory(),
    )
    answers_df = requests.read_answers(spark, table)
    resolved_df = resolve_requests(requests_df, select_best_candidates(gazetteer_df))
    expected_df = answer_requests(
        resolved_df, current_spots(current_state_df, data.inventory())
    )
    assert collect_rows(answers_df) == collect_rows(expected_df, *answers_df.columns)


def test_each_reply_is_counted_in_four_sliding_windows(
    spark, data, deliver, foreign_zone
):
    replies_df = data.table("chat_replies")
    table = deliver(reply_health.stream_reply_windows, in_any_order(replies_df))
    counts = Counter()
    for replied_at, valid, spot_count in collect_rows(
        parse_replies(replies_df), "replied_at", "valid", "spot_count"
    ):
        latest_start = replied_at.replace(
            minute=replied_at.minute // 15 * 15, second=0, microsecond=0
        )
        for start in [
            latest_start - timedelta(minutes=15 * offset) for offset in range(4)
        ]:
            counts.update(
                {
                    (start, "replies"): 1,
                    (start, "invalid"): not valid,
                    (start, "empty"): spot_count == 0,
                }
            )
    windows = [
        (start, *[counts[start, metric] for metric in ("replies", "invalid", "empty")])
        for start, _ in counts
    ]
    expected = {(*window, window[2] / window[1]) for window in windows}
    assert collect_rows(reply_health.read_reply_windows(spark, table)) == sort_rows(
        expected
    )


def test_live_table_compaction_preserves_latest_rows(spark, lake):
    table = LiveTable(lake.table("live"), ["key"], compact_every=3)
    changes = [
        [("a", 0), (None, 0)],
        [("a", 1)],
        [("a", None), ("b", 2)],
        [("b", 3)],
        [("b", 3)],
    ]
    for batch_id, rows in zip([0, 1, 2, 3, 3], changes):
        table.upsert(spark.createDataFrame(rows, "key STRING, value INT"), batch_id)
    assert collect_rows(table.read(spark)) == [("a", None), ("b", 3), (None, 0)]
    assert collect_rows(
        table.read_before(3, spark.createDataFrame([("b",)], "key STRING"))
    ) == [("b", 2)]
    assert read_table(spark, table.name).count() == 4


def test_live_totals_add_each_micro_batch_once_across_compaction(spark, lake):
    table = LiveTotals(lake.table("live"), ["key"], compact_every=2)
    for batch_id in [0, 1, 1, 2, 2]:
        table.upsert(
            spark.createDataFrame(
                [("a", 1), (None, 10**batch_id)], "key STRING, n BIGINT"
            ),
            batch_id,
        )
    assert collect_rows(table.read(spark)) == [("a", 3), (None, 111)]


def eventually(condition: Callable[[], bool]) -> bool:
    deadline = time.monotonic() + 120
    while not condition() and time.monotonic() < deadline:
        time.sleep(0.3)
    return condition()


def test_stream_logs_warning_for_skipped_corrupt_input(spark, lake, caplog):
    write_file(lake.raw_events, "poll_20250304_100000.json", "<html>made-up outage")
    spark.streams.addListener(listener := RejectLogger())
    try:
        STREAM_JOBS["space-states"].start(
            spark, StreamSettings(lake, "states")
        ).awaitTermination()
        assert eventually(lambda: "skipped 1 corrupt" in caplog.text)
    finally:
        spark.streams.removeListener(listener)


@pytest.mark.parametrize("log", ["reports", "seen"])
def test_outlier_timestamp_does_not_break_week_partition_pruning(
    spark, data, deliver, log
):
    def run_batch(*days: str) -> str:
        batch_df = spark.createDataFrame(
            [("a", "OCCUPIED", day, utc("2025-06-01")) for day in days],
            schemas.SENSOR_EVENTS_SCHEMA,
        )
        if log == "seen":
            return deliver(activity.stream_block_reports, [batch_df], data.inventory())
        return deliver(long_stays.stream_stay_alerts, [batch_df])

    *earlier_days, latest_day = [
        str(date(2025, 1, 1) + timedelta(weeks=week)) for week in range(20)
    ]
    table = run_batch(*earlier_days, latest_day)
    with spoil_weeks(spark, f"{table}_{log}", *earlier_days):
        run_batch("1970-01-01", latest_day)
    if log == "seen":
        assert (
            collect_rows(activity.read_block_reports(spark, table), "occupied_reports")
            == [(1,)] * 21
        )
    else:
        assert collect_rows(long_stays.read_stay_alerts(spark, table)) == [
            ("a", datetime(1970, 1, 1), None)
        ]


def test_replayed_micro_batch_does_not_duplicate_or_rewrite_rows(spark, lake):
    table = lake.table("answers")
    append_once(spark.range(2), table, "first")
    original_files = set(read_table(spark, table).inputFiles())
    append_once(spark.range(2), table, "first")
    append_once(spark.range(2, 3), table, "second")
    assert collect_rows(spark.table(table)) == [
        (0,),
        (1,),
        (2,),
    ] and original_files < set(read_table(spark, table).inputFiles())
