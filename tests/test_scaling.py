"""Tests that memory use, shuffle volume and task counts stay bounded as tables grow. All data is synthetic."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest
from kerbline.analytics.occupancy import (
    build_occupancy_spans,
    hourly_occupancy,
    street_rollup,
)
from kerbline.dataset import Dataset
from kerbline.learning.rhythms import daily_profiles
from kerbline.model.events import history_timeline, occupancy_history, state_at
from kerbline.model.inventory import enrich_events
from kerbline.quality.batches import audit_batches
from kerbline.quality.inventory import find_unmatched_ids
from kerbline.reports import REPORTS
from kerbline.sources.raw_events import read_raw_events
from kerbline.sources.scratch import materialize
from kerbline.sources.tables import read_table
from kerbline.streaming.activity import read_block_reports, stream_block_reports
from kerbline.streaming.long_stays import stream_stay_alerts
from tests.comparison import collect_rows
from tests.raw_files import event, write_file
from tests.sessions import changed_settings
from tests.workloads import (
    get_max_avg_rows_scanned_per_task,
    get_query_plan,
    sum_shuffle_write_bytes,
    count_shuffle_write_rows,
    written_plans,
)

NINE_AM = "2025-03-04T09:00:00"


@pytest.fixture
def large_city(spark, tmp_path, as_if_large):
    """Yield a small dataset with a partition size low enough that its sensor reports need more tasks than cores."""
    spark.range(4_000, numPartitions=1).selectExpr(
        "concat('S', id % 200) AS spaceid",
        "if(id % 3 = 0, 'VACANT', 'OCCUPIED') AS occupancystate",
        "string(timestamp_seconds(1741000000 + 300 * id)) AS eventtime",
        "timestamp_seconds(1741003600 + 3600 * (id div 12)) AS landed_at",
    ).write.parquet(f"{tmp_path}/sensor_events.parquet")
    spark.range(198, numPartitions=1).selectExpr(
        "concat('S', id) AS spaceid",
        "concat(id div 6, ' MAIN ST') AS blockface",
        "named_struct('latitude', '34.05', 'longitude', '-118.25') AS latlng",
    ).write.parquet(f"{tmp_path}/meter_inventory.parquet")
    with changed_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k"}
    ):
        yield Dataset(spark, str(tmp_path))


def max_fixed_shuffle_partitions(plan: str, key: str) -> int:
    """Return the largest partition count among shuffles on ``key`` that AQE will not coalesce, or 0 if none."""
    return max(
        map(
            int,
            re.findall(
                rf"hashpartitioning\({key}#.*, (\d+)\), REPARTITION_BY_NUM", plan
            ),
        ),
        default=0,
    )


def write_polls(folder: str, count: int) -> None:
    for i in range(count):
        write_file(
            folder,
            f"batch=20250304_100000/{i}.json",
            [event(f"S{i}", "VACANT", NINE_AM)],
        )


def test_small_files_are_packed_into_fewer_partitions(spark, lake):
    write_polls(
        lake.raw_events, num_files := 20 * spark.sparkContext.defaultParallelism
    )
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": "512k"}):
        raw_df = read_raw_events(spark, lake.raw_events)
        assert (
            raw_df.rdd.getNumPartitions() <= num_files // 4
            and raw_df.count() == num_files
        )


def test_enrichment_partitions_scale_with_input(large_city):
    enriched_df = enrich_events(large_city.reports(), large_city.inventory())
    assert max_fixed_shuffle_partitions(get_query_plan(enriched_df), "spaceid") > 16
    assert collect_rows(enriched_df.selectExpr("count(*)", "count(blockface)")) == [
        (4_000, 3_960)
    ]


def test_timeline_sort_partitions_scale_with_input(spark, large_city):
    assert (
        max_fixed_shuffle_partitions(
            get_query_plan(
                REPORTS["served_vacancy_accuracy"](spark, large_city.folder)
            ),
            "spaceid",
        )
        > 16
    )


def test_find_unmatched_ids_avoids_sort_merge_join_on_events(spark, large_city):
    inventory_df = spark.range(2, 50_000).selectExpr("concat('S', id) AS spaceid")
    with changed_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}
    ), written_plans() as plans:
        unmatched_df = find_unmatched_ids(
            large_city.table("sensor_events"), inventory_df
        )
        assert collect_rows(unmatched_df.select("spaceid", "events")) == [
            ("S0", 20),
            ("S1", 20),
        ]
    (events_plan,) = [plan for plan in plans if "eventtime" in plan]
    assert "SortMergeJoin" not in events_plan


def read_event_stream(data: Dataset):
    schema = data.table("sensor_events").schema
    return data.spark.readStream.schema(schema).parquet(
        f"{data.folder}/sensor_events.parquet"
    )


def test_micro_batch_deduplication_partitions_scale_with_input(spark, large_city, lake):
    table = lake.table("activity")
    checkpoint = lake.checkpoint("activity")
    with written_plans() as plans:
        stream_block_reports(
            read_event_stream(large_city), large_city.inventory(), table, checkpoint
        ).awaitTermination()
    assert max_fixed_shuffle_partitions("".join(plans), "event_timestamp") > 16
    assert collect_rows(
        read_block_reports(spark, table).selectExpr(
            "sum(vacant_reports + occupied_reports)"
        )
    ) == [(4_000,)]


def test_audit_partitions_scale_with_input(spark, large_city):
    audit_df = REPORTS["landed_batch_audit"](spark, large_city.folder)
    assert max_fixed_shuffle_partitions(get_query_plan(audit_df), "spaceid") > 16
    assert collect_rows(audit_df.selectExpr("sum(new_keys)")) == [(4_000,)]


def test_spans_are_joined_without_salting_and_rebalanced_before_hourly_explode(
    spark, large_city
):
    plan = get_query_plan(REPORTS["hourly_block_occupancy"](spark, large_city.folder))
    assert "_salt" not in plan and re.search(
        r"Generate explode\(sequence.*REBALANCE", plan, re.DOTALL
    )


def test_stay_replay_avoids_redundant_semi_join_on_log(spark, large_city, lake):
    with changed_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64m"}
    ), written_plans() as plans:
        stream_stay_alerts(
            read_event_stream(large_city), lake.table("stays"), lake.checkpoint("stays")
        ).awaitTermination()
    replay_plans = [plan for plan in plans if "was_taken" in plan]
    assert replay_plans and not any("LeftSemi" in plan for plan in replay_plans)


def test_state_at_filters_out_unprobed_spaces_before_shuffle(spark, large_city):
    probes_df = spark.range(20_000).selectExpr(
        "concat('S', id % 2) AS spaceid", "timestamp_seconds(1741000300 + id) AS at"
    )
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        states_df = state_at(probes_df, large_city.reports(), "at")
        assert "_last_probe" in get_query_plan(states_df)
        counts = collect_rows(states_df.groupBy("spaceid", "occupancystate").count())
    assert counts == [("S0", "VACANT", 10_000), ("S1", "OCCUPIED", 10_000)]


def make_sequential_events(spark, start: int, end: int):
    """Generate one event per second, all within the same week."""
    timestamp_expr = "timestamp_seconds(1741219200 + id) AS event_timestamp"
    return spark.range(start, end).selectExpr(
        "concat('S', id % 200) AS spaceid", "'VACANT' AS occupancystate", timestamp_expr
    )


@pytest.fixture
def long_splits(spark):
    """Return a session that writes 2,000-row files and would read them all as a single input partition."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "32k")
    for name, value in {
        "maxRecordsPerFile": "2000",
        "minPartitionNum": "1",
        "maxPartitionBytes": "1g",
    }.items():
        session.conf.set(f"spark.sql.files.{name}", value)
    return session


@pytest.mark.parametrize("distinct_times", [20_000, 1])
def test_audit_shuffles_hot_sensor_once_and_pre_aggregates_duplicates(
    long_splits, distinct_times
):
    long_splits.conf.set("spark.sql.autoBroadcastJoinThreshold", "2k")
    reports_df = long_splits.range(20_000).selectExpr(
        "'S' AS spaceid",
        f"string(timestamp_seconds(id % {distinct_times})) AS eventtime",
        "timestamp_seconds(30000) AS landed_at",
    )
    raw_df, rows = materialize(reports_df), []
    shuffle_rows = count_shuffle_write_rows(
        long_splits,
        lambda: rows.extend(collect_rows(audit_batches(raw_df).drop("landed_at"))),
    )
    assert rows == [(20_000, distinct_times, 0, 20_000 - distinct_times, 0, 0)]
    assert shuffle_rows < distinct_times + 5_000


def test_audit_parallelizes_scan_of_large_input_split(spark, large_city):
    raw_df = large_city.table("sensor_events")
    rows = []
    with changed_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "256"}
    ):
        assert (
            get_max_avg_rows_scanned_per_task(
                spark, lambda: rows.extend(audit_batches(raw_df).collect())
            )
            <= 1_000
        )
    assert (
        sum(row.raw_rows for row in rows) == sum(row.new_keys for row in rows) == 4_000
    )


@pytest.fixture
def quiet_city(spark, tmp_path, as_if_large):
    """Return a dataset of 20 single-space blocks occupied on alternate days over 70 days (33,600 block-hours)."""
    spark.range(20 * 71, numPartitions=1).selectExpr(
        "concat('S', id % 20) AS spaceid",
        "if(id div 20 % 2 = 0, 'VACANT', 'OCCUPIED') AS occupancystate",
        "string(date_add('2025-03-03', int(id div 20))) AS eventtime",
        "timestamp_seconds(1750000000) AS landed_at",
    ).write.parquet(f"{tmp_path}/sensor_events.parquet")
    spark.range(20, numPartitions=1).selectExpr(
        "concat('S', id) AS spaceid", "concat(id, ' MAIN ST') AS blockface"
    ).write.parquet(f"{tmp_path}/meter_inventory.parquet")
    return Dataset(spark, str(tmp_path))


def run_report(name: str, data: Dataset) -> tuple[list, int]:
    """Run a report and return its rows and the number of rows shuffled."""
    rows = []
    return rows, count_shuffle_write_rows(
        data.spark,
        lambda: rows.extend(REPORTS[name](data.spark, data.folder).collect()),
    )


def test_weekly_profile_does_not_shuffle_hourly_rows(quiet_city):
    rows, shuffle_rows = run_report("weekly_vacancy_profile", quiet_city)
    assert [row[3:] for row in rows] == [(10, 0.5, 0.0)] * (
        20 * 168
    ) and shuffle_rows < 15_000


def test_hourly_occupancy_combines_hot_sensors_and_large_blocks_with_other_spans(
    spark, as_if_large
):
    def make_events(count: int, spaceid_expr: str, seconds_expr: str, state: str):
        timestamp_expr = f"timestamp_seconds({seconds_expr}) AS event_timestamp"
        return spark.range(count).selectExpr(
            f"{spaceid_expr} AS spaceid", f"'{state}' AS occupancystate", timestamp_expr
        )

    history_df = make_events(
        1_202, "string(id div 2)", "id % 2 * 3600 - 1800", "VACANT"
    )
    history_df = history_df.union(make_events(5_401, "'601'", "id", "OCCUPIED"))
    inventory_df = spark.range(602).selectExpr(
        "string(id) AS spaceid", "if(id < 600, 'UNKNOWN', 'A') AS blockface"
    )
    hourly_df = hourly_occupancy(
        build_occupancy_spans(history_timeline(history_df), inventory_df)
    )
    rows = hourly_df.selectExpr(
        "blockface", "unix_seconds(hour_start)", "observed_seconds", "occupied_seconds"
    ).collect()
    assert sorted(map(tuple, rows)) == [
        ("A", -3_600, 1_800, 0),
        ("A", 0, 5_400, 3_600),
        ("A", 3_600, 1_800, 1_800),
        ("UNKNOWN", -3_600, 600 * 1_800, 0),
        ("UNKNOWN", 0, 600 * 1_800, 0),
    ]


def test_timeline_parallelizes_scan_of_large_input_split(spark, large_city):
    rows = []
    with changed_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "256"}
    ):
        assert (
            get_max_avg_rows_scanned_per_task(
                spark, lambda: rows.extend(large_city.timeline().rows.collect())
            )
            <= 1_000
        )
    assert len(rows) == len(set(rows)) == 4_000


def test_street_rollup_does_not_shuffle_hourly_rows(quiet_city):
    rows, shuffle_rows = run_report("street_occupancy_rollup", quiet_city)
    assert [row[3:] for row in rows if row.level == "total"] == [
        (20, 33_600, 0.5)
    ] and shuffle_rows < 15_000


def test_daily_profiles_do_not_shuffle_hourly_rows(quiet_city):
    rows, shuffle_rows = run_report("cluster_block_profiles", quiet_city)
    assert [row.mean_rate for row in rows] == [0.5] * 20 and shuffle_rows < 15_000


def test_street_rollup_counts_blocks_without_shuffling_daily_rows(spark):
    hourly_df = spark.range(200 * 20).selectExpr(
        "concat(id % 200, if(id % 200 < 50, ' Oak St', ' MAIN ST')) AS blockface",
        "timestamp_seconds(86400 * (id div 200 + id % 2 * 10)) AS hour_start",
        "3600D AS observed_seconds",
        "900D AS occupied_seconds",
    )
    partitioned_df = hourly_df.repartition("blockface")
    rows = []
    rollup_df = street_rollup(partitioned_df).selectExpr(
        "street", "unix_date(day)", "blockfaces", "observed_hours"
    )
    shuffle_rows = count_shuffle_write_rows(
        spark, lambda: rows.extend(collect_rows(rollup_df))
    )
    expected = []
    for street, num_blocks in [("MAIN ST", 150), ("OAK ST", 50), (None, 200)]:
        daily_counts = (
            [num_blocks // 2] * 10 + [num_blocks] * 10 + [num_blocks // 2] * 10
        )
        expected += [
            (street, day, count, count) for day, count in enumerate(daily_counts)
        ]
        expected.append((street, None, num_blocks, 20 * num_blocks))
    assert rows == expected
    assert shuffle_rows < 200 * 20 + 1_000


def test_daily_profiles_limit_shuffle_bytes_per_span(spark):
    def build_boundary_expr(index_expr: str) -> str:
        """Return the SQL for a span boundary, with an arrival in the first half of every hour.

        Stay lengths vary but average 15 minutes over two days.
        """
        hour = f"(({index_expr}) div 2)"
        stay_seconds = f"900 + pmod(hash({hour} % 24, {hour} div 48), 900) * ({hour} div 24 % 2 * 2 - 1)"
        return f"timestamp_seconds(1740960000 + 3600 * {hour} + pmod(hash({hour}), 1800) + ({index_expr}) % 2 * ({stay_seconds}))"

    spans_df = spark.range(num_spans := 20 * 2_400).selectExpr(
        "concat(id div 2400, ' MAIN ST') AS blockface",
        f"{build_boundary_expr('id')} AS held_from",
        f"{build_boundary_expr('id + 1')} AS held_until",
        "id % 2 = 0 AS occupied",
        "false AS crowded",
    )
    rows = []
    shuffle_bytes = sum_shuffle_write_bytes(
        spark, lambda: rows.extend(daily_profiles(hourly_occupancy(spans_df)).collect())
    )
    assert [row.profile[1:] for row in rows] == [[0.25] * 23] * 20
    assert shuffle_bytes < 13 * num_spans
