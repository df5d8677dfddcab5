"""Test reports against hand-calculated results, using small synthetic inputs with boundary values."""

from __future__ import annotations

import json
from collections.abc import Callable
from datetime import UTC, date, datetime, timedelta

import pytest

from kerbline.reports import REPORTS
from tests.comparison import collect_rows
from tests.untidy_city import write_city

FREE, TAKEN = "VACANT", "OCCUPIED"
MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)
NEXT_MONDAY = date(2025, 3, 10)

# Metres in a thousandth of a degree along a meridian or the equator.
METERS_PER_MILLIDEGREE = 111.19508


def naive_time_at(hours: float, seconds: float = 0) -> datetime:
    """Return the naive datetime at the given offset from the start of ``MONDAY``."""
    return datetime(2025, 3, 3) + timedelta(hours=hours, seconds=seconds)


def utc_time_at(hours: float) -> datetime:
    return naive_time_at(hours).replace(tzinfo=UTC)


def make_report(
    spaceid: str | None,
    state: str | None,
    event_hours: float | None,
    landed_hours: float = 500,
    seconds: float = 0,
) -> tuple:
    return (
        spaceid,
        state,
        (
            "junk"
            if event_hours is None
            else naive_time_at(event_hours, seconds).isoformat()
        ),
        utc_time_at(landed_hours),
    )


def make_state_changes(spaceid: str, *changes: tuple[float, str | None]) -> list[tuple]:
    return [make_report(spaceid, state, hours) for hours, state in changes]


def make_meter(
    spaceid: str, blockface: str | None, latitude: object = 0, longitude: object = 0
) -> tuple:
    return spaceid, blockface, {"latitude": str(latitude), "longitude": str(longitude)}


def make_place(name: str, latitude: float, priority: int = 1) -> tuple:
    return f"{name}, Los Angeles, CA", latitude, 0.0, priority


def make_request(
    request_id: int, address: str, hours: float = 0, radius: int | None = None
) -> tuple:
    return request_id, utc_time_at(hours), address, None, None, radius


def make_reply(reply_id: int, text: str | None, question: str | None = None) -> tuple:
    return reply_id, utc_time_at(5), None, question, None, text


@pytest.fixture
def check(spark, tmp_path) -> Callable[..., None]:
    def assert_report_equals(
        report_name: str, expected: list[tuple], **tables: list[tuple]
    ) -> None:
        actual = collect_rows(REPORTS[report_name](spark, write_city(tmp_path, tables)))
        assert actual == [
            tuple(pytest.approx(x) if isinstance(x, float) else x for x in row)
            for row in expected
        ]

    return assert_report_equals


def test_adjacent_full_periods_merge_and_state_expires_after_one_day(check):
    events = make_state_changes(
        "a", (0, TAKEN), (2, None), (10, TAKEN), (34, TAKEN), (90, FREE)
    )
    events += make_state_changes(
        "b", (2, TAKEN), (3, FREE), (12, TAKEN), (13, "UNKNOWN")
    )
    expected = [
        ("1 A ST", naive_time_at(0), naive_time_at(3), 1),
        ("1 A ST", naive_time_at(12), naive_time_at(58), 2),
    ]
    check(
        "block_full_periods",
        expected,
        sensor_events=events,
        meter_inventory=[make_meter(x, "1 A ST") for x in "ab"],
    )


# On the first Monday one block is observed for exactly a day and the other for a second less.
TWO_BLOCKS = {
    "sensor_events": make_state_changes(
        "a", (0, TAKEN), (6, FREE), (24, None), (168, TAKEN), (192, None)
    )
    + [make_report("b", TAKEN, 0), make_report("b", None, 24, seconds=-1)],
    "meter_inventory": [make_meter("a", "1 Elm St"), make_meter("b", "20  ELM ST")],
}


def test_block_ranking_requires_at_least_one_observed_day(check):
    check(
        "busiest_blocks_per_day",
        [(MONDAY, 1, "1 Elm St", 0.25, None), (NEXT_MONDAY, 1, "1 Elm St", 1.0, 0.25)],
        **TWO_BLOCKS,
    )


def test_rollup_divides_sums_instead_of_averaging_rates(check):
    one_second = 1 / 3600
    monday_metrics = (2, 48 - one_second, (30 - one_second) / (48 - one_second))
    total_metrics = (2, 72 - one_second, (54 - one_second) / (72 - one_second))
    expected = [
        ("day", None, MONDAY, *monday_metrics),
        ("day", None, NEXT_MONDAY, 1, 24.0, 1.0),
        ("street", "ELM ST", None, *total_metrics),
        ("street_day", "ELM ST", MONDAY, *monday_metrics),
        ("street_day", "ELM ST", NEXT_MONDAY, 1, 24.0, 1.0),
        ("total", None, None, *total_metrics),
    ]
    check("street_occupancy_rollup", expected, **TWO_BLOCKS)


def test_vacancy_profile_weights_weeks_by_observed_time(check):
    events = make_state_changes(
        "a", (8, FREE), (9, None), (176, TAKEN), (176.25, FREE), (176.5, None)
    )
    expected = [("A", 1, 8, 2, 75 / 90, 0.5)]
    check(
        "weekly_vacancy_profile",
        expected,
        sensor_events=events,
        meter_inventory=[make_meter("a", "A")],
    )


def test_stay_is_attributed_to_its_start_date(check):
    events = make_state_changes(
        "a", (1, TAKEN), (1.5, TAKEN), (2, FREE), (23, TAKEN), (27, None), (30, TAKEN)
    )
    events += make_state_changes("b", (5, TAKEN))
    expected = [("A", MONDAY, 3, 2, 1.5, 9_000.0), ("A", TUESDAY, 1, 1, 1.0, None)]
    check(
        "daily_block_turnover",
        expected,
        sensor_events=events,
        meter_inventory=[make_meter("a", "A"), make_meter("b", "A")],
    )


def test_burst_gap_and_change_count_thresholds_are_inclusive(check):
    def make_flapping_events(
        spaceid: str, count: int, gap_seconds: float
    ) -> list[tuple]:
        return [
            make_report(spaceid, [FREE, None][step % 2], 0, seconds=step * gap_seconds)
            for step in range(count)
        ]

    events = (
        make_flapping_events("a", 11, 60)
        + make_flapping_events("few", 10, 60)
        + make_flapping_events("slow", 11, 60.001)
    )
    check(
        "flapping_sensor_bursts",
        [("a", naive_time_at(0), naive_time_at(0, 600), 11, 10)],
        sensor_events=events,
    )


def test_key_is_late_only_if_event_time_is_strictly_before_previous_batch(check):
    first_batch = [
        make_report("a", FREE, 0.5, 1),
        make_report("a", TAKEN, 0.5, 1),
        make_report(None, FREE, None, 1),
    ]
    second_batch = [
        make_report("a", FREE, 0.5, 2),
        make_report(None, FREE, None, 2),
        make_report("b", FREE, 1, 2),
        make_report("b", FREE, 0.9, 2),
    ]
    check(
        "landed_batch_audit",
        [(naive_time_at(1), 3, 2, 0, 1, 0, 1), (naive_time_at(2), 4, 2, 2, 0, 1, 1)],
        sensor_events=first_batch + second_batch,
    )


def test_outage_counts_recovered_events_in_half_open_interval(check):
    events = [
        make_report("a", FREE, 0, 1.9),
        *(make_report(None, FREE, hours, 4) for hours in (1.99, 2, 2, 3.99, 4)),
    ]
    check(
        "missed_poll_hours",
        [(naive_time_at(2), naive_time_at(4), 2, 2)],
        sensor_events=events,
    )


def test_poll_row_limit_causes_lost_and_duplicate_events(check):
    events = [
        make_report(str(i), FREE, 1 if i < 600 else 0.75, 1) for i in range(1_100)
    ]
    # The 01:00 poll returns 600 new events and 400 duplicates; each later poll returns 1,000 duplicates.
    expected = [
        (15, MONDAY, 1_100, 0, 400 + 91_000, 0, 600),
        (60, MONDAY, 1_100, 100, 22_000, 1, 1_100),
    ]
    check("poll_schedule_losses", expected, sensor_events=events)


def test_served_state_lags_and_future_dated_event_blocks_updates(check):
    events = [
        make_report("a", FREE, 0, 1),
        make_report("a", TAKEN, 2, 4),
        make_report("a", FREE, 6, 7),
        make_report("a", FREE, 1.5, 10),
    ]
    events += [make_report("frozen", FREE, 900, 2), make_report("frozen", TAKEN, 3, 3)]
    expected = [
        ("A", 6 * 3600.0, 2 * 3600.0, 3600.0, 1 / 3),
        ("Unknown Location", 8 * 3600.0, 8 * 3600.0, 0.0, 1.0),
    ]
    check(
        "served_vacancy_accuracy",
        expected,
        sensor_events=events,
        meter_inventory=[make_meter("a", "A")],
    )


def test_reply_parsing_preserves_number_formatting(check):
    body = '{"insightful_response": 1.50, "spots": [{"id": 12345678.0, "rate": 2.50, "lat": 34.05, "lng": "-1"}, 7]}'
    reply_texts = [
        f" {body}\n",
        f"```json\n{body}\n```",
        f"```\n{body}",
        "{}",
        f"```JSON\n{body}\n```",
        f"{body} Bye",
        "[1]",
    ]
    valid_row = (True, "1.50", 2, 34.05, -1.0)
    empty_row = (
        True,
        "I couldn't find any spots matching that description.",
        0,
        None,
        None,
    )
    expected_replies = [
        (reply_id, *row)
        for reply_id, row in enumerate(
            [valid_row] * 3 + [empty_row] + [(False, *[None] * 4)] * 3
        )
    ]
    check(
        "parse_chat_replies",
        expected_replies,
        chat_replies=[
            make_reply(reply_id, text) for reply_id, text in enumerate(reply_texts)
        ],
    )
    expected_markers = [
        (1, 1, "12345678.0", 34.05, -1.0, "2.50", None),
        (1, 2, *[None] * 5),
    ]
    check(
        "reply_spot_markers",
        expected_markers,
        chat_replies=[make_reply(1, body), make_reply(2, body.replace("2.50", "2."))],
    )


def test_poll_parsing_preserves_number_formatting_and_type(check):
    polls = [
        (1, utc_time_at(1), 200, '[{"eventtime": 1741062984.50, "spaceid": 1e999}]')
    ]
    check(
        "land_event_polls",
        [("20250303_010000", "1e999", None, "1741062984.50")],
        feed_polls=polls,
    )
    expected_fields = [
        (name, "number", 1, 1, naive_time_at(1), naive_time_at(1), True)
        for name in ("eventtime", "spaceid")
    ]
    check("infer_feed_schema", expected_fields, feed_polls=polls)


def test_spot_grounding_applies_first_matching_rule(check):
    spots = [{"lat": latitude, "lng": 0} for latitude in (91, 0.0001, 1, 0.00008, 2)]
    check(
        "reply_spot_grounding",
        [
            (1, 1, None, "no_point"),
            (1, 2, None, "no_meter"),
            (1, 3, "later", "no_reading"),
        ]
        + [(1, 4, "free", "vacant"), (1, 5, "taken", "not_vacant")],
        chat_replies=[make_reply(1, json.dumps({"spots": spots}))],
        meter_inventory=[
            make_meter("free", "A"),
            make_meter("later", "A", 1),
            make_meter("taken", "A", 2),
        ],
        sensor_events=[
            make_report("free", FREE, 5),
            make_report("later", FREE, 5, seconds=1),
            make_report("taken", "vacant", 0),
        ],
    )


def test_place_extraction_prefers_longest_then_earliest_match(check):
    questions = [
        "Oak Ave or 1 elm st? 1,200 spots within 10000 m",
        "elm st, oak ave: list three streets",
        "3 free spots",
        None,
    ]
    check(
        "extract_question_arguments",
        [
            (0, "1 ELM ST", "address", 1_200, 10_000),
            (1, "ELM ST", "street", 3, None),
            (2, *[None] * 4),
            (3, *[None] * 4),
        ],
        chat_replies=[
            make_reply(reply_id, None, question)
            for reply_id, question in enumerate(questions)
        ],
        gazetteer=[make_place("1 Elm St", 0)],
        meter_inventory=[make_meter("a", "5 Elm St"), make_meter("a", "7 Oak Ave")],
    )


ONE_CORNER = {
    "gazetteer": [make_place("Corner", 0)],
    "meter_inventory": [make_meter("here", "A"), make_meter("there", "A", 0.001)],
    "sensor_events": make_state_changes("here", (1, FREE), (2, FREE), (3, TAKEN))
    + make_state_changes("there", (2, FREE)),
}


def test_history_search_returns_duplicate_and_stale_spaces(check):
    check(
        "stale_search_answers",
        [(1, 3, 2, 1)],
        address_requests=[make_request(1, "corner"), make_request(2, "?")],
        **ONE_CORNER,
    )


def test_demand_is_met_at_exact_event_time_and_zero_radius(check):
    request_args = [(0.99, None), (1, 0), (3, 111), (3, 112), (2, -1)]
    requests = [
        make_request(request_id, "corner", *args)
        for request_id, args in enumerate(request_args)
    ]
    check(
        "unmet_demand_by_address",
        [("CORNER", 5, 3, 0.6)],
        address_requests=requests,
        **ONE_CORNER,
    )


def test_coordinate_audit_reports_first_failed_check(check):
    meters = [
        make_meter("a", "A"),
        make_meter("b", "A"),
        make_meter("c", "A", 0.002),
        make_meter("d", "A", 0.006),
    ]
    meters += [
        make_meter("e", "A", "N/A"),
        make_meter("f", "A", 91),
        make_meter("g", "B", 5),
        make_meter("h", "B", 6),
    ]
    expected = [
        ("a", "shared_point", None),
        ("b", "shared_point", None),
        ("d", "far_from_block", 5 * METERS_PER_MILLIDEGREE),
    ]
    check(
        "inventory_coordinate_audit",
        [*expected, ("e", "missing", None), ("f", "out_of_range", None)],
        meter_inventory=meters,
    )


def test_snapshot_diff_compares_coordinates_numerically(check):
    check(
        "inventory_snapshot_changes",
        [
            ("both", "both", "A", None, METERS_PER_MILLIDEGREE, 2),
            ("gone", "removed", "A", None, None, 0),
            ("new", "added", None, "B", None, 0),
        ],
        meter_inventory_prior=[
            make_meter("same", None, "1"),
            make_meter("both", "A"),
            make_meter("gone", "A"),
        ],
        meter_inventory=[
            make_meter("same", None, " 1.0"),
            make_meter("both", None, 0.001),
            make_meter("new", "B"),
        ],
        sensor_events=[
            make_report("both", FREE, hours) for hours in (1, 1, None, None)
        ],
    )


def test_unplaced_sensor_uses_first_source_with_valid_coordinates(check):
    meters = [
        *(make_meter(f"A{latitude}", "A", latitude) for latitude in (1, 2, 9)),
        make_meter("swap", "A", -118, 34),
        make_meter("lost", "A", ""),
    ]
    check(
        "locate_unplaced_sensors",
        [
            ("", "", "none", None, None, 1),
            ("a-1", "A1", "inventory", 1.0, 0.0, 1),
            ("lost", "lost", "block", 2.0, 0.0, 1),
        ]
        + [
            ("old", "old", "prior", 7.0, 0.0, 1),
            ("swap", "swap", "swapped", 34.0, -118.0, 1),
        ],
        meter_inventory=meters,
        meter_inventory_prior=[make_meter("old", "A", 7), make_meter("swap", "A", 8)],
        sensor_events=[
            make_report(spaceid, FREE, 1)
            for spaceid in ("A1", "a-1", "swap", "swap", "old", "lost", "", None)
        ],
    )


def test_inventory_rows_conflict_only_if_labels_or_coordinates_differ(check):
    meters = [
        make_meter("same", "A", "1"),
        make_meter("same", "A", "1.0"),
        make_meter("torn", "B"),
        make_meter("torn", None),
        make_meter("torn", "B"),
    ]
    check(
        "contradicting_inventory_rows", [("torn", 3, 2, 1, "B")], meter_inventory=meters
    )


def test_polls_are_classified_as_valid_failed_or_malformed(check):
    polls = [
        (1, utc_time_at(0), 200, "[]"),
        (2, utc_time_at(0.99), 503, "[]"),
        (3, utc_time_at(0.5), None, None),
        (4, utc_time_at(1), 200, "{}"),
    ]
    check(
        "hourly_poll_outcomes",
        [(naive_time_at(0), 1, 2, 0), (naive_time_at(1), 0, 0, 1)],
        feed_polls=polls,
    )


def test_clock_skew_is_allowed_up_to_one_hour_ahead_and_one_year_behind(check):
    events = [make_report("fine", FREE, 1, 0), make_report("fine", FREE, -8_760, 0)]
    events += [
        make_report("off", FREE, 1, 0, seconds=1),
        make_report("off", FREE, -8_760, 0, seconds=-1),
    ]
    check(
        "sensor_clock_errors",
        [("off", 2, 1, 1, naive_time_at(1, 1))],
        sensor_events=events,
    )


def test_address_is_ambiguous_if_candidates_are_over_500_meters_apart(check):
    candidates = [
        make_place("Close", 0),
        make_place("Close", 0.004, 2),
        make_place("Split", 0.005),
        make_place("Split", 0, 2),
    ]
    check(
        "ambiguous_addresses",
        [("SPLIT, LOS ANGELES, CA", 0.005, 0.0, 2, 5 * METERS_PER_MILLIDEGREE)],
        gazetteer=candidates,
    )


def test_search_term_is_unknown_if_no_label_contains_it(check):
    requests = [
        (search_id, utc_time_at(0), term, None, None)
        for search_id, term in enumerate(["m_in", "oak", "OAK", "", None])
    ]
    check(
        "unknown_street_terms",
        [("OAK", 2)],
        street_requests=requests,
        meter_inventory=[make_meter("a", "1 Main St")],
    )
