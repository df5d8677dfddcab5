"""Generate a small dataset with frequent edge cases: hot keys, ties, nulls, points near the poles and corrupt JSON.

All rows, including the chat turns and malformed documents, are synthetic test data.
"""

from __future__ import annotations

import json
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

START = datetime(2025, 3, 3, tzinfo=UTC)
PLAZA = (34.05, -118.251)

_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")
_ID = pa.int64()
_INT = pa.int32()
_REAL = pa.float64()
_REGISTER_FIELDS = {
    "spaceid": _TEXT,
    "blockface": _TEXT,
    "latlng": pa.struct({"latitude": _TEXT, "longitude": _TEXT}),
}
_SEARCH_ARGUMENT_FIELDS = {"status": _TEXT, "max_results": _INT}
_SCHEMAS = {
    "sensor_events": {
        "spaceid": _TEXT,
        "occupancystate": _TEXT,
        "eventtime": _TEXT,
        "landed_at": _TIME,
    },
    "feed_polls": {
        "poll_id": _ID,
        "polled_at": _TIME,
        "http_status": _INT,
        "body": _TEXT,
    },
    "meter_inventory": _REGISTER_FIELDS,
    "meter_inventory_prior": _REGISTER_FIELDS,
    "gazetteer": {"address": _TEXT, "lat": _REAL, "lon": _REAL, "priority": _INT},
    "address_requests": {"request_id": _ID, "requested_at": _TIME, "address": _TEXT}
    | {**_SEARCH_ARGUMENT_FIELDS, "radius_meters": _INT},
    "street_requests": {
        "search_id": _ID,
        "requested_at": _TIME,
        "street_name": _TEXT,
        **_SEARCH_ARGUMENT_FIELDS,
    },
    "chat_replies": {"reply_id": _ID, "replied_at": _TIME, "request_id": _ID}
    | {"question": _TEXT, "tool": _TEXT, "text": _TEXT},
}

_SPACE_IDS = [f"S{number:02d}" for number in range(60)]
_UNMATCHED_IDS = [None, "", "s01", " S02", "S-03", "--", "É7", "GHOST"]
_STATES = ["VACANT"] * 8 + ["OCCUPIED"] * 10 + ["UNKNOWN", "vacant", "", None]
_LABELS = ["100 MAIN ST"] * 5 + [
    "200 n  Main st",
    "1 O'Día Way",
    "9 A_B% \\ (LOT)",
    "7",
    " ",
    "",
    None,
    "X" * 300,
]
_EDGE_CASE_POINTS = [
    (0.0, 0.0),
    (0.0004, -0.0003),
    (89.9996, 10.0),
    (89.9997, -170.0),
    (12.5, 179.9996),
    (12.5, -179.9997),
]
_ADDRESSES = [
    "10 Orvanta Plaza",
    "1 Elm St",
    "1 Elm Ave",
    "2 Elm Ave",
    "3 Día Café",
    "4 Oak 🚗",
    "A",
    "Far Away Farm",
]


def write_untidy_city(output_dir: Path, seed: int = 7) -> str:
    rng = Random(seed)
    inventory = _generate_inventory_rows(rng)
    prior_inventory = [
        row if rng.random() < 0.7 else _generate_meter_row(rng, row[0])
        for row in inventory[6:]
    ]
    tables = {
        "sensor_events": _generate_report_rows(rng),
        "feed_polls": _generate_poll_rows(rng),
        "meter_inventory": inventory,
        "meter_inventory_prior": [*prior_inventory, _generate_meter_row(rng, "GHOST")],
        "gazetteer": _generate_gazetteer_rows(rng),
        "address_requests": _generate_address_requests(rng),
        "street_requests": _generate_street_requests(rng),
        "chat_replies": _generate_exchange_rows(rng, inventory),
    }
    return write_city(output_dir, tables)


def write_empty_city(output_dir: Path) -> str:
    """Write empty tables, except for the one gazetteer address that single-address searches need to resolve."""
    return write_city(
        output_dir, {"gazetteer": [("10 ORVANTA PLAZA, LOS ANGELES, CA", *PLAZA, 1)]}
    )


def write_city(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    for name, columns in _SCHEMAS.items():
        rows = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _random_point(rng: Random, spread: float = 0.003) -> tuple[float, float]:
    return tuple(round(degrees + rng.uniform(-spread, spread), 6) for degrees in PLAZA)


def _random_timestamp(rng: Random, days: int = 12) -> datetime:
    """Return a random timestamp, biased toward whole and quarter hours to exercise boundaries and ties."""
    offset = rng.choice([0, 0, 900, rng.randrange(3600), rng.randrange(3600) + 0.25])
    return START + timedelta(hours=rng.randrange(24 * days), seconds=offset)


def _random_timestamp_string(rng: Random, timestamp: datetime) -> str | None:
    naive_iso = timestamp.replace(tzinfo=None).isoformat(timespec="milliseconds")
    if rng.random() < 0.04:
        return rng.choice(
            [
                None,
                "",
                "soon",
                "03/14/2025",
                "2025-02-30T00:00:00",
                naive_iso + " UTC",
                naive_iso[:10],
            ]
        )
    offset_iso = timestamp.astimezone(
        timezone(timedelta(hours=5, minutes=30))
    ).isoformat()
    return rng.choice(
        [
            naive_iso,
            naive_iso,
            naive_iso + "Z",
            f" {naive_iso.replace('T', ' ')} ",
            offset_iso,
        ]
    )


def _generate_meter_row(rng: Random, spaceid: str | None) -> tuple:
    invalid_points = [
        ("N/A", "NaN"),
        ("", "1"),
        ("34,05", None),
        ("-118.2", "34.1"),
        (" 34.05 ", "Infinity"),
    ]
    point = rng.choice(
        [
            PLAZA,
            _random_point(rng),
            _random_point(rng),
            _random_point(rng),
            rng.choice(invalid_points),
        ]
    )
    latlng = {
        name: None if value is None else str(value)
        for name, value in zip(("latitude", "longitude"), point)
    }
    return spaceid, rng.choice(_LABELS), latlng if rng.random() < 0.97 else None


def _generate_inventory_rows(rng: Random) -> list[tuple]:
    rows = [
        _generate_meter_row(rng, spaceid)
        for spaceid in [
            *_SPACE_IDS[7:],
            *_SPACE_IDS[7:19],
            "",
            None,
            None,
            "S_03",
            "IDLE",
        ]
    ]
    fixed_points = [
        {"latitude": str(lat), "longitude": str(lon)}
        for lat, lon in [PLAZA, *_EDGE_CASE_POINTS]
    ]
    return [
        *rows,
        *rows[:4],
        *[
            (spaceid, _LABELS[0], latlng)
            for spaceid, latlng in zip(_SPACE_IDS, fixed_points)
        ],
    ]


def _generate_report_rows(rng: Random) -> list[tuple]:
    hours = [hour for hour in range(1, 24 * 13) if rng.random() < 0.9] + [
        24 * 30 + 1,
        24 * 31,
    ]
    batch_times = [
        START + timedelta(hours=hour, seconds=rng.choice([0, 0, 7.5])) for hour in hours
    ]
    events = [
        (rng.choice([*_SPACE_IDS, *_UNMATCHED_IDS]), _random_timestamp(rng))
        for _ in range(1_200)
    ]
    events += [
        ("S08", datetime(1969, 12, 31, 23, 30, tzinfo=UTC)),
        ("S09", START + timedelta(days=400)),
    ]
    hot_key_time = START + timedelta(days=2, hours=23)
    for _ in range(900):
        hot_key_time += timedelta(
            seconds=rng.choices(
                [0.5, 20, 60, 60.001, 7_200, 100_000], [9, 30, 30, 1, 1, 0.3]
            )[0]
        )
        events.append((_SPACE_IDS[0], hot_key_time))

    rows = []
    for spaceid, event_time in events:
        candidate_times = [
            batch_time for batch_time in batch_times if batch_time >= event_time
        ] or batch_times
        state = rng.choice(_STATES)
        for _ in range(rng.choice([1, 1, 1, 2, 3])):
            landed_at = rng.choice(
                candidate_times if rng.random() < 0.15 else candidate_times[:2]
            )
            rows.append(
                (spaceid, state, _random_timestamp_string(rng, event_time), landed_at)
            )
            state = rng.choice([state, rng.choice(_STATES)])
    rows += [rows[0]] * 800
    rng.shuffle(rows)
    return rows


def _generate_poll_rows(rng: Random) -> list[tuple]:
    def generate_event() -> dict:
        fields = {
            "spaceid": rng.choice([*_SPACE_IDS, *_UNMATCHED_IDS, "NEW", 17]),
            "occupancystate": rng.choice([*_STATES, True]),
            "eventtime": _random_timestamp_string(rng, _random_timestamp(rng, days=14)),
            "landed_at": rng.choice(
                ["2000-01-01", 3.5, None, [1], {"spaceid": "inner"}, False, "12"]
            ),
        }
        return {name: value for name, value in fields.items() if rng.random() < 0.9}

    def generate_body() -> str | None:
        valid_body = json.dumps(
            [generate_event() for _ in range(rng.randrange(1, 12))],
            indent=rng.choice([None, None, 1]),
        )
        malformed_bodies = [
            valid_body[:-9],
            valid_body + " ok",
            valid_body + valid_body,
            valid_body.replace('"', "'"),
            json.dumps(generate_event()),
            "<html>",
        ]
        return (
            valid_body
            if rng.random() < 0.6
            else rng.choice([*malformed_bodies, "[]", "[1]", "[{}, null]", "", None])
        )

    offset_seconds = [
        24 * 31 * 3_600 + rng.choice([3_600, 3_600.4, 3_600.9, 3_601, 7_200])
        for _ in range(90)
    ]
    statuses = [200] * 8 + [503, None]
    return [
        (
            poll_id,
            START + timedelta(seconds=offset),
            rng.choice(statuses),
            generate_body(),
        )
        for poll_id, offset in enumerate(offset_seconds)
    ]


def _generate_gazetteer_rows(rng: Random) -> list[tuple]:
    names = _ADDRESSES[1:-1] * 3 + [f"{number} Quay St" for number in range(30)]
    rows = [
        (name, *_random_point(rng, 0.002), rng.choice([1, 1, 2, None]))
        for name in names
    ]
    rows += [
        (f"Remote {n}", lat, lon, 1)
        for n, (lat, lon) in enumerate([*_EDGE_CASE_POINTS, (90.0, 0.0), (-33.0, 61.0)])
    ]
    rows += [
        (_ADDRESSES[0], *PLAZA, 1),
        (_ADDRESSES[0], None, 1.0, 0),
        (_ADDRESSES[0], 95.0, 1.0, 0),
    ]
    rows += [(_ADDRESSES[-1], 35.5, -117.0, 1), ("Nowhere St", float("nan"), 0.0, 1)]
    full_address_rows = [(f"{name},  Los Angeles, ca ", *rest) for name, *rest in rows]
    return [
        *full_address_rows,
        full_address_rows[0],
        (None, *PLAZA, 1),
        ("1 Elm St, Elsewhere", 1.0, 1.0, 1),
    ]


def _generate_request_arguments(rng: Random) -> tuple:
    status = rng.choice([None, None, "VACANT", "OCCUPIED", "vacant", ""])
    return status, rng.choice([None, None, -1, 0, 1, 3, 1_500])


def _generate_address_requests(rng: Random) -> list[tuple]:
    known_addresses = [
        *_ADDRESSES,
        *[f"{number} quay\tst" for number in range(30)],
        *[f"Remote {n}" for n in range(8)],
    ]
    unknown_addresses = [
        None,
        "",
        " \n",
        "1 Elm",
        "2 elm",
        "3 Dia Cafe",
        "4 Oak",
        "B",
        "10 Orvnata Plaza",
        "Nowhere St",
    ]
    unknown_addresses += ["%s" * 400]
    radii = [None, None, None, -50, 0, 100, 250, 5_000, 2**31 - 1]
    addresses = [
        rng.choice([" 10 orvanta  PLAZA\n"] * 25 + known_addresses + unknown_addresses)
        for _ in range(260)
    ]
    rows = [
        (
            _random_timestamp(rng),
            address,
            *_generate_request_arguments(rng),
            rng.choice(radii),
        )
        for address in addresses
    ]
    return [(request_id, *row) for request_id, row in enumerate(rows + rows[:10])]


def _generate_street_requests(rng: Random) -> list[tuple]:
    terms = ["main"] * 8 + [None, "", " ", "%", "_", "__", "m_in", "1%st", "%%a%"]
    terms += ["o'd", "DÍA", "\\", "b%", "(lot)", "."]
    terms += ["x" * 40, "x%" * 30 + "y", "200 n  main st", "main  ", "zzz"]
    return [
        (
            search_id,
            _random_timestamp(rng),
            rng.choice(terms),
            *_generate_request_arguments(rng),
        )
        for search_id in range(150)
    ]


def _generate_exchange_rows(rng: Random, inventory: list[tuple]) -> list[tuple]:
    def generate_spot() -> object:
        latlng = rng.choice(inventory)[2] or {}
        fields = {
            "id": rng.choice([1, 2.5, "S01", None]),
            "lat": rng.choice([latlng.get("latitude")] * 4 + [34.05004, 91, "unknown"]),
            "lng": rng.choice([latlng.get("longitude")] * 4 + [-118.251]),
            "rate": rng.choice(["$2.00/hr", 2.0, None]),
            "address": rng.choice(_LABELS),
        }
        spot = {name: value for name, value in fields.items() if rng.random() < 0.95}
        return (
            spot
            if rng.random() < 0.85
            else rng.choice([None, 5, [spot], json.dumps(spot)])
        )

    def generate_reply_text() -> str | None:
        spots = [generate_spot() for _ in range(rng.randrange(4))]
        fields = {
            "insightful_response": rng.choice(
                ['Try "Main" {st} 🚗', "See ```this```", "", None, 7, {"a": [1]}]
            ),
            "spots": rng.choice(
                [spots] * 6 + [None, "none", json.dumps(spots), {"id": 1}]
            ),
        }
        body = json.dumps(
            {name: value for name, value in fields.items() if rng.random() < 0.9},
            indent=1,
        )
        valid_texts = [
            body,
            f"\n {body}\t",
            f"```json\n{body}\n```",
            f"```\n{body}",
            f"{body}``` ",
        ]
        malformed_texts = [
            None,
            "",
            body[:-2],
            f"[{body}]",
            f"```JSON\n{body}```",
            f"Sure: {body}",
            f"{body} Bye",
            "{'a': 1}",
        ]
        return rng.choice(valid_texts * 4 + malformed_texts)

    question_tool_pairs = [
        ("parking near 1 Elm St?", "search_near"),
        ("anything on main st", "search_street"),
        ("hi", "none"),
    ]
    question_tool_pairs += [
        ("which streets?", "list_streets"),
        (None, "none"),
        ("", None),
        ("🚗", None),
    ]
    return [
        (
            reply_id,
            _random_timestamp(rng),
            None,
            *rng.choice(question_tool_pairs),
            generate_reply_text(),
        )
        for reply_id in range(200)
    ]
