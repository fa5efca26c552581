"""Generate a small edge-case dataset: ties, boundary values, nulls and malformed values.

All data here, including the corrupted payloads and archive lines, is synthetic test data.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta, timezone
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq

from rowyard.functions.keys import KEYS
from rowyard.sources.tables import SCHEMAS
from tests.support import create_arrow_table, at

LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1
EDGE_CASE_KEYS = [None, "", "0", "03", "11", " 3", "7 ", "2\n", "３", "a/b", "../5"]
EDGE_CASE_IDS = [
    *(None, "", " 7", "7 ", "7\n", "\t7", "+7", "1.0", "1e3", "-", "٤٢", "seven"),
    *("007", "-0", "0" * 30 + "7", str(LONG_MAX), str(LONG_MIN), str(LONG_MAX + 1)),
]
TEXTS = [None, "", " ", "a", "A", "a ", "é", "é", "￿", "😀", 'q"\n', "null", "'s"]
TENANTS = [
    None,
    "",
    "acme",
    "ACME",
    "007",
    "Kelvin",
    "a/b",
    " a",
    "a\n",
    "t" * 64,
    "t" * 65,
]

PAYLOADS = [
    *(None, b"", b" ", b"\xff\xfe", b'{"name":"\xed\xa0\x80"}', b"\xef\xbb\xbf{}"),
    *(
        b"null",
        b"7",
        b'"{}"',
        b"[{}]",
        b"{}",
        b" \n{ }\t",
        b"{}{}",
        b"{},{}",
        b"{} x",
        b"{}]",
    ),
    *(
        b'{"id":1,}',
        b"{'id':1}",
        b'{"id":NaN}',
        b'{"id":01}',
        b'{"id":1',
        b'{"name":"a\tb"}',
    ),
    *(
        b'{"id":null}',
        b'{"id":"7"}',
        b'{"id":"007"}',
        b'{"id":-7}',
        b'{"id":1.0}',
        b'{"id":1e3}',
    ),
    *(
        b'{"id":true}',
        b'{"id":[7]}',
        b'{"id":""}',
        b'{"id":" 7"}',
        b'{"ID":"x"}',
        b'{"id":"\'7"}',
    ),
    b'{"id":9223372036854775807,"name":7,"extra_field":false}',
    b'{"id":9223372036854775808}',
    b'{"id":%s,"records":[{"id":%s}]}' % (b"9" * 3_000, b"9" * 3_000),
    b'{"\\u0069d":5,"name":"\\u00e9\\"\\\\","extra_field":"a\\":"}',
    b'{"id":1,"id":1,"deep":{"x":1,"x":2},"":null,"a.b":1.5}',
    b'{"name":{"a":["b",1,{"c":"\'d"}]},"extra_field":["",null]}',
    b'{"nested":{"id":"x","records":[{}]}}',
    b'{"records":[]}',
    b'{"records":"[{}]"}',
    b'{"records":{"id":1}}',
    b'{"\\u0072ecords":[{"id":1}]}',
    b'{"records":[{"id":1},{"id":1},null,7,"{}",[],{},{"id":"x"},{"id":"2","name":[1,"a"]}]}',
    b'{"id":"bad","records":[{"id":null,"name":null},{"id":1.0},{"name":""}]}',
    json.dumps({"name": 'long "text" \\' * 5_000}).encode(),
]

EDGE_CASE_LINES = [
    *("", " ", "# note", "{}", "[]", '{"message_id":1,"publish_ms":1} x'),
    '{"message_id":"900","publish_ms":1}',
    '{"message_id":901.0,"publish_ms":1}',
    '{"message_id":9223372036854775808,"publish_ms":1}',
    '{"message_id":902,"publish_ms":"1"}',
    '{"message_id":903,"publish_ms":-1}',
    '{"message_id":904,"publish_ms":0}',
    '{"message_id":905,"publish_ms":253402300799999,"data":""}',
    '{"message_id":906,"publish_ms":253402300800000}',
    '{"message_id":907,"publish_ms":1,"data":"YQ"}',
    '{"message_id":908,"publish_ms":1,"data":"Y==="}',
    '{"message_id":909,"publish_ms":1,"data":"YQ==\\n"}',
    '{"message_id":910,"publish_ms":1,"data":1234}',
    '{"message_id":911,"publish_ms":1,"data":true}',
    '{"message_id":912,"publish_ms":1,"data":"-_-_"}',
    '{"message_id":-913,"publish_ms":1,"data":null,"attributes":[]}',
    '{"message_id":914,"publish_ms":1,"attributes":{"route_key":3,"kind":true,"tenant":""}}',
    '{"message_id":915,"publish_ms":1,"attributes":"{\\"kind\\":\\"a\\"}"}',
    '{"message_id":907,"publish_ms":2,"data":"YWI=","publisher_id":"x"}',
]


def _random_boundary_timestamp(
    rng: random.Random, num_windows: int, **offset: float
) -> datetime:
    """Return a random timestamp on a five-minute boundary or one microsecond either side."""
    return at(
        minutes=5 * rng.randrange(num_windows),
        microseconds=rng.choice([-1, 0, 0, 1]),
        **offset,
    )


def _random_key(rng: random.Random) -> str | None:
    return rng.choice(rng.choice([KEYS, KEYS, ["7"], EDGE_CASE_KEYS]))


def _sample_entries(rng: random.Random, entries: dict) -> dict | None:
    sampled = {name: value for name, value in entries.items() if rng.random() < 0.85}
    return sampled if rng.random() < 0.95 else None


def _random_fields(rng: random.Random) -> dict | None:
    row_id = rng.choice(EDGE_CASE_IDS) if rng.random() < 0.4 else str(rng.randrange(12))
    unknown_field = rng.choice(
        ["ID", " Name ", "speed", "geo.zone", "", "İd", "name\t"]
    )
    text_fields = {name: rng.choice(TEXTS) for name in ("name", "extra_field")}
    return _sample_entries(
        rng,
        {"id": row_id, **text_fields, unknown_field: rng.choice([*TEXTS, "12", "012"])},
    )


def _generate_inbound_messages(rng: random.Random) -> list[dict]:
    event_lags = [
        timedelta(minutes=m, microseconds=u)
        for m in (0, 5, 10, 168 * 60)
        for u in (-1, 0, 1)
    ]
    edge_case_timestamps = [
        None,
        *(datetime(year, 1, 2, 3, 4, 5, 7, timezone.utc) for year in (1, 9999)),
    ]
    sequence_numbers = [
        None,
        *range(-3, 40),
        65_534,
        65_535,
        65_536,
        65_538,
        LONG_MIN,
        LONG_MAX,
    ]
    rows = []
    for message_id in range(600):
        is_burst = message_id % 4 == 0
        publish_ts = _random_boundary_timestamp(
            rng, 30, days=rng.choice([0, 0, 1, 5, 6])
        )
        publish_ts = at(seconds=rng.randrange(400)) if is_burst else publish_ts
        attributes = {
            "kind": rng.choice(TEXTS),
            "route_key": _random_key(rng),
            "tenant": rng.choice(TENANTS),
            "version": rng.choice([None, "", "1", "unknown"]),
        }
        row = {
            "message_id": message_id,
            "publish_ts": publish_ts,
            "publisher_id": 1 if is_burst else rng.choice([None, 1, 2, 3, -4]),
            "connection_id": rng.choice([None, *range(8)]),
            "seq_no": rng.choice(sequence_numbers),
            "event_ts": rng.choice(
                [*(publish_ts - lag for lag in event_lags), *edge_case_timestamps]
            ),
            "payload": PAYLOADS[message_id % len(PAYLOADS)],
            "attributes": _sample_entries(rng, attributes),
        }
        rows += [row] * (200 if message_id == 77 else rng.choice([1, 1, 1, 2, 3]))
    return rows


def _generate_archive_lines(rng: random.Random) -> list[tuple]:
    def random_envelope() -> str:
        attributes = {
            "kind": rng.choice(TEXTS),
            "tenant": "old",
            "route_key": _random_key(rng),
        }
        metadata = {
            "message_id": rng.randrange(-30, 30),
            "publish_ms": rng.randrange(10**12),
        }
        return json.dumps(
            {**metadata, "data": "YQ==", "attributes": _sample_entries(rng, attributes)}
        )

    lines = [*EDGE_CASE_LINES, *(random_envelope() for _ in range(90))]
    return [
        (line_no, f"file-{line_no // 40}", text) for line_no, text in enumerate(lines)
    ]


def _generate_tick_schedules(rng: random.Random) -> list[tuple]:
    timings = list(
        product((None, -500, 0, 1, 500, LONG_MAX), (None, -1, 0, 1, 500, 501))
    )
    timings += [(1, 4096), (1, 4097), (7, 70_000), (LONG_MAX, LONG_MAX), (1, LONG_MIN)]
    rows = [
        (n, _random_boundary_timestamp(rng, 9), *timing)
        for n, timing in enumerate(timings)
    ]
    return [*rows, (-1, None, 500, 1000)]


def _generate_events(rng: random.Random) -> list[tuple]:
    return [
        (rng.randrange(400), rng.choice(TEXTS), rng.choice(TEXTS)) for _ in range(300)
    ]


def _random_tag(rng: random.Random) -> str:
    return rng.choice(["wide", "narrow"] * 5 + ["audit", "", "Wide", "narrow "])


def _generate_keyed_rows(rng: random.Random) -> list[tuple]:
    def random_emitted_ts() -> datetime:
        return _random_boundary_timestamp(rng, 6, days=rng.choice([0, 4]))

    return [
        (
            n,
            rng.choice([0, rng.randrange(200)]),
            _random_tag(rng),
            _random_key(rng),
            random_emitted_ts(),
            _random_fields(rng),
        )
        for n in range(500)
    ]


def _generate_history(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    datasets = [f"INDIVIDUAL_TEST_{key}" for key in (1, 7, 7, 7, 10, 0)]
    datasets += ["individual_test_1", "", "007", "a/b c+d%20=*{x},é"]
    latest_ts = at()
    as_of_ts = at(hours=-36)
    epsilon = timedelta(microseconds=1)
    cutoff_ts = at(hours=-72)
    timestamps = [
        latest_ts,
        as_of_ts + epsilon,
        as_of_ts,
        as_of_ts - epsilon,
        cutoff_ts,
        cutoff_ts - epsilon,
        at(hours=-99),
    ]
    wide_rows, narrow_rows = [], []
    for flush_id in range(60):
        content_rng = random.Random(flush_id % 25)
        rows = [
            (
                content_rng.choice([None, -1, *range(8)]),
                *content_rng.choices(TEXTS[: 3 + flush_id % 25], k=2),
            )
            for _ in range(content_rng.choice([1, 1, 2, 6]))
        ]
        commit_ts = rng.choice(timestamps)
        for row in rows * (40 if flush_id == 3 else 1):
            wide_rows += [(*row, flush_id, commit_ts)] * rng.choice(
                [0, 1, 1, 1, 1, 1, 1, 2]
            )
            narrow_commit_ts = (
                commit_ts if rng.random() < 0.9 else rng.choice(timestamps)
            )
            narrow_rows += [
                (rng.choice(datasets), *row[:2], flush_id, narrow_commit_ts)
            ] * rng.choice([0, 1, 1, 1, 2])
    return wide_rows, narrow_rows


def _generate_key_assignments(rng: random.Random) -> list[tuple]:
    return [
        (
            n,
            rng.choice([1, 1, 2, 9]),
            _random_key(rng),
            _random_boundary_timestamp(rng, 20),
        )
        for n in range(70)
    ]


def _generate_dead_letters(rng: random.Random) -> list[tuple]:
    parent_ids = {n: n - 1 for n in range(1, 70)} | {n: 35 for n in range(100, 140)}
    parent_ids |= {
        70: 70,
        71: 72,
        72: 73,
        73: 71,
        74: 73,
        75: 74,
        76: 77,
        77: 76,
        78: 999,
        79: 78,
    }
    errors = [
        None,
        "",
        " ",
        "Gave up after 10 retries",
        "no table for key 'a/b'",
        "é\n  at x",
    ]
    return [
        (
            *(
                n,
                parent_ids.get(n),
                at(days=rng.choice([4, 5])),
                _random_tag(rng),
                _random_key(rng),
                _random_fields(rng),
            ),
            *(rng.choice(errors), rng.choice([None, "", "bad_key", "retries_spent"])),
        )
        for n in range(220)
    ]


def _generate_write_attempts(rng: random.Random) -> list[tuple]:
    statuses = [
        "ok",
        "ok",
        "ok",
        "timeout",
        "throttled",
        "unavailable",
        "invalid",
        "OK",
        "",
        None,
    ]
    rows = []
    for request_id in range(150):
        run_id = rng.choice([1, 1, 1, 2, rng.randrange(3, 30)])
        write_key = (
            run_id,
            rng.choice(["7", "a7", ""]),
            rng.choice(["A", "A", "a", "B"]),
        )
        status_choices = rng.choice([statuses, statuses, ["timeout"], ["ok"]])
        for attempt in range(1, 1 + rng.choice([1, 1, 1, 2, 2, 3, 11, 12])):
            sizes = [rng.choice([None, 0, 3, 2**31 - 1]) for _ in range(4)]
            row = (
                request_id,
                attempt,
                *write_key,
                _random_boundary_timestamp(rng, 40),
                *sizes,
            )
            rows += [(*row, rng.choice(status_choices))] * rng.choice([1, 1, 1, 2])
    return rows


def _declared(*field_specs: str) -> list[dict]:
    return [
        dict(zip(("field_name", "field_type"), spec.split(":"))) for spec in field_specs
    ]


ROUTE_DEFS = [
    ("shared", "wide", "ALL_TEST", False, "t", _declared("id:INTEGER", "name:STRING")),
    ("../twin {1}*", "wide", "ALL_TEST", False, "t", _declared("id:STRING")),
    (
        "odd fields",
        "narrow",
        "K",
        True,
        "t",
        _declared("id:INTEGER", "ID:STRING", "id:integer"),
    ),
    (
        "",
        "audit",
        "",
        True,
        "t",
        _declared("geo.zone:INTEGER", ":STRING", "_dataset:STRING"),
    ),
    ("no fields", "", "EMPTY", False, "t", []),
    ("too long with key 10", "narrow", "S" * 63, True, "t", _declared("tag:STRING")),
    ("bad table", "audit", "OK", False, "a.b", _declared("id:INTEGER")),
    ("idle", "nothing", "IDLE", False, "t", _declared("reason:STRING")),
]

CATALOG_TABLES = [
    (dataset, table_name, at(), _declared(*fields))
    for dataset, table_name, fields in [
        ("ALL_TEST", "gps_test", ["id:INTEGER", "name:STRING"]),
        ("INDIVIDUAL_TEST_1", "gps_test", ["NAME:STRING", "more:FLOAT", "Id:INTEGER"]),
        ("INDIVIDUAL_TEST_2", "gps_test", ["id:integer", "name:STRING"]),
        ("INDIVIDUAL_TEST_3", "gps_test", []),
        ("INDIVIDUAL_TEST_4", "GPS_TEST", ["x:STRING"]),
        ("individual_test_5", "gps_test", ["x:STRING"]),
        ("INDIVIDUAL_TEST_6", "gps_test", ["İd:INTEGER", "name:STRING"]),
    ]
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list]:
    rng = random.Random(seed)
    wide_rows, narrow_rows = _generate_history(rng)
    tables = {
        "inbound_messages": _generate_inbound_messages(rng),
        "archive_lines": _generate_archive_lines(rng),
        "tick_schedules": _generate_tick_schedules(rng),
        "events": _generate_events(rng),
        "keyed_rows": _generate_keyed_rows(rng),
        "stored_wide": wide_rows,
        "stored_narrow": narrow_rows,
        "key_assignments": _generate_key_assignments(rng),
        "dead_letters": _generate_dead_letters(rng),
        "write_attempts": _generate_write_attempts(rng),
        "route_defs": ROUTE_DEFS,
        "catalog_tables": CATALOG_TABLES,
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def write_input_tables(folder: Path, tables: dict[str, list]) -> str:
    """Write every input table as Parquet. Tables missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)
