"""Small input tables covering edge cases. All data is synthetic and deliberately corrupted."""

from __future__ import annotations

import json
import random
from collections.abc import Mapping
from pathlib import Path

import pyarrow.parquet as pq

from hazeline.functions.calendar import DAY_MS, HOUR_MS
from hazeline.sources.tables import SCHEMAS
from tests.support import make_arrow_table, to_epoch_ms

HOT_COUNTY = "G0600570"

# The last two sort differently as UTF-8 and as UTF-16.
COUNTY_CODES = [
    HOT_COUNTY,
    "G0600610",
    "G0800690",
    "g0600570",
    "",
    " pad ",
    '"quoted"',
    "a,b",
    "tab\tin",
    "\uffee",
    "\U0001d538",
]
UNMONITORED_COUNTIES = [f"far{index}" for index in range(4)]

EDGE_TIMES = [
    to_epoch_ms("1900-01-01"),
    -1,
    0,
    to_epoch_ms("2016-12-31"),
    to_epoch_ms("2019-12-31T23:59:59.999"),
    to_epoch_ms("2020-01-01"),
    to_epoch_ms("2020-12-27"),
    to_epoch_ms("2020-12-31T23:59:58.999"),
    to_epoch_ms("2020-12-31T23:59:59"),
    to_epoch_ms("2100-12-31"),
]

MALFORMED_LINES = [
    "",
    "county,aqi,epoch_ms",
    "A",
    "A,42",
    "A,,0",
    "A,42,",
    "A, 42,0",
    "A,42,0 ",
    "A,42.0,0",
    "A,None,0",
    "A,+,0",
    "A,\u0664\u0662,0",
    "A;42;0",
    "A,2147483648,0",
    "A,1577836800000,42",
    "A,42,9223372036854775808",
    "A,99999999999,x",
]

EDGE_CASE_ELEMENTS = [
    "null",
    "7",
    '"text"',
    "[1]",
    "{}",
    '{"GISJOIN": 5, "aqi": 1, "epoch_time": {"$numberLong": "0"}}',
    '{"GISJOIN": "A\\nB", "aqi": 1, "epoch_time": {"$numberLong": "0"}}',
    '{"GISJOIN": "A", "aqi": 1.0, "epoch_time": {"$numberLong": "0"}}',
    '{"GISJOIN": "A", "aqi": " 1", "epoch_time": {"$numberLong": "0"}}',
    '{"GISJOIN": "A", "aqi": 2147483648, "epoch_time": {"$numberLong": "0"}}',
    '{"GISJOIN": "A", "aqi": 1, "epoch_time": 0}',
    '{"epoch_time": {"$numberLong": -1}, "aqi": "+007", "GISJOIN": "\\u0041", "note": "],["}',
]

UNREADABLE_BODIES = [
    None,
    "",
    '{"error": "timeout"}',
    '[{"GISJOIN": "A"',
    "[] []",
    "[1,]",
    "null",
]


def build_tables() -> dict[str, list[tuple]]:
    """Generate the rows of each table, keyed by table name."""
    rng = random.Random(7)
    readings = _generate_readings(rng)
    complete_readings = [reading for reading in readings if None not in reading]
    lines = [
        f"{county},{aqi},{epoch_ms}"
        for county, aqi, epoch_ms in rng.sample(complete_readings, 3000)
    ]
    lines += [*MALFORMED_LINES * 2, "A,+42,-1", "A,007,0,extra,fields", ",-0,0"]
    texts = _generate_texts(rng)
    return {
        "readings": readings,
        "reading_lines": [
            (index, f"part-{index % 3}.csv", line) for index, line in enumerate(lines)
        ],
        "export_files": _generate_deliveries(rng, complete_readings),
        "reading_feed": _generate_messages(rng, complete_readings),
        "counties": _counties(),
        "watchlists": [
            *((index, HOT_COUNTY, None) for index in range(6)),
            *(
                (
                    rng.randrange(8),
                    rng.choice([*COUNTY_CODES, None, "far0"]),
                    rng.choice([None, 40, 150]),
                )
                for _ in range(40)
            ),
        ],
        "text_lines": [(index, "corpus.txt", text) for index, text in enumerate(texts)],
        "documents": [
            (index, text, rng.choice(["web", "Web", None]))
            for index, text in enumerate([*texts, None])
        ],
    }


def write(directory: Path, tables: Mapping[str, list[tuple]]) -> str:
    """Write all input tables to a directory as Parquet. Tables missing from `tables` are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), directory / f"{name}.parquet"
        )
    return str(directory)


def _generate_readings(rng: random.Random) -> list[tuple]:
    def sample_aqi(day: int) -> int:
        is_smoky = day % 150 < 20 and rng.random() < 0.8
        return (
            rng.choice([100, 101, 160, 320])
            if is_smoky
            else rng.choice([-1, 10, 20, 30, 40, 50, 51])
        )

    start, n_days = to_epoch_ms("2018-06-01"), 1100
    readings = [
        (
            county,
            sample_aqi(day),
            start + day * DAY_MS + rng.choice([0, 5 * HOUR_MS, DAY_MS - 1000]),
        )
        for step, county in enumerate(COUNTY_CODES, start=1)
        for day in range(0, n_days - 20 * step, step)
        if rng.random() < 0.9
    ]
    hours = (rng.randrange(n_days * 24) for _ in range(1000))
    readings += [
        (HOT_COUNTY, sample_aqi(hour // 24), start + hour * HOUR_MS) for hour in hours
    ]
    readings += [
        (county, rng.randrange(600), epoch_ms)
        for county in COUNTY_CODES[:5]
        for epoch_ms in EDGE_TIMES
    ]
    readings += [("stuck", 42, start + day * DAY_MS) for day in range(0, n_days, 2)]
    readings += [("huge", 2**31 - 1, to_epoch_ms("2020-03-03"))] * 3 + [
        ("huge", -(2**31), to_epoch_ms("2019-03-05"))
    ]
    readings += [
        ("once", 7, to_epoch_ms("2020-05-05")),
        ("two\nlines", 7, 0),
        (None, 1, 0),
        (HOT_COUNTY, None, 0),
        (HOT_COUNTY, 1, None),
    ]
    readings += (
        [(HOT_COUNTY, 77, to_epoch_ms("2020-08-08"))] * 500
        + [(None, None, None)] * 2
        + rng.sample(readings, 200)
    )
    rng.shuffle(readings)
    return readings


def _generate_deliveries(rng: random.Random, readings: list[tuple]) -> list[tuple]:
    def make_element(county: str, aqi: int, epoch_ms: int) -> str:
        number_type = rng.choice([str, int])
        return json.dumps(
            {
                "GISJOIN": county,
                "aqi": number_type(aqi),
                "epoch_time": {"$numberLong": number_type(epoch_ms)},
            }
        )

    def make_body(n_edge_cases: int) -> str:
        sampled = rng.sample(readings, 150)
        elements = [
            make_element(county, aqi - (rng.random() < 0.1), epoch_ms)
            for county, aqi, epoch_ms in sampled
        ]
        elements += rng.sample(EDGE_CASE_ELEMENTS, n_edge_cases)
        rng.shuffle(elements)
        return " [" + rng.choice([",", ",\r\n"]).join(elements) + "]\n"

    bodies = [
        make_body(n_edge_cases) for n_edge_cases in range(len(EDGE_CASE_ELEMENTS) + 1)
    ]
    bodies += [
        bodies[0],
        f"[{make_element(HOT_COUNTY, 1, 0)}]",
        "[]",
        "[null]",
        *UNREADABLE_BODIES,
    ]
    return [
        (100 - index, f"state-{index % 9}.json", rng.randrange(3), body)
        for index, body in enumerate(bodies)
    ]


def _generate_messages(rng: random.Random, readings: list[tuple]) -> list[tuple]:
    feed_start = to_epoch_ms("2021-06-01")
    reading_keys = [
        (county, epoch_ms) for county, _, epoch_ms in rng.sample(readings, 80)
    ] + [("once", to_epoch_ms("2020-05-05"))] * 2
    reading_keys += [
        (
            rng.choice([*COUNTY_CODES, "unknown"]),
            feed_start + rng.randrange(60) * 8 * HOUR_MS,
        )
        for _ in range(150)
    ]
    reading_keys += [
        (None, feed_start),
        (HOT_COUNTY, None),
        *[(HOT_COUNTY, feed_start)] * 60,
    ]
    messages = []
    for message_id in rng.sample(range(-500, 500), 900):
        county, epoch_ms = rng.choice(reading_keys)
        received_ms = (
            feed_start + rng.randrange(30) * 8 * HOUR_MS + rng.choice([0, 0, 1, 60_000])
        )
        messages.append(
            (
                message_id,
                county,
                rng.choice([None, 50, 100, 101, 200]),
                epoch_ms,
                rng.random() < 0.2,
                received_ms,
            )
        )
    return messages + rng.sample(messages, 150)


def _counties() -> list[tuple]:
    chain = [
        *COUNTY_CODES[:8],
        "stuck",
        *UNMONITORED_COUNTIES,
        COUNTY_CODES[-1],
        "between",
        COUNTY_CODES[-2],
    ]
    neighbors = {county: [next_county] for county, next_county in zip(chain, chain[1:])}
    neighbors[HOT_COUNTY] += [
        HOT_COUNTY,
        None,
        "unknown",
        COUNTY_CODES[1],
        COUNTY_CODES[2],
    ]
    neighbors[COUNTY_CODES[1]].append(HOT_COUNTY)
    populations = [1000, 250_000, None, 0, 7]
    return [
        (
            county,
            None if index % 4 else "Lake",
            "ABC"[index % 3],
            populations[index % 5],
            neighbors.get(county),
        )
        for index, county in enumerate([*chain, "island", "once"])
    ]


def _generate_texts(rng: random.Random) -> list[str]:
    words = (
        ["the"] * 20
        + [f"w{index}" for index in range(40)]
        + ["The", "a,", "\u00e9", "e\u0301", *COUNTY_CODES[-2:]]
    )
    separators = [" "] * 10 + ["  ", "\t", "\r", "\n", "\f", "\v", "\u00a0", "\u2003"]
    texts = [
        "".join(
            rng.choice(words) + rng.choice(separators) for _ in range(rng.randrange(40))
        )
        for _ in range(60)
    ]
    return ["\ufeffmarked start", *texts, "", " \t ", "x" * 50_000, texts[0]]
