"""Fuzz the line and export parsers with corrupted synthetic input and compare them with pure Python parsers."""

from __future__ import annotations

import json
import random
import re

from hazeline.operators.filters import filter_valid_rows
from hazeline.sources.exports import parse_exports
from hazeline.sources.reading_lines import parse_lines
from tests.support import row_multiset, make_df


def make_corrupted_copies(
    text: str, fragments: list[str], n_cases: int
) -> list[tuple[int, str]]:
    """Return numbered copies of `text`, each with up to three random spans deleted or replaced from `fragments`."""
    rng = random.Random(5)
    cases = []
    for case_id in range(n_cases):
        corrupted = text
        for _ in range(rng.randint(1, 3)):
            offset = rng.randrange(len(corrupted) + 1)
            corrupted = (
                corrupted[:offset]
                + rng.choice(["", *fragments])
                + corrupted[offset + rng.choice([0, 0, 1, 2]) :]
            )
        cases.append((case_id, corrupted))
    return cases


def parse_integer(value: object, bits: int) -> int | None:
    is_integer = type(value) in (str, int) and re.fullmatch("[+-]?[0-9]+", str(value))
    return (
        int(value)
        if is_integer and -(2 ** (bits - 1)) <= int(value) < 2 ** (bits - 1)
        else None
    )


def field(value: object, name: str) -> object:
    return value.get(name) if isinstance(value, dict) else None


def parse_strict_json(text: str) -> object:
    try:
        return json.loads(text, parse_constant=int)
    except ValueError:
        return None


def test_parse_lines_matches_reference_on_corrupted_input(spark):
    cases = make_corrupted_copies(
        "A,42,1577836800000",
        [*",,+- .0e9\t\0\x7f\x85L_", "99999999", "\N{FULLWIDTH DIGIT ONE}"],
        20_000,
    )
    expected = []
    for case_id, line in cases:
        county, aqi, epoch_ms, *_ = f"{line},,".split(",")
        expected.append(
            (case_id, county, parse_integer(aqi, 32), parse_integer(epoch_ms, 64))
        )
    valid_df = filter_valid_rows(
        parse_lines(make_df(spark, "number int, line string", cases))
    ).drop("line")
    assert row_multiset(valid_df) == row_multiset(
        row for row in expected if None not in row
    )


def test_parse_exports_matches_reference_on_corrupted_input(spark):
    export = (
        '[{"GISJOIN":"A","aqi":42,"epoch_time":{"$numberLong":"15"}},null,'
        '{"x":[1.5,{}],"aqi":"7","epoch_time":{"$numberLong":-3},"GISJOIN":"B\\t"}]'
    )
    fragments = [
        *"[]{},:\"'\\ \n\t\f\0+-.0e9/",
        "[]",
        "],[",
        "NaN",
        "/**/",
        "9" * 25,
        "\\n",
        "\N{NO-BREAK SPACE}",
    ]
    cases = make_corrupted_copies(export, fragments, 20_000)
    arrays = {
        case_id: array
        for case_id, body in cases
        if isinstance(array := parse_strict_json(body), list)
    }
    expected = []
    for case_id, array in arrays.items():
        for position, element in enumerate(array, start=1):
            county = field(element, "GISJOIN")
            aqi = parse_integer(field(element, "aqi"), 32)
            epoch_ms = parse_integer(
                field(field(element, "epoch_time"), "$numberLong"), 64
            )
            if (
                isinstance(county, str)
                and not set(county) & set(",\r\n")
                and None not in (aqi, epoch_ms)
            ):
                expected.append((case_id, position, county, aqi, epoch_ms))

    parsed_rows = parse_exports(
        make_df(spark, "number int, body string", cases).repartition(8)
    ).collect()
    assert {
        row.number for row in parsed_rows if row.reason == "unreadable_file"
    } == dict(cases).keys() - arrays.keys()
    assert row_multiset(
        row[:5] for row in parsed_rows if row.reason is None
    ) == row_multiset(expected)
