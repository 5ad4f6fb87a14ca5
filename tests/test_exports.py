"""Tests for JSON export parsing. The malformed exports are synthetic."""

from __future__ import annotations

import json

from hazeline.plans import ingest
from hazeline.sources.exports import parse_exports, read_exports, write_bundles
from hazeline.sources.tables import read_table
from tests.support import row_multiset, make_df, rows, write_files, read_output_table


def make_element(
    county: str = '"A"', aqi: str = "42", time: str = '{"$numberLong": "5"}'
) -> str:
    return f'{{"GISJOIN": {county}, "aqi": {aqi}, "epoch_time": {time}}}'


UNREADABLE_BODIES = [
    "",
    " ",
    "null",
    "42",
    make_element(),
    f"[{make_element()}",
    f"[{make_element()},]",
    f"[{make_element()}] trailing",
    f"[{make_element()}]]",
    f"[{make_element()}],[{make_element()}]",
    f"[{make_element()}],[1]]",
    f"[{make_element()}]\n[{make_element()}]",
    f"[{make_element(aqi='NaN')}]",
    f"[{make_element(aqi='007')}]",
    f"[{make_element()}]".replace('"', "'"),
    '["a raw\nline break"]',
    "\ufeff[]",
]


def test_parses_valid_elements(spark):
    expected = {
        make_element(): ("A", 42, 5),
        make_element(aqi='"+007"', time='{"$numberLong": -1}'): ("A", 7, -1),
        make_element(county='" \\u00e9\\t\\""'): (' \u00e9\t"', 42, 5),
        make_element(county='""'): ("", 42, 5),
        '{"x": [{"aqi": 1}], "epoch_time": {"y": 0, "$numberLong": "5"}, "aqi": 2, "GISJOIN": "B"}': (
            "B",
            2,
            5,
        ),
        '{"aqi": 1, "GISJOIN": "A", "aqi": 3, "epoch_time": {"$numberLong": "5"}}': (
            "A",
            3,
            5,
        ),
    }
    parsed = parse_exports(
        make_df(
            spark, "body string", [(" [" + ",\r\n".join(expected) + "]\n",), ("[]",)]
        )
    )
    assert sorted(rows(parsed)) == [
        (position, *fields, None, None)
        for position, fields in enumerate(expected.values(), start=1)
    ]


def test_invalid_elements_are_rejected_individually(spark):
    invalid_by_reason = {
        "invalid_county": [
            "null",
            "7",
            "[]",
            make_element("5"),
            make_element("null"),
            make_element('"A,B"'),
            make_element('"A\\rB"'),
        ],
        "invalid_aqi": [
            make_element(aqi=aqi)
            for aqi in ("null", "42.0", "1e2", "true", '" 42"', '"x"', "2147483648")
        ],
        "invalid_time": [
            make_element(time=time)
            for time in ("5", "{}", "[5]", '{"$numberLong": 9223372036854775808}')
        ],
    }
    invalid_by_reason["invalid_county"] += [
        make_element().replace("GISJOIN", "gisjoin"),
        json.dumps(make_element()),
    ]
    cases = [
        (text, reason) for reason, texts in invalid_by_reason.items() for text in texts
    ] + [(make_element(), None)]
    body = "[" + ",".join(text for text, _ in cases) + "]"
    parsed = (
        parse_exports(make_df(spark, "body string", [(body,)]))
        .orderBy("position")
        .collect()
    )
    assert [row.reason for row in parsed] == [reason for _, reason in cases]
    assert [row.content for row in parsed[:3]] == ["null", "7", "[]"]


def test_body_must_be_a_single_well_formed_array(spark):
    bodies = [None, *UNREADABLE_BODIES]
    parsed = parse_exports(make_df(spark, "body string", [(body,) for body in bodies]))
    assert row_multiset(parsed.select("position", "reason", "content")) == row_multiset(
        (None, "unreadable_file", body) for body in bodies
    )


def test_bundling_preserves_parse_results(spark, output):
    bodies = [
        *reversed(UNREADABLE_BODIES),
        None,
        "[]",
        f"[\r\n{make_element()},\nnull\r]",
    ]
    exports = make_df(spark, "body string", [(body,) for body in bodies]).coalesce(1)
    write_bundles(exports, output)
    bundled = parse_exports(read_exports(spark, output, bundled=True))
    assert row_multiset(
        bundled.drop("file_id", "file_name", "content")
    ) == row_multiset(parse_exports(exports).drop("content"))


def test_reads_one_export_per_file_including_empty_and_nested_files(spark, tmp_path):
    write_files(tmp_path, {"a state.json": "[\n]", "no bytes.json": ""})
    write_files(tmp_path / "later", {"b.json": "[1]"})
    assert sorted(row.body for row in read_exports(spark, str(tmp_path)).collect()) == [
        "",
        "[\n]",
        "[1]",
    ]


def test_element_exceeding_parser_limits_does_not_affect_other_elements(spark):
    long_number = "1" * 1001
    deep_array = "[" * 5000 + "]" * 5000
    ignored_fields = [
        f'"x": {long_number}',
        f'"x": {deep_array}',
        f'"{"k" * 60_000}": 1',
        f'"x": "{"s" * 21_000_000}"',
    ]
    cases = {
        make_element().replace("{", f"{{{field}, ", 1): None for field in ignored_fields
    }
    cases |= {
        make_element(aqi=long_number): "invalid_aqi",
        make_element(county=long_number): "invalid_county",
        deep_array: "invalid_county",
    }
    bodies = [
        f"[{make_element()}, {element}, {make_element(aqi='42.0')}]"
        for element in cases
    ]
    bodies += [
        f"[{make_element()}, {element}]"
        for element in (
            deep_array.replace("[]", "[1 1]"),
            deep_array[1:],
            f"0{long_number}",
        )
    ]
    parsed = parse_exports(make_df(spark, "number int, body string", enumerate(bodies)))
    actual = sorted(rows(parsed.select("number", "position", "reason")))
    expected = [
        row_reason
        for reason in cases.values()
        for row_reason in (None, reason, "invalid_aqi")
    ]
    assert [reason for _, _, reason in actual] == expected + ["unreadable_file"] * 3


def test_parsing_does_not_modify_session_config(spark):
    session = spark.newSession()
    original_conf = session.conf.getAll
    parse_exports(make_df(session, "body string", [("[]",)]))
    assert session.conf.getAll == original_conf


def test_quarantine_records_source_file_of_each_rejected_row(
    spark, odd_tables, output, monkeypatch
):
    monkeypatch.setattr(ingest, "work_path", lambda *_: output)
    ingest.export_ingest(spark, odd_tables)
    columns = ["file_id", "file_name", "position", "reason"]
    rejected = (
        parse_exports(read_table(spark, odd_tables, "export_files"))
        .where("reason IS NOT NULL")
        .select(columns)
    )
    assert (
        row_multiset(read_output_table(spark, output, "quarantine").select(columns))
        == row_multiset(rejected)
        != {}
    )
