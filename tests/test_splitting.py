"""Tests for ingesting exports split across many tasks. The edge-case and malformed exports are synthetic."""

from __future__ import annotations

import gzip
import json
from pathlib import Path

from hazeline.jobs.ingest import ingest_exports
from hazeline.runtime.settings import default_settings
from hazeline.sources import exports
from hazeline.sources.json_pieces import SEPARATOR, split_arrays
from tests.support import row_multiset, rows, write_files, read_output_table
from tests.test_damaged_input import make_corrupted_copies

READINGS = [(f"C{number % 7}", number, number * 1000) for number in range(200)]
ELEMENT = '{"GISJOIN": "A", "aqi": 1, "epoch_time": {"$numberLong": "2"}}'


def make_elements() -> list:
    """Build export elements from READINGS, plus three invalid elements.

    Strings and nested objects contain false element boundaries, and the second half has its key order reversed.
    """
    false_boundary_fields = {
        "note": '},{"_id\\',
        "nested": [{"_id": {"_id": 1}}, {"_id": "]"}],
    }
    elements = [
        {
            "_id": {"_id": aqi},
            "GISJOIN": county,
            **false_boundary_fields,
            "aqi": aqi,
            "epoch_time": {"$numberLong": epoch_ms},
        }
        for county, aqi, epoch_ms in READINGS
    ]
    elements[100:] = [dict(reversed(element.items())) for element in elements[100:]]
    return [None, *elements[:150], [1], *elements[150:], 7]


def split_settings(spark, split_bytes: int, records_per_batch: int):
    settings = {"files.maxPartitionBytes": split_bytes, "files.openCostInBytes": 0}
    settings["execution.arrow.maxRecordsPerBatch"] = records_per_batch
    return default_settings(
        spark, {f"spark.sql.{name}": str(value) for name, value in settings.items()}
    )


def test_export_is_split_into_small_chunks_across_tasks(spark, tmp_path):
    folder = write_files(
        tmp_path, {"state.json": json.dumps(make_elements(), indent=1)}
    )
    with split_settings(spark, 3001, 10_000):
        metadata_exprs = (
            "_metadata.file_path AS file_name",
            "_metadata.file_size",
            "_metadata.file_block_start AS split",
        )
        fragments = spark.read.text(folder, lineSep=SEPARATOR).selectExpr(
            *metadata_exprs, "value"
        )
        assert fragments.rdd.getNumPartitions() > 10
        chunks = sorted(rows(split_arrays(fragments).select("first_position", "body")))
    assert len(chunks) > 10 and max(len(body) for _, body in chunks) < 3500
    indexed_elements = [
        item
        for first_position, body in chunks
        for item in enumerate(json.loads(body), first_position)
    ]
    assert indexed_elements == list(enumerate(make_elements(), 1))


def test_rows_positions_and_quarantine_are_independent_of_split_boundaries(
    spark, tmp_path, monkeypatch
):
    valid_json = json.dumps(make_elements(), separators=(",", ":"))
    malformed = [
        valid_json[:-200],
        valid_json * 2,
        f"{valid_json}}}",
        f"\ufeff{valid_json}",
        valid_json.replace('"aqi":150', '"aqi":x'),
    ]
    malformed += [
        '{"error": "timeout"}',
        "[{},{},]",
        "[,{},{}]",
        "[{},{}, ,{}]",
        '[{},{},"]',
        "[{}],[{}]",
        "}",
        "",
    ]
    files = {
        "good.json": valid_json,
        "spaced.json": f" [\n{ELEMENT}\n,\t{ELEMENT}\r\n]\n",
        "none.json": "[ ]",
    }
    files["numbers.json"] = "[1,2]"
    files |= {f"broken-{number}.json": text for number, text in enumerate(malformed)}
    sample = json.dumps(make_elements()[:4])
    files |= {
        f"damaged-{number}.json": text
        for number, text in make_corrupted_copies(sample, [*'[]{},"\\ ', "],["], 60)
    }
    folder = write_files(tmp_path, files)

    unsplit_rows = exports.read_elements(spark, folder).collect()
    valid_file_rows = sorted(
        (row.position, row.county, row.aqi, row.epoch_ms)
        for row in unsplit_rows
        if "good" in row.file_name
    )
    assert [row[1:] for row in valid_file_rows if row[1]] == READINGS and len(
        valid_file_rows
    ) == len(READINGS) + 3
    assert [row.reason for row in unsplit_rows if "broken-" in row.file_name] == [
        "unreadable_file"
    ] * len(malformed)

    monkeypatch.setattr(exports, "MAX_WHOLE_BYTES", 0)
    for split_bytes, records_per_batch in ((20_011, 7), (1 << 20, 1)):
        with split_settings(spark, split_bytes, records_per_batch):
            assert row_multiset(exports.read_elements(spark, folder)) == row_multiset(
                unsplit_rows
            )


def test_ingests_oversized_first_element_from_plain_and_gzip_files(
    spark, tmp_path, output
):
    oversized_element = {"padding": [{"x": "y" * 100}] * 45_000, **json.loads(ELEMENT)}
    text = json.dumps([oversized_element, *make_elements()])
    assert len(text) > exports.MAX_WHOLE_BYTES
    folder = write_files(tmp_path / "in", {"large.json": text})
    Path(folder, "packed.json.gz").write_bytes(
        gzip.compress(text.encode(), compresslevel=0)
    )
    assert row_multiset(ingest_exports(spark, folder, output)) == row_multiset(
        [("A", 1, 2), *READINGS] * 2
    )
    assert row_multiset(
        read_output_table(spark, output, "quarantine").select("position")
    ) == row_multiset([(2,), (153,), (204,)] * 2)


def test_hidden_files_are_read_when_passed_explicitly(
    spark, tmp_path, output, monkeypatch
):
    monkeypatch.setattr(exports, "MAX_WHOLE_BYTES", 100)
    files = {
        "_a b.json": f"[{ELEMENT}, null]",
        ".b": f"[{ELEMENT}, {ELEMENT}]",
        "c.json": f"[{ELEMENT}]",
    }
    folder = write_files(tmp_path / "in", files | {"_d.json": ""})
    Path(folder, "_e.json.gz").write_bytes(gzip.compress(files["c.json"].encode()))
    assert (
        rows(ingest_exports(spark, list(Path(folder).iterdir()), output))
        == [("A", 1, 2)] * 5
    )
    quarantined = read_output_table(spark, output, "quarantine").select(
        "file_name", "position"
    )
    assert row_multiset(quarantined) == row_multiset(
        [(f"file:{folder}/_a b.json", 2), (f"file:{folder}/_d.json", None)]
    )
