"""Tests for versioned output folders, their tables, and the shared checkpoint folder."""

from __future__ import annotations

from contextlib import suppress
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from hazeline.errors import NoSharedFolderError
from hazeline.runtime.folders import get_checkpoint_folder
from hazeline.runtime.lineage import cached, materialize
from hazeline.runtime.settings import default_settings
from hazeline.sources import stored
from hazeline.sources.versions import VersionedFolder
from tests.support import make_df, rows

PAIR_SCHEMA = "name string, n int"


def test_versions_increment_and_aborted_versions_are_not_visible(spark, output):
    folder = VersionedFolder(spark, output)
    for version_number in range(1, 10):
        with suppress(InterruptedError), folder.new_version() as aborted_version:
            Path(aborted_version.path).mkdir(parents=True)
            raise InterruptedError
        assert folder.n_versions() == version_number - 1
        with folder.new_version() as version:
            assert not Path(version.path).exists()
        assert folder.current() == version
    assert [version.number for version in folder.versions(after=6)] == [9, 8, 7]


def test_tables_in_same_folder_commit_atomically(spark, output):
    folder = VersionedFolder(spark, output)
    log = stored.VersionedTable(folder, "log", PAIR_SCHEMA)
    snapshot = stored.SnapshotTable(folder, "newest", PAIR_SCHEMA)
    assert rows(log.read()) == rows(snapshot.read()) == []
    for n in range(3):
        with suppress(InterruptedError), folder.new_version() as version:
            log.write(version, make_df(spark, PAIR_SCHEMA, [("a", n)]))
            if n == 2:
                raise InterruptedError
            snapshot.write(version, make_df(spark, PAIR_SCHEMA, [("a", n)]))
    assert sorted(rows(log.read())) == [("a", 0), ("a", 1)]
    assert rows(snapshot.read()) == [("a", 1)]


def test_compaction_preserves_upserts_and_deletes(spark, output, monkeypatch):
    monkeypatch.setattr(stored, "MAX_PARTS", 3)
    folder = VersionedFolder(spark, output)
    table = stored.KeyedTable(folder, "table", PAIR_SCHEMA, ["name"])
    batches = [
        [("a", 1, False), ("b", 1, False), ("c", 1, False)],
        [("a", 2, False), ("b", None, True)],
        [("c", None, False)],
        [("a", None, True)],
        [],
        [("b", 6, False)],
    ]
    expected = {}
    for batch in batches:
        with folder.new_version() as version:
            table.write(
                version, make_df(spark, f"{PAIR_SCHEMA}, deleted boolean", batch)
            )
        expected |= {name: (n, deleted) for name, n, deleted in batch}
        assert dict(rows(table.read())) == {
            name: n for name, (n, deleted) in expected.items() if not deleted
        }
    active_folders = {
        Path(urlparse(file).path).parent for file in table.read().inputFiles()
    }
    assert len(active_folders) <= 3
    assert (
        set(map(Path, table.obsolete_folders()))
        == set(Path(output).glob("v*/*")) - active_folders
    )


def test_compacting_recent_parts_preserves_tombstones(spark, output, monkeypatch):
    monkeypatch.setattr(stored, "MAX_PARTS", 2)
    folder = VersionedFolder(spark, output)
    table = stored.KeyedTable(folder, "table", PAIR_SCHEMA, ["name"])
    for version_number in range(1, 7):
        with folder.new_version() as version:
            if version_number not in (2, 3):
                change = ("ab"[version_number % 2], version_number, version_number == 5)
                table.write(
                    version, make_df(spark, f"{PAIR_SCHEMA}, deleted boolean", [change])
                )
    assert rows(table.read()) == [("a", 6)]
    assert sorted(rows(table.as_of(4).read())) == [("a", 4), ("b", 1)]


@pytest.mark.parametrize(
    ("limit", "parts"), [(1 << 20, ["log", "log-last2", "log-last4"]), (0, ["log"] * 7)]
)
def test_only_small_recent_appends_are_compacted(
    spark, output, monkeypatch, limit, parts
):
    monkeypatch.setattr(stored, "MAX_PARTS", 2)
    monkeypatch.setattr(stored, "MAX_MERGED_BYTES", limit)
    folder = VersionedFolder(spark, output)
    log = stored.VersionedTable(folder, "log", PAIR_SCHEMA)
    for n in range(7):
        with folder.new_version() as version:
            log.write(version, make_df(spark, PAIR_SCHEMA, [("a", n)]))
    assert sorted(rows(log.read())) == [("a", n) for n in range(7)]
    assert (
        sorted(
            part.name
            for part in {Path(file).parent for file in log.read().inputFiles()}
        )
        == parts
    )


def test_materialize_writes_to_configured_checkpoint_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cached_unpersists_only_dataframes_it_cached(spark):
    precached_df = spark.range(1).cache()
    uncached_df = spark.range(2)
    with cached(precached_df), cached(uncached_df):
        assert uncached_df.is_cached
    assert precached_df.is_cached and not uncached_df.is_cached
    precached_df.unpersist()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_folder(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(NoSharedFolderError):
        get_checkpoint_folder(session)


def test_default_settings_respect_session_config_and_revert_on_exit(spark):
    session = spark.newSession()
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.maxConcurrentOutputFileWriters"
    with default_settings(session, {configured_key: "3", unset_key: "3"}):
        assert (session.conf.get(configured_key), session.conf.get(unset_key)) == (
            "8",
            "3",
        )
    assert (session.conf.get(configured_key), session.conf.get(unset_key, None)) == (
        "8",
        None,
    )
