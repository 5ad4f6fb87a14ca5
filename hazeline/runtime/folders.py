"""Helpers for Hadoop-compatible file systems, and temporary folders for intermediate results."""

from __future__ import annotations

import json
import tempfile
import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from hazeline.errors import NoSharedFolderError
from hazeline.runtime.settings import is_local_mode


def join_path(folder: str, *parts: str) -> str:
    """Append path components to `folder`, which may be a path or a URI."""
    return "/".join([str(folder).rstrip("/"), *parts])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of `path`, so that it resolves the same way on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` exists and is a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def read_json_file(spark: SparkSession, path: str) -> dict | None:
    """Parse a small JSON file, or return None if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(bytes(stream.readAllBytes()))


def write_json_file(spark: SparkSession, path: str, content: dict) -> None:
    """Write a small JSON file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(json.dumps(content, indent=2).encode())


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, which is shared by all executors.

    If unset, it is initialized from `spark.checkpoint.dir`. That setting is required except in
    local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if configured_dir is None and not is_local_mode(spark):
            raise NoSharedFolderError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(
            configured_dir
            or _delete_on_exit(spark, tempfile.mkdtemp(prefix="hazeline-"))
        )
    return sc.getCheckpointDir()


def work_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in a new checkpoint subfolder that is deleted when Spark exits."""
    return join_path(
        _delete_on_exit(
            spark, join_path(get_checkpoint_folder(spark), f"work-{uuid.uuid4().hex}")
        ),
        name,
    )


def _delete_on_exit(spark: SparkSession, new_folder: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, new_folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return new_folder


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path or URI."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
