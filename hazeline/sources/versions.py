"""Versioned output folders with atomic commits.

    output/v000001/report/        Each run or batch writes all of its results to a new folder.
    output/v000001/quarantine/
    output/_finished/1/v000001    Creating this marker commits that folder as version 1.

A failed or interrupted job writes no commit marker, so readers still see the previous version.
Spark's overwrite mode cannot guarantee this because it deletes the old files before writing new
ones. This module never deletes data; retention of superseded versions is left to their owner.
Each folder supports only one writer at a time.
"""

from __future__ import annotations

import logging
from bisect import bisect_left
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from itertools import count

from pyspark.sql import SparkSession

from hazeline.errors import NoOutputError, OutputExistsError, ParameterMismatchError
from hazeline.runtime.folders import (
    join_path,
    create_marker,
    exists,
    list_names,
    read_json_file,
    write_json_file,
)

log = logging.getLogger(__name__)

PARAMETERS_FILE = "_parameters.json"


@dataclass(frozen=True)
class Version:
    """The output folder of one run or batch. Versions are numbered from 1, without gaps."""

    number: int
    path: str

    def folder(self, name: str) -> str:
        """Return the path of the named result in this version."""
        return join_path(self.path, name)


class VersionedFolder:
    """Looks up committed versions in an output folder and commits new ones.

    Args:
        parameters: job parameters that the output depends on. They are recorded with each
            version and must match for an incremental write to build on it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        parameters: Mapping[str, object] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.parameters = {
            name: str(value) for name, value in (parameters or {}).items()
        }

    def is_in_use(self) -> bool:
        """Return whether a job has started writing to this folder, even if nothing is committed yet."""
        return (
            exists(self.spark, join_path(self.path, _folder_name(1)))
            or self.n_versions() > 0
        )

    def n_versions(self) -> int:
        """Return the current version number, or 0. Uses exponential search, as streams create too many to list."""
        upper_bound = 1
        while self._find(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound),
                True,
                lo=upper_bound // 2 + 1,
                key=lambda number: not self._find(number),
            )
            - 1
        )

    def versions(self, after: int = 0, up_to: int | None = None) -> Iterator[Version]:
        """Iterate over committed versions, newest first, optionally limited to the range (`after`, `up_to`]."""
        return map(
            self._find, range(self.n_versions() if up_to is None else up_to, after, -1)
        )

    def current(self) -> Version:
        """Return the latest committed version."""
        version = self._find(self.n_versions())
        if version is None:
            raise NoOutputError(f"{self.path} holds no finished output")
        return version

    def changed_parameters(self) -> list[str]:
        """Describe each parameter that differs from the current version's, if there is a current version."""
        version = self._find(self.n_versions())
        if version is None:
            return []
        stored_parameters = (
            read_json_file(self.spark, version.folder(PARAMETERS_FILE)) or {}
        )
        return [
            f"{name} was {stored_parameters.get(name)} and is now {self.parameters.get(name)}"
            for name in sorted({*stored_parameters, *self.parameters})
            if stored_parameters.get(name) != self.parameters.get(name)
        ]

    def require_same_parameters(self) -> None:
        """Raise `ParameterMismatchError` if the current version was written with different parameters."""
        if mismatches := self.changed_parameters():
            raise ParameterMismatchError(
                f"{self.path} cannot be continued: {'; '.join(mismatches)}"
            )

    @contextmanager
    def new_version(self, *, afresh: bool = False) -> Iterator[Version]:
        """Yield the next version at an unused path, and commit it if the block exits without an error.

        Set `afresh` for a full refresh, which does not depend on earlier versions and may use different parameters.
        """
        if not afresh:
            self.require_same_parameters()
        version_number = self.n_versions() + 1
        candidate_names = (_folder_name(version_number, retry) for retry in count())
        name = next(
            name
            for name in candidate_names
            if not exists(self.spark, join_path(self.path, name))
        )
        yield Version(version_number, join_path(self.path, name))
        if self.parameters:
            write_json_file(
                self.spark, join_path(self.path, name, PARAMETERS_FILE), self.parameters
            )
        create_marker(self.spark, join_path(self._marker_folder(version_number), name))
        log.info("published %s", join_path(self.path, name))

    def _find(self, version_number: int) -> Version | None:
        marker_names = list_names(self.spark, self._marker_folder(version_number))
        return (
            Version(version_number, join_path(self.path, marker_names[0]))
            if marker_names
            else None
        )

    def _marker_folder(self, version_number: int) -> str:
        return join_path(self.path, "_finished", str(version_number))


def publish(
    spark: SparkSession, output: str, *, replace: bool = True
) -> AbstractContextManager[Version]:
    """Open a version that supersedes the contents of `output`. If `replace` is false, `output` must not exist."""
    if not replace and exists(spark, output):
        raise OutputExistsError(
            f"{output} already exists; ask for it to be replaced or name another folder"
        )
    return VersionedFolder(spark, output).new_version(afresh=True)


def current_folder(spark: SparkSession, output: str, name: str) -> str:
    """Return the path of a named result, such as 'report' or 'quarantine', in the current version."""
    folder = VersionedFolder(spark, output).current().folder(name)
    if not exists(spark, folder):
        raise NoOutputError(
            f"the current version of {output} has no result named {name}"
        )
    return folder


def _folder_name(version_number: int, retry: int = 0) -> str:
    return f"v{version_number:06d}" + (f"-retry{retry}" if retry else "")
