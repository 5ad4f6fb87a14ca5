"""Exceptions for expected job failures."""


class HazelineError(Exception):
    """Base class for all Hazeline errors."""


class UsageError(HazelineError):
    """A command received an invalid combination of arguments."""


class OutputExistsError(HazelineError):
    """The output folder already exists and `replace` was not set."""


class NoOutputError(HazelineError):
    """A folder contains no committed version of the requested output."""


class RejectedInputError(HazelineError):
    """A job running in strict mode encountered invalid input records."""

    def __init__(self, n_rejected: int, quarantine_path: str):
        super().__init__(
            f"{n_rejected} input records were rejected; they are listed in {quarantine_path}"
        )
        self.n_rejected = n_rejected
        self.quarantine = quarantine_path


class ParameterMismatchError(HazelineError):
    """A job's existing output was produced with different inputs or parameters."""


class CheckpointMismatchError(HazelineError):
    """A stream's checkpoint does not match its tables."""


class NoSharedFolderError(HazelineError):
    """A cluster session has no configured folder that is accessible from all nodes."""
