"""Exceptions raised when a job rejects its input."""


class DailyBarsError(Exception):
    """Base class for all exceptions defined by this library."""


class ConfigError(DailyBarsError, ValueError):
    """A job configuration field is missing, unknown or of the wrong type."""


class DateRangeError(DailyBarsError, ValueError):
    """A date is malformed, or a range ends before it starts."""


class LedgerError(DailyBarsError):
    """The stored ledger is missing its date column."""


class MissingColumnError(DailyBarsError):
    """A configured column is missing from the input."""


class MissingSourceError(DailyBarsError, FileNotFoundError):
    """A source folder does not exist."""


class NotConvergedError(DailyBarsError):
    """Model training did not converge."""


class CheckpointMismatchError(DailyBarsError):
    """A stream's output was written under another checkpoint."""


class IncompleteCommitError(DailyBarsError):
    """A table was read while a commit was only partially applied."""


class UnsafeKeyError(DailyBarsError, ValueError):
    """A file key is not a safe relative path within a folder."""


class UnsupportedFormatError(DailyBarsError, ValueError):
    """A file format is neither ``csv`` nor ``parquet``."""
