"""Exceptions raised by dimlake jobs."""


class DimlakeError(Exception):
    """Base class for all dimlake exceptions."""


class CheckFailed(DimlakeError):
    """A data quality check failed and the job was aborted."""


class MissingInput(DimlakeError):
    """A required dataset or table does not exist."""


class VersionUnavailable(DimlakeError):
    """A table version never existed or has expired."""


class CommitConflict(DimlakeError):
    """A concurrent writer committed first; no changes from this write became visible."""
