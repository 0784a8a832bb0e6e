"""Exceptions that abort a job."""


class JobError(RuntimeError):
    """Base class for this library's exceptions."""


class EmptyExtractError(JobError):
    """Raised when an extract returns no records to overwrite the existing outputs with."""


class MissingInputError(JobError, FileNotFoundError):
    """Raised when a dataset expected from an upstream job does not exist."""


class PageError(JobError):
    """Raised when an API page request fails. ``status`` is the HTTP status, or ``None`` if there was no response."""

    def __init__(self, message: str, status: int | None = None) -> None:
        super().__init__(message)
        self.status = status


class ReconciliationError(JobError):
    """Raised when the data read back after a write does not match the expected data."""
