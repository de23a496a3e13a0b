"""Exceptions raised when a job's input or environment prevents a valid result."""


class ViewloomError(Exception):
    """Base class for all errors explicitly raised by the library."""


class InputError(ViewloomError):
    """A table or column is missing, or contains a value the job is configured to reject."""


class ParameterError(ViewloomError, ValueError):
    """A parameter is invalid or conflicts with another parameter."""


class CheckError(ViewloomError):
    """A result failed the job's validation checks and should not be used."""


class InsufficientDataError(ViewloomError):
    """The input is valid but has too little data to fit the requested model."""


class StorageError(ViewloomError):
    """A required directory is not configured or is not safe to write to."""
