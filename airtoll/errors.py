"""Custom exceptions raised by jobs."""


class InputError(ValueError):
    """Raised when a job's input cannot produce a meaningful result."""
