"""Errors raised when input fails a check; the job stops before writing anything."""


class ValidationError(RuntimeError):
    """Input or state that the pipeline must not process."""
