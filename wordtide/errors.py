"""Exceptions caused by a job's input or configuration rather than by Spark."""


class WordtideError(Exception):
    """Base class for all wordtide errors."""


class InputError(WordtideError):
    """The input is unreadable or contains no lines."""


class OutOfOrderError(WordtideError):
    """A batch contains a new post that sorts before the end of an append-only series."""


class RuleViolationError(WordtideError):
    """A post failed input validation in strict mode."""


class StorageError(WordtideError):
    """Shared storage is missing or is not in the state a job requires."""
