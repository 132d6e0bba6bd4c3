"""Exceptions for invalid job input, as opposed to bugs in the library."""


class InputError(ValueError):
    """Raised when input is invalid, such as a missing column, an empty class or a feature with no values."""


class MissingInputError(InputError, FileNotFoundError):
    """Raised when a table, model or report is not found at the given path."""
