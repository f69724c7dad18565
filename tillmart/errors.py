"""Exceptions raised by tillmart jobs."""


class MartError(Exception):
    """Base class for all tillmart errors."""


class MissingInputError(MartError):
    """Raised when a source or the output of an upstream stage does not exist."""


class MissingColumnsError(MartError):
    """Raised when a table is missing required columns."""


class ValidationError(MartError):
    """Raised when data violates a constraint that downstream stages rely on."""


class ConfigurationError(MartError):
    """Raised when a setting or argument is invalid."""
