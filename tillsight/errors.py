"""Exceptions raised explicitly by jobs, as opposed to Spark or storage failures."""


class TillsightError(Exception):
    """Base class for all tillsight exceptions."""


class SchemaError(TillsightError):
    """Raised when an input does not have the required columns."""


class DataQualityError(TillsightError):
    """Raised when data violates a mandatory data quality rule."""


class StorageError(TillsightError):
    """Raised when a folder cannot be used safely."""
