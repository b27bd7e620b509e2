"""Errors that a job raises instead of producing a wrong or partial result."""


class SchemaError(ValueError):
    """Files do not match the declared schema, or a schema change references invalid columns."""


class RefusedRowsError(ValueError):
    """Rows failed validation in an all-or-nothing job."""


class ConcurrentWriteError(RuntimeError):
    """Another writer modified the table while this write was in progress."""


class SourceChangedError(RuntimeError):
    """A job was resumed on source data that differs from the data used to build its saved state."""
