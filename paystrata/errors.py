"""Exception types for failures that callers may want to handle separately."""


class PipelineError(Exception):
    """Base class for all errors raised by this package."""


class MissingFileError(PipelineError):
    """An expected source file does not exist."""


class SourceUnavailableError(PipelineError):
    """A source is unreachable or does not contain the requested table."""


class EmptySourceError(PipelineError):
    """A full-load source contains no rows."""


class MalformedFileError(PipelineError):
    """A source file cannot be parsed in the expected format."""


class SchemaError(PipelineError):
    """Columns are missing, unexpected or of the wrong type."""


class AmbiguousKeyError(PipelineError):
    """The source rows of an upsert contain a null or duplicate key."""


class ConflictError(PipelineError):
    """A concurrent writer modified the table first."""


class QualityError(PipelineError):
    """An error-severity data quality check failed."""
