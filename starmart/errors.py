"""Exceptions raised when a job's input or output is invalid."""


class JobError(Exception):
    """Base class for job failures. The message is user-facing."""


class MissingTableError(JobError):
    """A required table is missing from the job's input."""


class MissingColumnError(JobError):
    """A table lacks a column that its declared schema requires."""


class ValidationError(JobError):
    """A loaded mart failed validation."""


class CorruptBackupError(JobError):
    """A backup's rows do not match its manifest."""


class ConflictError(JobError):
    """The target's data is incompatible with the job or was modified by a concurrent job."""


class LossyTypeError(JobError):
    """A source column's type cannot be cast losslessly to its declared type."""
