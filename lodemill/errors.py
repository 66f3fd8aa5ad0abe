"""Exceptions that callers are expected to handle."""


class NoTrainingRowsError(ValueError):
    """Raised when there are no usable rows to fit a model on."""


class ModelTooLargeError(ValueError):
    """Raised when a model would need more categories, classes or centres than a task should hold in memory."""


class FileChangedError(ValueError):
    """Raised when a file already merged into a table is redelivered with different content."""
